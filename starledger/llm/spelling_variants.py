"""Spelling variants: words that one inserted, deleted or replaced letter turns into each other.

The beginnings of all words are the nodes of a trie, their endings those of a trie of the reversed
words. Each node gets a number: near the root its own letters make one, below that a table does. A word with a gap at some letter is then a pair of numbers,
the node before the gap and the node after it. Two words share such a pair exactly if they differ
in that letter only; a word with a gap shares one with a whole word, cut at the same place, exactly
if that letter is the one it has more. So an equality join on pairs of integers finds all
neighbours and nothing else.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.session import new_run_dir
from starledger.sources.tables import read_table, write_table

#: Letters of Western European languages; a word is a maximal run of them.
LETTERS = r"[A-Za-zÀ-ÿ]"

MIN_LETTERS, MIN_COUNT, FORM_RATIO = 7, 2, 10

#: Beginnings and endings of so many bytes or fewer are numbered by their bytes.
SHORT_PIECE = 7

#: Those longer than this are told apart by their SHA-256 digest.
LONG_PIECE = 48


def document_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, word) for each run of ``LETTERS`` in the whole texts, of ``MIN_LETTERS`` or more, with A-Z in lower case."""
    # A shorter run can't match, and a match takes the whole of a longer one.
    runs = F.regexp_extract_all(text_col, F.lit(f"({LETTERS}{{{MIN_LETTERS},}})"))
    words = docs.select(F.col(id_col).alias("id"), F.explode(runs).alias("run"))
    return words.select("id", F.translate("run", string.ascii_uppercase, string.ascii_lowercase).alias("word"))


def _beginning(at: Column) -> Column:
    return F.substring("word", F.lit(1), at)


def _ending(at: Column) -> Column:
    return F.substring("word", at + 1, F.char_length("word"))


def near_words(words: DataFrame, folder: str) -> DataFrame:
    """(word, n_near, form, form_n): how many words are near each word, and the commonest of them.

    ``words`` has one row per ``word`` with its count ``n``; words that are near none are left out. Ties go
    to the word that is smaller in code-point order. ``folder`` takes the table of trie nodes.

    The words that share a pair have at most one letter each in the same gap, so a group is
    never larger than the alphabet.
    """
    at, places = F.col("at"), F.explode(F.sequence(F.lit(0), F.char_length("word"))).alias("at")
    both_sides = F.explode(F.array(F.struct(F.lit(False).alias("ending"), _beginning(at).alias("piece")),
                                   F.struct(F.lit(True).alias("ending"), _ending(at).alias("piece"))))
    pieces = words.select("word", places).select("word", "at", both_sides.alias("side")).select("word", "at", "side.*")
    pieces = pieces.filter(F.octet_length("piece") > SHORT_PIECE).withColumn(
        "piece", F.when(F.char_length("piece") > LONG_PIECE, F.sha2("piece", 256)).otherwise(F.col("piece")))
    # A node that lies on one word's path only leads to no other word.
    shared = pieces.groupBy("ending", "piece").agg(F.count(F.lit(1)).alias("paths")).filter("paths > 1")
    nodes = write_table(shared.select("ending", "piece", (-1 - F.monotonically_increasing_id()).alias("node")), f"{folder}/nodes")
    numbered = pieces.join(nodes, ["ending", "piece"]).groupBy("word").agg(
        F.map_from_entries(F.collect_list(F.when(~F.col("ending"), F.struct("at", "node")))).alias("before"),
        F.map_from_entries(F.collect_list(F.when(F.col("ending"), F.struct("at", "node")))).alias("after"))

    def node(side: str, piece: Column, place: Column) -> Column:
        own = F.conv(F.concat(F.lit("1"), F.hex(piece.cast("binary"))), 16, 10).cast("bigint")  # the 1 keeps zero bytes apart
        return F.when(F.octet_length(piece) <= SHORT_PIECE, own).otherwise(F.try_element_at(side, place))

    # A letter within a run of equal ones can be left out at any of them; the first stands for all.
    first_of_run = (at == 0) | (F.substring("word", at + 1, F.lit(1)) != F.substring("word", at, F.lit(1)))
    without_letter = F.when(at < F.char_length("word"), node("after", _ending(at + 1), at + 1))
    pairs = words.join(numbered, "word", "left").select("word", "n", "before", "after", places).select(
        "word", "n", node("before", _beginning(at), at).alias("left"), F.explode(F.array(
            F.struct(without_letter.alias("right"), F.lit(True).alias("gap"), first_of_run.alias("first")),
            F.struct(node("after", _ending(at), at).alias("right"), F.lit(False).alias("gap"), F.lit(False).alias("first")))).alias("pair"))
    pairs = pairs.select("word", "n", "left", "pair.*").filter("left is not null and right is not null")

    entry = F.struct((-F.col("n")).alias("rank"), "word", "gap", "first")
    groups = pairs.groupBy("left", "right").agg(F.array_sort(F.collect_list(entry)).alias("all")).filter(F.size("all") > 1)
    one, x = F.col("one"), F.col("all")
    near = F.filter(x, lambda o: (o["word"] != one["word"]) & F.when(one["gap"] & o["gap"], True).when(one["gap"], one["first"]).otherwise(o["first"]))
    found = groups.select("all", F.explode("all").alias("one")).select(one["word"].alias("word"), near.alias("near")).filter(F.size("near") > 0)
    best = F.min(F.struct(F.col("near")[0]["rank"].alias("rank"), F.col("near")[0]["word"].alias("word")))
    return found.groupBy("word").agg(F.sum(F.size("near")).alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.word").alias("form"), (-F.col("best.rank")).alias("form_n"))


def _with_roots(words: DataFrame, folder: str) -> DataFrame:
    """``words`` with ``root``: where following ``form`` ends.

    Every form is ``FORM_RATIO`` times as common as the word, so a chain has few steps; each pass doubles the
    steps that are done.
    """
    step, passes = words.filter("form is not null").select("word", F.col("form").alias("root")), 0
    while True:
        further = step.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = step.join(further, "root", "left")
        step = write_table(joined.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
                           f"{folder}/roots_{passes}")
        if step.filter("moved").isEmpty():
            return words.join(step.select("word", "root"), "word", "left").withColumn("root", F.coalesce("root", "word"))
        step, passes = step.drop("moved"), passes + 1


def spelling_variants(words: DataFrame) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each word of ``MIN_LETTERS`` or more that occurs ``MIN_COUNT`` times or more.

    ``words`` has a row per occurrence (``word``); null words are left out. ``form`` is the commonest near word if it is
    ``FORM_RATIO`` times as common, else null; ``root`` is where the forms of forms end, the word itself without
    one. Without words the result is empty.
    """
    folder = new_run_dir(words.sparkSession, "spelling")
    counts = words.filter(F.char_length("word") >= MIN_LETTERS).groupBy("word").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= MIN_COUNT)
    counts = write_table(counts, f"{folder}/words")
    near = counts.join(near_words(counts, folder), "word", "left")
    common = F.col("form_n") >= FORM_RATIO * F.col("n")
    forms = write_table(near.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
                                    F.when(common, F.col("form")).alias("form"), F.when(common, F.col("form_n")).alias("form_n")),
                        f"{folder}/forms")
    return _with_roots(forms, folder).select("word", "form", "root", "n", "n_near", "form_n")


def corpus_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """The variants among the words of all documents."""
    return spelling_variants(document_words(read_table(spark, folder, "documents")))
