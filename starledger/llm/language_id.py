"""Language of texts and of the spans inside mixed-language texts.

The script of a word narrows the languages it may belong to. Letter trigrams score it in each
of those. A Viterbi pass with a penalty for switching then labels all words of a text, so a
lone foreign-looking word does not break a span but a foreign passage does.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starledger.llm.labels import held_out
from starledger.llm.letters import SCRIPTS, letter_slices, script_of
from starledger.llm.text_arrays import mixed
from starledger.sources.tables import read_table

# One document in five is kept from training.
PARTS, HELD_OUT_PART = 5, 0

#: About how many documents of each language the word scores are learned from.
SAMPLE_ROWS = 500

#: Log-odds that a passage must gain before it counts as another language.
SWITCH_PENALTY = 15.0

UNDETERMINED = "und"

_SLOTS = 1 << 17


def _trigrams(points: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed trigram around each letter of each word (0 beyond the word), and the words' first letters."""
    length = ends - starts
    firsts = np.cumsum(length) - length
    at = np.arange(length.sum()) + np.repeat(starts - firsts, length)
    middle = points[at].astype(np.uint64)
    before, after = np.roll(middle, 1), np.roll(middle, -1)
    before[firsts], after[firsts + length - 1] = 0, 0
    return (mixed((before << np.uint64(42)) | (middle << np.uint64(21)) | after) >> np.uint64(47)).astype(np.int64), firsts


def viterbi(scores: np.ndarray, first: np.ndarray, penalty: float) -> np.ndarray:
    """The best label of every word of many texts: score sums less a penalty for each switch.

    ``scores``: (words, labels). ``first``: where a text begins; a switch is free there. The
    words are cut into equal blocks that advance together. What a block makes of each entering
    label is found first, then the vectors that enter the blocks, then the choices inside, and
    the same again backwards for the path.
    """
    n, labels = scores.shape
    width = max(1, int(np.sqrt(n)))
    length = -(-n // width)
    s = np.zeros((width * length, labels))
    s[:n] = scores
    s = np.ascontiguousarray(s.reshape(width, length, labels).transpose(1, 2, 0))
    cost = np.zeros(width * length)
    cost[:n] = np.where(first, 0, penalty)
    cost = np.ascontiguousarray(cost.reshape(width, length).T)

    block = np.where(np.eye(labels, dtype=bool)[:, :, None], 0.0, -1e12) + np.zeros(width)
    for k in range(length):
        block = np.maximum(block, block.max(axis=1, keepdims=True) - cost[k]) + s[k]
    value = np.empty((labels, width))
    entering = np.zeros(labels)
    for b in range(width):
        value[:, b] = entering
        entering = (entering[:, None] + block[:, :, b]).max(axis=0)
        entering = entering - entering.max()
    came_from = np.empty((length, labels, width), np.int16)
    own = np.arange(labels)[:, None]
    for k in range(length):
        switched = value.max(axis=0) - cost[k]
        came_from[k] = np.where(value >= switched, own, value.argmax(axis=0))
        if not cost[k].all():
            came_from[k] = np.where(cost[k] == 0, value.argmax(axis=0), came_from[k])
        value = np.maximum(value, switched) + s[k]
    columns = np.arange(width)
    state = np.tile(own, (1, width))
    for k in range(length - 1, -1, -1):
        state = came_from[k][state, columns]
    last = np.empty(width, np.int64)
    last[-1] = value[:, -1].argmax()
    for b in range(width - 1, 0, -1):
        last[b - 1] = state[last[b], b]
    path = np.empty((length, width), np.int16)
    for k in range(length - 1, -1, -1):
        path[k] = last
        last = came_from[k][last, columns]
    return path.T.ravel()[:n]


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    trigrams: np.ndarray  # (slots, languages): log-probability of a hashed trigram
    scripts: np.ndarray   # (scripts, languages): 0 where a language uses the script, else a large loss

    def word_scores(self, points: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if not len(starts):
            return np.zeros((0, len(self.languages)))
        slots, firsts = _trigrams(points, starts, ends)
        scores = np.column_stack([np.add.reduceat(column[slots], firsts) for column in self.trigrams.T])
        return scores + self.scripts[script_of(points[starts])]


def fit_language_model(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Learn from about ``sample_rows`` documents of each non-null ``lang``, chosen by a hash of the id.

    The held-out part is never read. Languages are few, so their counts fit the driver.
    """
    rows = docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull() & F.col("doc_id").isNotNull()
                       & ~held_out(F.col("doc_id"), PARTS, HELD_OUT_PART)).select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((_SLOTS, 0), np.float32), np.zeros((len(SCRIPTS), 0)))
    steps = 1 << 30
    below = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(steps, steps * sample_rows // sizes[lang]))])
    sample = rows.filter(F.pmod(F.xxhash64("doc_id"), F.lit(steps)) < below[F.col("lang")]).select("text", "lang").toPandas()
    counts = np.zeros((_SLOTS, len(languages)))
    words = np.zeros((len(SCRIPTS), len(languages)))
    for j, lang in enumerate(languages):
        for points, _, starts, ends, _ in letter_slices(pa.array(sample["text"][sample["lang"] == lang], pa.string())):
            if len(starts):
                counts[:, j] += np.bincount(_trigrams(points, starts, ends)[0], minlength=_SLOTS)
                words[:, j] += np.bincount(script_of(points[starts]), minlength=len(SCRIPTS))
    share = 0.2
    trigrams = np.log((counts + share) / (counts.sum(axis=0) + share * _SLOTS))
    used = words >= 0.01 * np.maximum(words.sum(axis=0), 1)
    return LanguageModel(languages, trigrams.astype(np.float32), np.where(used | ~used.any(axis=1, keepdims=True), 0.0, -1e4))


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text",
                       switch_penalty: float = SWITCH_PENALTY) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``lang_spans`` over each whole text.

    ``lang_spans`` lists ``start`` and ``end`` (offsets in code points) and ``lang``, in order.
    ``lang_pred`` is the language with most letters, ``und`` with score 0 for a text that is
    null or has no letter. The score is that language's share of the letters times the chance
    of it over the whole text. Columns of these names are replaced.
    """
    added = ("lang_pred", "score", "lang_spans")
    kept = [c for c in docs.columns if c not in added]
    at = kept.index(text_col)
    span = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType()), T.StructField("lang", T.StringType())])
    kinds = (T.StringType(), T.DoubleType(), T.ArrayType(span))
    schema = T.StructType([docs.schema[c] for c in kept] + [T.StructField(c, k) for c, k in zip(added, kinds, strict=True)])
    names = np.array([*model.languages, UNDETERMINED], object)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for points, offsets, starts, ends, owner in letter_slices(batch.column(at)):
                rows, n = len(offsets) - 1, len(model.languages)
                part = batch.slice(done, rows)
                done += rows
                best, score = np.full(rows, n), np.zeros(rows)
                spans, counts = np.zeros(0, np.int64), np.zeros(rows, np.int64)
                label = np.zeros(len(starts), np.int16)
                if n and len(starts):
                    begins = np.append(True, owner[1:] != owner[:-1])
                    word = model.word_scores(points, starts, ends)
                    label = viterbi(word, begins, switch_penalty)
                    letters = np.bincount(owner * n + label, ends - starts, rows * n).reshape(rows, n)
                    total = np.column_stack([np.bincount(owner, w, rows) for w in word.T])
                    some = letters.sum(axis=1) > 0
                    best = np.where(some, letters.argmax(axis=1), n)
                    odds = np.exp(np.clip(total - total[np.arange(rows), np.minimum(best, n - 1)][:, None], -700, 0))
                    score = np.where(some, letters.max(axis=1) / np.maximum(letters.sum(axis=1), 1) / odds.sum(axis=1), 0)
                    spans = np.flatnonzero(begins | np.append(True, label[1:] != label[:-1]))
                    counts = np.bincount(owner[spans], minlength=rows)
                last = np.append(spans[1:], len(starts))[:len(spans)] - 1
                found = pa.StructArray.from_arrays(
                    [pa.array(starts[spans] - offsets[owner[spans]]), pa.array(ends[last] - offsets[owner[spans]]),
                     pa.array(names[label[spans]], pa.string())], ["start", "end", "lang"])
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), found)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(names[best], pa.string()), pa.array(score), lists], [*kept, *added])

    return docs.select(*kept).mapInArrow(identify, schema)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document with its language, the score, and whether it was kept from training."""
    docs = read_table(spark, folder, "documents")
    found = identify_languages(docs.select("doc_id", "text"), fit_language_model(docs))
    return found.select("doc_id", held_out(F.col("doc_id"), PARTS, HELD_OUT_PART).alias("held_out"), "lang_pred", "score")
