"""From raw documents to token ids: the stages of a training corpus, one after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.llm.byte_bpe import add_token_ids
from starledger.llm.exact_dedup import drop_exact_duplicates
from starledger.llm.near_dedup import drop_near_duplicates
from starledger.llm.quality import keep_good_documents
from starledger.llm.source_mix import mixed_blocks
from starledger.session import new_run_dir
from starledger.sources.tables import read_table, write_table

#: Words in a block of the mixed corpus.
BLOCK_WORDS = 1_024


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from the labels in ``folder``."""
    return keep_good_documents(docs, read_table(spark, folder, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each distinct text."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' words in blocks, each source at its target weight.

    A row is one block; its id and other columns are those of the document it begins with.
    """
    blocks = mixed_blocks(docs, block_words=BLOCK_WORDS).drop("shard", "slot")
    return blocks.withColumn("n_chars", F.char_length("text").cast("bigint"))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each block, with their number; the ids are checked to decode to the text."""
    tokens = add_token_ids(docs)
    intact = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return tokens.select("doc_id", "source", "lang", F.expr("octet_length(token_ids) div 4").alias("n_tokens"), "token_ids",
                         intact.alias("intact"))


STAGES = [
    ("quality", keep_good),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mix", mix),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``, writing each result before the next stage reads it."""
    docs, root = read_table(spark, folder, "documents"), new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, folder), f"{root}/{name}")
    return docs
