"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns the documents for the next one, with their columns; the last
returns packed pieces. Between stages the documents are written as Parquet and read again.

Documents can have any further columns; all stages but the last keep them. An empty table stays empty. Null and empty texts
count as texts without words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.jobs import GOOD, table, tokenizer_file
from roadlens.llm.mixing import take_mixture
from roadlens.llm.near_duplicates import near_duplicates, one_row_each
from roadlens.llm.packing import pack
from roadlens.llm.quality import fit_quality, quality_score
from roadlens.llm.scratch import Scratch
from roadlens.llm.secrets import mask_secrets


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of low quality, as learned from the table `labels`. Equal texts are kept or dropped alike."""
    model = fit_quality(docs, table(spark, data_dir, "labels"))
    return docs.where(quality_score(F.col("text"), model) >= GOOD)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of near-duplicate documents keep the one with the smallest doc_id, and of rows that repeat a doc_id the longest text.

    Documents without words duplicate nothing, and rows without a doc_id all stay.
    """
    scratch = Scratch(spark)
    docs = one_row_each(docs, "text", scratch)
    extra = scratch.save(near_duplicates(docs).where("NOT kept").select("doc_id"))
    return docs.join(extra, "doc_id", "left_anti").select(*docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask secrets in the texts. A column n_chars is brought up to date; null texts stay null."""
    masked = mask_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents as often as their source's share of the mixture asks for.

    Repeated rows go together. Rows without a doc_id stay once.
    """
    return take_mixture(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the texts and pack them into sequences of 1024 tokens. A text without words is its end token alone."""
    return pack(docs, tokenizer_file())


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("secrets", hide_secrets),
    ("mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table `documents`."""
    docs, scratch = table(spark, data_dir, "documents"), Scratch(spark)
    for _, stage in STAGES:
        docs = scratch.save(stage(spark, docs, data_dir))
    return docs
