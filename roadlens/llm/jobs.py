"""The operators of this package applied to stored tables: (spark, data_dir) -> DataFrame.

data_dir holds documents, pages, embeddings and labels as Parquet. The tokenizer is the file byte_bpe_50k.json in
the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.fill_middle import fill_in_middle, restore_text
from roadlens.llm.licenses import count_words, license_spans
from roadlens.llm.main_text import extract_main_text
from roadlens.llm.mixing import mix
from roadlens.llm.near_duplicates import near_duplicates
from roadlens.llm.packing import pack
from roadlens.llm.periodic_runs import periodic_runs
from roadlens.llm.personal_data import KINDS, personal_spans
from roadlens.llm.quality import fit_quality, quality_score
from roadlens.llm.secrets import FORMS, find_secrets
from roadlens.llm.token_store import read_store, write_store
from roadlens.llm.vector_duplicates import vector_duplicates
from roadlens.llm.vector_search import nearest
from roadlens.session import run_dir

#: Documents that score at least this are good.
GOOD = 0.7


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, and its length in characters."""
    return extract_main_text(table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, with a checksum of each piece's ids."""
    return pack(table(spark, data_dir, "documents"), tokenizer_file(), special_tokens=True).select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 nearest vectors of every 50th embedding, by the inner product of components in steps of 1/256."""
    steps = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")).cast("double"))
    # A component that isn't finite has no steps; floor would make it a number.
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    vectors = table(spark, data_dir, "embeddings").select("vec_id", F.when(finite, steps).alias("vector"))
    return nearest(vectors, vectors.where("vec_id % 50 = 0"), 5).withColumn("score", F.col("score").cast("long"))


def _listed(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by known form, and all places."""
    found = find_secrets(table(spark, data_dir, "documents").select("doc_id", "text"))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    kinds = [form.kind for form in FORMS]
    known = F.filter("secrets", lambda s: s["kind"].isin(kinds))
    return found.select("doc_id", *map(count, kinds), F.sha2(_listed(known), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids to a new store, and read every document back by its key."""
    docs = table(spark, data_dir, "documents")
    store = write_store(docs, run_dir(spark, "token_store"), tokenizer_file(), special_tokens=True)
    return read_store(docs.select("doc_id"), store).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more."""
    return vector_duplicates(table(spark, data_dir, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("vector")), 0.9)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mixture of one and a half times all words takes from each document."""
    decided = mix(table(spark, data_dir, "documents"), weights=(3, 1, 2), share=1.5, most=2.0)
    return decided.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score of every document; a fixed quarter of the documents is never learned from."""
    docs, held_out = table(spark, data_dir, "documents"), F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_quality(docs, table(spark, data_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices of every document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    exact = F.col("exact")

    def labels(which: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(which)), ",")

    found = (
        license_spans(docs)
        .groupBy("doc_id")
        .agg(
            F.count_if(exact).alias("n_base"),
            F.min(F.when(exact, F.col("first_word"))).cast("long").alias("first_word"),
            F.max(F.when(exact, F.col("first_word"))).cast("long").alias("last_word"),
            labels(F.when(exact, F.col("label"))).alias("base_labels"),
            labels(F.col("label")).alias("labels"),
            F.max("share").alias("score"),
        )
    )
    return count_words(docs).join(found, "doc_id", "left").fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their four-word shingles."""
    return near_duplicates(table(spark, data_dir, "documents"), shingle_words=4, percent=80)


def run_report(docs: DataFrame) -> DataFrame:
    """The periodic runs of words of every document: their number, the longest, and checksums of all and of the text without them."""
    found = periodic_runs(docs)
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period"))))
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("longest.start").alias("start"),
        (-F.col("longest.less")).alias("length"),
        F.col("longest.period").alias("period"),
        F.expr("-1000 * longest.less DIV longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def document_middles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document rearranged for filling in its middle, with checksums of the result and of the text restored from it."""
    made = fill_in_middle(table(spark, data_dir, "documents"))
    restored = restore_text(F.col("output"), F.col("form"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts of what is written plainly, and all places, disguised ones included."""
    found = table(spark, data_dir, "documents").select("doc_id", personal_spans(F.col("text")).alias("spans"))
    plain = F.filter("spans", lambda s: ~s["disguised"])

    def count(kind: str) -> Column:
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(_listed(plain), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
