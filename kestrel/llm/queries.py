"""Corpus-preparation jobs over a folder of tables.

Each job is a function ``(spark, folder) -> DataFrame`` that applies one
operator to a whole table and derives a compact result from what it returns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm import (chunk_dedup, decontamination, language_id, line_dedup, merkle, mixing,
                         personal_data, quality, secrets, simhash, spelling, token_store, vector_search)
from kestrel.session import run_dir

TOKENIZER = "word_bpe_49k.json"


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a weighted mix of all sources takes from each document."""
    taken = F.aggregate("draws", F.lit(0).cast("long"), lambda n, d: n + d["words"])
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text")
    return mixing.draw_mix(docs).select("doc.doc_id", "size", "source_size", "target",
                                        taken.alias("taken"))


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without passages that occur earlier in the corpus."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return chunk_dedup.drop_shared_passages(docs).select(
        "doc.doc_id", "n_chunks", "n_removed", F.col("kept").alias("text"))


def _span_text(spans: str | F.Column) -> F.Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data."""
    def count(kind: str) -> F.Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = personal_data.find_personal_data(docs, ["doc_id"])
    return found.select("doc.doc_id", *map(count, personal_data.KINDS),
                        F.sha2(_span_text("base"), 256).alias("base_sha256"), _span_text("spans").alias("spans"))


def common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that at least ten documents share."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    store = line_dedup.LineStore(spark, run_dir(spark, "line_runs"))
    for batch in line_dedup.batches_of(docs):
        store.add(batch)
    return store.drop_common(docs).select("doc.doc_id", "n_lines", "n_dropped",
                                          F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best inner products of every twentieth vector with all others."""
    # Rounding down would turn NaN and infinity into numbers.
    scaled = (spark.read.parquet(f"{folder}/embeddings.parquet")
              .where(vector_search.is_finite(F.col("embedding").cast("array<double>")))
              .select("vec_id", F.transform("embedding", lambda x: F.floor(64 * x.cast("double"))
                                            .cast("double")).alias("embedding")))
    found = vector_search.top_k(scaled.where("vec_id % 20 = 0"), scaled, 20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"),
                        F.col("score").cast("long").alias("score"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat passages of which benchmark items."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    found = decontamination.find_passages(docs, items)
    return found.select("doc.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        decontamination.is_contaminated().alias("contaminated"))


def _held_out(doc_id: str) -> F.Column:
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang", "text")
    model = language_id.train(docs.where(~_held_out("doc_id")))
    return (language_id.identify(docs, model, ["doc_id"])
            .select("doc.doc_id", _held_out("doc.doc_id").alias("held_out"), "lang_pred", "score"))


def token_ids(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each document's token ids lie in a written corpus, with their checksum."""
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    path = run_dir(spark, "tokens")
    token_store.write_tokens(spark.read.parquet(f"{folder}/documents.parquet"), path,
                             os.path.join(tokenizer_dir, TOKENIZER))
    return token_store.read_tokens(spark, path).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = simhash.near_duplicates(docs, shingle_words=3, max_bits=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")


def good_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that the quality classifier keeps, with their badness."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    scorer = quality.train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return quality.judge(docs, scorer, ["doc_id"]).where(
        F.col("badness") <= quality.THRESHOLD).select("doc.doc_id", "badness")


def verified_copy(docs: DataFrame, copy_col: str) -> DataFrame:
    """Which rows of a copy of ``docs`` still are what the manifest of the
    originals says; ``copy_col`` holds the copy's text."""
    def digest(text: str) -> F.Column:
        return merkle.row_digest([F.col(c) for c in ("doc_id", "source", "lang", "n_chars", text)])

    rows = docs.select("doc_id", "lang", digest("text").alias("leaf"), digest(copy_col).alias("copy"))
    siblings = F.array_join(F.transform("proof", lambda level: F.concat(level["before"], level["after"])), "")
    return (merkle.prove(rows)
            .select("doc.doc_id", "doc.leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                    merkle.fold(F.col("doc.copy"), F.col("proof")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def spelling_variants(docs: DataFrame) -> DataFrame:
    """The words of all texts, each with the more frequent word it may stand for."""
    return spelling.group_variants(spelling.count_words(docs))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds secrets, and how many of them look live.

    A source owns its documents, each of which stands for a repository."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text")
    found = secrets.find_secrets(docs, ["doc_id"], owner_col="source", repo_col="doc_id")
    base = F.filter("spans", lambda s: s["kind"] != secrets.LONE_KEY)

    def count(kind: str) -> F.Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc.doc_id", *map(count, secrets.KINDS), F.sha2(_span_text(base), 256).alias("base_sha256"),
                        _span_text("spans").alias("spans"),
                        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"))
