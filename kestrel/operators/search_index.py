"""A search index over the texts of pages: which word occurs where, and how well it
sets a page apart (BM25 weights; Robertson and Zaragoza, 2009)."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.operators.links import container_text
from kestrel.session import small_batches

#: Letters, marks and numbers of any script.
WORD = r"[\p{L}\p{M}\p{N}]+"
#: How soon further occurrences of a word stop to matter, and how much long pages are held back.
SATURATION, LENGTH_SHARE = 1.2, 0.75


def word_occurrences(articles: DataFrame) -> DataFrame:
    """``(word, page, n)``: how often each page uses each word in its body, over all
    records of the page (``page, html``).  Words are in lower case."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [container_text(html or "") for html in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("page"), pa.array(texts, pa.string())], ["page", "text"])

    words = F.regexp_extract_all("text", F.lit(WORD), F.lit(0))
    return (small_batches(articles).select("page", "html").mapInArrow(read, "page string, text string")
            .select("page", F.explode(words).alias("word"))
            .groupBy(F.lower("word").alias("word"), "page").agg(F.count(F.lit(1)).alias("n")))


def weigh(occurrences: DataFrame, state_dir: str) -> DataFrame:
    """``occurrences`` with the ``weight`` of each word on each page.

    The counts by word and by page are stored before they are joined, so that the
    rows of a word found on most pages can be split among tasks.
    """
    spark = occurrences.sparkSession
    occurrences.groupBy("word").agg(F.count(F.lit(1)).alias("pages")).write.parquet(f"{state_dir}/words")
    occurrences.groupBy("page").agg(F.sum("n").alias("length")).write.parquet(f"{state_dir}/pages")
    words, pages = (spark.read.parquet(f"{state_dir}/{name}") for name in ("words", "pages"))
    n_pages, mean_length = pages.agg(F.count(F.lit(1))).scalar(), pages.agg(F.avg("length")).scalar()
    rarity = F.log1p((n_pages - F.col("pages") + 0.5) / (F.col("pages") + 0.5))
    size = 1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / mean_length
    weight = rarity * (SATURATION + 1) * F.col("n") / (F.col("n") + SATURATION * size)
    return occurrences.join(words, "word").join(pages, "page").select("word", "page", "n", weight.alias("weight"))
