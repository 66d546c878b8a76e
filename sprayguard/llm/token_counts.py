"""Token totals of a changing corpus, kept up to date by signed changes.

A batch compares the documents with what earlier batches counted. New documents add their
tokens, deleted ones take theirs away, and revised ones do both. Only texts that are new or
revised are tokenized. Totals are sums of changes, so batches can be added up in any order.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprayguard.llm.word_tokens import word_tokens
from sprayguard.sources.io import BatchLog

GROUP = ["source", "lang", "tokenizer_version"]
DOCUMENT = ["doc_id", *GROUP, "text_hash"]
DOCUMENT_SCHEMA = "doc_id long, source string, lang string, tokenizer_version string, text_hash long, n_tokens long, n_docs long"
TOTAL_SCHEMA = "source string, lang string, tokenizer_version string, n_docs long, n_tokens long"


def _counted(rows: DataFrame, tokenizer: str) -> DataFrame:
    """``rows`` with the number of tokens in place of their text."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_tokens(tokenizer)
        for batch in batches:
            counts = pa.array([len(tokens.ids(text.as_py() or b"")) // 4 for text in batch["text"]], pa.int64())
            yield pa.record_batch([*(batch[c] for c in DOCUMENT), counts], [*DOCUMENT, "n_tokens"])

    schema = DOCUMENT_SCHEMA.removesuffix(", n_docs long")
    return rows.select(*DOCUMENT, F.col("text").cast("binary").alias("text")).mapInArrow(of_batches, schema)


def count_batch(docs: DataFrame, log: BatchLog, batch_id: int, tokenizer: str, version: str) -> None:
    """Bring the totals for one tokenizer version in line with ``docs``, as batch ``batch_id``.

    ``docs`` has ``doc_id``, ``source``, ``lang`` and ``text``. A null text has no tokens but
    counts as a document, null sources and languages form groups of their own, and repeated
    rows count as often as they come. A batch that is already committed is left alone.
    """
    if log.has(batch_id):
        return
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        "source",
        "lang",
        F.lit(version).alias("tokenizer_version"),
        F.xxhash64("text").alias("text_hash"),
        "text",
    )
    attempt = log.attempt()
    if earlier := log.attempts():
        known = log.spark.read.schema(DOCUMENT_SCHEMA).parquet(*(f"{a}/documents" for a in earlier))
        known = known.where(F.col("tokenizer_version") == version)
        now = rows.select(*DOCUMENT, F.lit(None).cast("long").alias("n_tokens"), F.lit(1).cast("long").alias("n_docs"))
        before = known.withColumn("n_docs", -F.col("n_docs"))
        changes = now.unionByName(before).groupBy(*DOCUMENT).agg(F.max("n_tokens").alias("n_tokens"), F.sum("n_docs").alias("n_docs"))
        changes = changes.where("n_docs <> 0")
        changes.write.parquet(f"{attempt}/changes")
        changes = log.spark.read.parquet(f"{attempt}/changes")
        # Ids may be null, so they are compared as such.
        same = lambda a, b: a["doc_id"].eqNullSafe(b["doc_id"]) & (a["text_hash"] == b["text_hash"])
        uncounted = changes.where("n_tokens IS NULL").select("doc_id", "text_hash").distinct()
        new_texts = rows.join(uncounted, same(rows, uncounted), "left_semi")
        tokens = _counted(new_texts, tokenizer).groupBy("doc_id", "text_hash").agg(F.max("n_tokens").alias("found"))
        signed = changes.join(tokens, same(changes, tokens), "left").select(
            *(changes[name] for name in DOCUMENT), F.coalesce("n_tokens", "found").alias("n_tokens"), "n_docs"
        )
    else:
        signed = _counted(rows, tokenizer).withColumn("n_docs", F.lit(1).cast("long"))
    signed.write.parquet(f"{attempt}/documents")
    written = log.spark.read.schema(DOCUMENT_SCHEMA).parquet(f"{attempt}/documents")
    totals = written.groupBy(*GROUP).agg(
        F.sum("n_docs").alias("n_docs"), F.sum(F.col("n_docs") * F.col("n_tokens")).alias("n_tokens")
    )
    totals.write.parquet(f"{attempt}/totals")
    log.commit(batch_id, attempt)


def token_totals(spark: SparkSession, log: BatchLog) -> DataFrame:
    """``n_docs`` and ``n_tokens`` by source, language and tokenizer version; no row for empty groups."""
    committed = log.attempts()
    if not committed:
        return spark.createDataFrame([], TOTAL_SCHEMA)
    changes = spark.read.schema(TOTAL_SCHEMA).parquet(*(f"{a}/totals" for a in committed))
    return changes.groupBy(*GROUP).agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens")).where("n_docs <> 0")
