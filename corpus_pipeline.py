"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, sf_dir) and works on all documents that the stage before it kept.
Stages before the last return the columns of the documents table, so any of them can be left
out or run alone. ``run`` writes each stage's result to the shared folder before the next reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprayguard.llm.language_id import fit_language_model, keep_recognised
from sprayguard.llm.packing import pack_documents
from sprayguard.llm.quality_rules import keep_good
from sprayguard.llm.queries import WORD_TOKENIZER
from sprayguard.llm.secret_scan import mask_secrets
from sprayguard.llm.simhash import simhash_duplicates
from sprayguard.llm.word_tokens import read_tokenizer
from sprayguard.sources.io import materialize


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return keep_good(docs)


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is recognised with enough certainty."""
    return keep_recognised(docs, fit_language_model(docs))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that of the smallest id, of each group of near copies; all documents without an id.

    Rows are numbered for this, as an id may come more than once, with the same text or another.
    """
    rows = materialize(docs.withColumn("row_number", F.monotonically_increasing_id()), "numbered-documents")
    known = rows.where("doc_id IS NOT NULL")
    found = simhash_duplicates(known, shingle_words=3, max_bits=3, id_col="row_number")
    first = F.min(F.struct("doc_id", "row_number"))["row_number"].alias("row_number")
    grouped = found.select(F.col("id").alias("row_number"), "component").join(known.select("row_number", "doc_id"), "row_number")
    kept = grouped.groupBy("component").agg(first).select("row_number")
    return known.join(kept, "row_number", "left_semi").unionByName(rows.where("doc_id IS NULL")).select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets in their texts masked and ``n_chars`` brought up to date."""
    return mask_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 tokens, with its token ids."""
    return pack_documents(docs, read_tokenizer(None, WORD_TOKENIZER), with_ids=True)


STAGES = [
    ("quality rules", good_documents),
    ("language ID", known_languages),
    ("near copies", distinct_documents),
    ("secret scan", without_secrets),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
