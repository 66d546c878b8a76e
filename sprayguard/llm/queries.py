"""The corpus operators applied to whole tables, one job per result.

Each job takes the session and the folder with the tables. Tokenizer files come from the folder
that the environment variable TOKENIZER_DIR names on the driver.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sprayguard.llm.language_id import fit_language_model, held_out, predict_languages
from sprayguard.llm.manifest import build_manifest, folded, proof_digest, row_digest
from sprayguard.llm.neighbour_graph import embedding_duplicates
from sprayguard.llm.packing import pack_documents
from sprayguard.llm.page_text import extract_text
from sprayguard.llm.piece_sampling import read_model, sample_pieces
from sprayguard.llm.quality_rules import quality_report
from sprayguard.llm.secret_scan import SHAPES, find_secrets
from sprayguard.llm.simhash import simhash_duplicates
from sprayguard.llm.token_alignment import align_tokens
from sprayguard.llm.token_counts import count_batch, token_totals
from sprayguard.llm.toxicity import fit_toxicity, score_toxicity
from sprayguard.llm.word_tokens import read_tokenizer
from sprayguard.session import new_work_dir
from sprayguard.sources.io import BatchLog

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def corpus_token_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version, after the last of several batches."""
    log, tokenizer = BatchLog(spark, new_work_dir(spark, "token-counts")), read_tokenizer(None, WORD_TOKENIZER)
    for batch_id, docs in enumerate(document_states(spark.read.parquet(f"{sf_dir}/documents.parquet"))):
        count_batch(docs, log, batch_id, tokenizer, "word_bpe_49k")
    return token_totals(spark, log)


def document_states(docs: DataFrame) -> list[DataFrame]:
    """States of a growing corpus that end with ``docs``: each step inserts, revises and deletes some documents.

    Of every 20 documents, each step inserts one, revises one that had half its text, and deletes
    one that has a negative id. Documents without an id are told apart by their texts.
    """
    docs = docs.select("doc_id", "source", "lang", "text")
    key = F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id")).otherwise(F.xxhash64("text"))
    is_part = lambda *parts: F.pmod(key, F.lit(20)).isin(*parts)
    half = F.expr("left(text, cast(length(text) / 2 as int))")

    def before(inserted: list[int], revised: list[int], deleted: list[int]) -> DataFrame:
        there = docs.where(~is_part(*inserted)).withColumn("text", F.when(is_part(*revised), half).otherwise(F.col("text")))
        return there.unionByName(docs.where(is_part(*deleted)).withColumn("doc_id", -1 - F.col("doc_id")))

    return [before([0, 1], [2, 3], [4, 5]), before([1], [3], [5]), docs]


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and group of near copies of every document, by 3-word shingles and 3 bits."""
    found = simhash_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), shingle_words=3, max_bits=3)
    fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select(F.col("id").alias("doc_id"), fingerprint.alias("fingerprint"), F.col("component").alias("component_id"))


def near_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links at cosine 0.9 or more and group of every embedding; the smallest id of a group is kept."""
    found = embedding_duplicates(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), threshold=0.9)
    return found.select(
        F.col("id").alias("vec_id"),
        "n_links",
        F.col("component").alias("component_id"),
        F.col("id").eqNullSafe(F.col("component")).alias("kept"),
    )


def sampled_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A sampled segmentation of every document, with whether it decodes to the same text."""
    found = sample_pieces(spark.read.parquet(f"{sf_dir}/documents.parquet"), read_model(None, PIECE_MODEL))
    return found.select(F.col("id").alias("doc_id"), F.size("ids").cast("long").alias("n_pieces"), "ids", "restored")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document, by a model that never saw the held-out quarter."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = fit_language_model(docs.where(~held_out("doc_id")))
    return predict_languages(docs, model).select(
        F.col("id").alias("doc_id"), held_out("id").alias("held_out"), "lang_pred", "score", "accepted"
    )


def _listed(spans: Column) -> Column:
    place = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    return F.array_join(F.transform(spans, place), ",")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document: counts by known shape, a digest of their places, and all spans."""
    found = find_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet")).select("doc_id", "secret_spans")
    count = lambda kind: F.size(F.filter("secret_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    shaped = F.filter("secret_spans", lambda s: s["rank"] < len(SHAPES))
    return found.select(
        "doc_id",
        *(count(shape.kind) for shape in SHAPES),
        F.sha2(_listed(shaped), 256).alias("base_sha256"),
        _listed(F.col("secret_spans")).alias("spans"),
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality measures of every document and whether the rules keep it."""
    measured = quality_report(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return measured.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        F.col("rejected_by").isNull().alias("kept"),
    )


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), read_tokenizer(None, WORD_TOKENIZER))


def dataset_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place in a Merkle tree by source, and what a check against the root finds.

    To show that the check works, every fifth document by checksum comes back with its capitals lost.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "source", "lang", "n_chars", "text")
    changed = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    text = F.when(changed, F.translate("text", ascii_uppercase, ascii_lowercase)).otherwise(F.col("text"))
    docs = docs.withColumn("returned", row_digest("doc_id", "source", "lang", "n_chars", text))
    found = build_manifest(docs, ["doc_id", "source", "lang", "n_chars", "text"], keep=["returned"])
    return found.select(
        "doc_id", "leaf", "subroot", "root",
        proof_digest(F.col("proof")).alias("proof_sha256"),
        folded(F.col("returned"), F.col("proof")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, by a lexicon that never saw the held-out quarter."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = fit_toxicity(docs.where(~held_out("doc_id")), labels.where(~held_out("doc_id")))
    return score_toxicity(docs, model).select(
        "doc_id", held_out("doc_id").alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.3).cast("int").alias("predicted")
    )


def aligned_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How a byte-level tokenizer and a SentencePiece model cut every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return align_tokens(docs, read_tokenizer(None, BYTE_TOKENIZER), read_model(None, PIECE_MODEL))
