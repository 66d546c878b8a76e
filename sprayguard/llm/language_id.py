"""Language of a text: averaged embeddings of hashed subwords under a linear softmax.

Subwords are runs of 2 to 4 characters of a word, its edges included. The model is trained by
stochastic gradient descent in numpy on a bounded sample of labelled rows and then applied to
whole texts on the executors. Its scores are calibrated on a part of the sample that training
didn't see, which also gives the score below which a prediction is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
BUCKETS = 1 << 15
DIMENSIONS = 16
SIZES = (2, 3, 4)
# Characters of a text that are hashed at once.
CHUNK = 1 << 20
# Labelled rows per language that the model is fitted on, as an expected number.
SAMPLE_PER_LANGUAGE = 1000
# Languages that a model can tell apart: those with the most labelled rows.
MOST_LANGUAGES = 1000
# Share of the sample that is kept for calibration.
CALIBRATION = 0.2
EPOCHS = 4
LEARNING_RATE = 0.5
# Of the predictions that aren't rejected, this share should be right.
PRECISION = 0.99
MULTIPLIERS = tuple(np.uint32(m) for m in (2654435761, 2246822519, 3266489917, 668265263))


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def subwords(text: str | None) -> Iterator[np.ndarray]:
    """Hash buckets of a text's subwords, chunk by chunk; nothing if it has no letter."""
    codes = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le", "surrogatepass"), "<u4")
    for at in range(0, len(codes) - 1, CHUNK):
        part = codes[at : at + CHUNK + max(SIZES) - 1]
        letter = _letters()[part]
        if not letter.any():
            continue
        part = np.where(letter, part, np.uint32(0))
        own = min(CHUNK, len(part))  # the characters after these belong to the next chunk
        hashed, inside = part * MULTIPLIERS[0], np.ones(len(part), bool)
        found = []
        for size in range(2, max(SIZES) + 1):
            n = len(part) - size + 1
            if n <= 0:
                break
            hashed = hashed[:n] + part[size - 1 :] * MULTIPLIERS[size - 1]
            inside = inside[:n] & (letter[size - 2 : size - 2 + n] if size > 2 else True)
            if size in SIZES:
                some = inside & (letter[:n] | letter[size - 1 :]) if size == 2 else inside
                mixed = (hashed ^ np.uint32(size)) * MULTIPLIERS[0]
                found.append((mixed[:own] >> np.uint32(32 - BUCKETS.bit_length() + 1))[some[:own]])
        yield np.concatenate(found)


@dataclass(frozen=True)
class Model:
    """``weights`` has a row of language scores per bucket: embedding times softmax layer."""

    languages: tuple[str, ...]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float
    least_score: float

    def predict(self, text: str | None) -> tuple[str, float]:
        total, n = np.zeros(len(self.languages)), 0
        for buckets in subwords(text):
            total += self.weights[buckets].sum(axis=0, dtype=np.float64)
            n += len(buckets)
        if not n or not self.languages:
            return UNKNOWN, 0.0
        scores = _softmax((total / n + self.bias) / self.temperature)
        best = int(scores.argmax())
        return self.languages[best], float(scores[best])


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(rows: list[tuple[str, np.ndarray, np.ndarray]], seed: int = 0) -> Model:
    """Fits a model to rows of a language, distinct buckets and how often each occurs."""
    languages = tuple(sorted({lang for lang, _, _ in rows}))
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(rows))
    held = order[: int(len(rows) * CALIBRATION)] if len(rows) >= 20 else order[:0]
    fitted = order[len(held) :]
    embedding = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    layer, bias = np.zeros((DIMENSIONS, len(languages))), np.zeros(len(languages))
    answer = [languages.index(lang) for lang, _, _ in rows]
    for epoch in range(EPOCHS):
        rate = LEARNING_RATE * (1 - epoch / EPOCHS)
        for i in rng.permutation(fitted):
            _, buckets, counts = rows[i]
            share = counts / counts.sum()
            mean = share @ embedding[buckets]
            error = _softmax(mean @ layer + bias)
            error[answer[i]] -= 1
            back = layer @ error
            layer -= rate * np.outer(mean, error)
            bias -= rate * 0.1 * error
            # Scaled up, as each bucket has only a small share of the mean.
            embedding[buckets] -= rate * np.minimum(share * 20, 1)[:, None] * back
    weights = embedding @ layer
    checked = held if len(held) else fitted
    logits = np.array([c @ weights[b] / c.sum() + bias for _, b, c in (rows[i] for i in checked)])
    right = np.array([answer[i] for i in checked])
    temperatures = np.geomspace(0.05, 20, 60)
    losses = [-np.log(np.maximum(_softmax(logits / t)[np.arange(len(right)), right], 1e-12)).mean() for t in temperatures]
    temperature = float(temperatures[int(np.argmin(losses))])
    scores = _softmax(logits / temperature)
    return Model(languages, weights.astype(np.float32), bias, temperature, _least_score(scores, right))


def _least_score(scores: np.ndarray, right: np.ndarray) -> float:
    """The lowest score from which on the predictions reach ``PRECISION``; 0 if all together do."""
    top, hit = scores.max(axis=1), scores.argmax(axis=1) == right
    order = np.argsort(-top)
    precision = np.cumsum(hit[order]) / np.arange(1, len(order) + 1)
    if precision[-1] >= PRECISION:
        return 0.0
    enough = np.flatnonzero(precision >= PRECISION)
    return float(top[order[enough[-1]]]) if len(enough) else 1.0


def fit_language_model(
    labelled: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    per_language: int = SAMPLE_PER_LANGUAGE,
    most_languages: int = MOST_LANGUAGES,
) -> Model:
    """A model of about ``per_language`` different rows of each language, or all it has, picked by a hash.

    Rows without a language or a letter teach nothing, and repeated rows teach once. Of more than
    ``most_languages`` languages, those with the most rows are learned. What reaches the driver is
    at most one count per hash bucket and picked row, however long the texts are.
    """
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.xxhash64(id_col, text_col).alias("row"))
    rows = rows.where(F.col("lang").isNotNull())
    sizes = rows.groupBy("lang").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "lang").limit(most_languages)
    found = rows.join(F.broadcast(sizes), "lang").where(F.pmod("row", F.col("n")) < per_language)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text, row in zip(batch["lang"], batch["text"], batch["row"], strict=True):
                total = np.zeros(BUCKETS, np.int64)
                for buckets in subwords(text.as_py()):
                    total += np.bincount(buckets, minlength=BUCKETS)
                seen = np.flatnonzero(total)
                if len(seen):
                    columns = [lang.as_py(), row.as_py(), seen.astype("<i4").tobytes(), total[seen].astype("<f4").tobytes()]
                    yield pa.record_batch([pa.array([c]) for c in columns], ["lang", "row", "buckets", "counts"])

    seen = found.mapInArrow(counted, "lang string, row long, buckets binary, counts binary")
    sample = seen.groupBy("lang", "row").agg(F.first("buckets").alias("buckets"), F.first("counts").alias("counts")).collect()
    sample = sorted((r["lang"], bytes(r["buckets"]), bytes(r["counts"])) for r in sample)
    if not sample:
        return Model((), np.zeros((BUCKETS, 0), np.float32), np.zeros(0), 1.0, 1.0)
    return train([(lang, np.frombuffer(b, "<i4"), np.frombuffer(c, "<f4").astype(float)) for lang, b, c in sample])


def predict_languages(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``lang_pred``, ``score`` and ``accepted`` of every row, from the whole text.

    A text that is null or has no letter is ``und`` with score 0 and never accepted; so is every
    text if the model had no labelled rows.
    """

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(text.as_py()) for text in batch["text"]]
            lang = pa.array([x for x, _ in found], pa.string())
            score = pa.array([x for _, x in found], pa.float64())
            accepted = pa.array([x != UNKNOWN and s >= model.least_score for x, s in found], pa.bool_())
            yield pa.record_batch([batch["id"], lang, score, accepted], ["id", "lang_pred", "score", "accepted"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(of_batches, "id long, lang_pred string, score double, accepted boolean")


def keep_recognised(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """The rows whose predicted language is accepted, with all their columns; each row is judged by itself."""
    at = docs.columns.index(text_col)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = (model.predict(text.as_py()) for text in batch.column(at))
            yield batch.filter(pa.array([lang != UNKNOWN and score >= model.least_score for lang, score in found], pa.bool_()))

    return docs.mapInArrow(of_batches, docs.schema)


def held_out(doc_id: str = "doc_id", remainder: int = 2, parts: int = 4):
    """Rows that a model must not learn from: those whose id's checksum leaves ``remainder``."""
    return F.crc32(F.col(doc_id).cast("string")) % parts == remainder
