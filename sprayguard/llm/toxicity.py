"""Toxicity of whole texts by a weighted lexicon, matched with an Aho-Corasick automaton.

The lexicon is learned from labelled documents: words, and beginnings of words, that toxic
documents hold significantly more often. Texts are folded first, so that letters of other scripts
and digits that only look like letters don't hide a word. Phrases that clean documents use a
listed word in are exceptions. What a text's matches weigh together, for itself and by the text's
length, gives the score.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sprayguard.sources.io import materialize

# Cyrillic and Greek letters and the Latin letters they look like.
LOOKALIKES = str.maketrans("авекмнорстухіјѕԁαβεικνορτυχı", "abekmhopctyxijsdabeikvoptuxi")
# Digits and signs that stand for letters inside words.
SUBSTITUTES = str.maketrans("013457@$!|", "oieastasil")
INVISIBLE = re.compile("[\u00ad\u200b-\u200f\u2060\ufeff]")
SUBSTITUTED = re.compile(
    r"\d+(?=[^\W\d_])|(?<=[^\W\d_])\d+|(?<!\S)[@$](?=[^\W\d_])|(?<=[^\W\d_])[@$!|]+(?=[^\W\d_])"
)
BETWEEN_WORDS = re.compile(r"[\W_]+")

PREFIX_LENGTHS = range(3, 11)
TRAINING_ROWS = 40_000
LEXICON_ENTRIES = 50_000
# Entries are at least so many times (as a logarithm) as common in toxic documents as in clean ones.
LEAST_WEIGHT = 3.0
# Different entries whose counts a task holds before it hands them on.
HELD_ENTRIES = 1_000_000


def fold(text: str) -> str:
    """``text`` in lower case with look-alikes undone, as words with a space on either side of each."""
    if not text.isascii():
        text = INVISIBLE.sub("", unicodedata.normalize("NFKC", text))
    text = text.lower()
    if not text.isascii():
        text = text.translate(LOOKALIKES)
    text = SUBSTITUTED.sub(lambda found: found[0].translate(SUBSTITUTES), text)
    words = BETWEEN_WORDS.sub("  ", text).strip()
    return f" {words} " if words else ""


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of lexicon entries (exception phrases weigh nothing) and of the score's parts.

    Entries begin with a space, which stands for the start of a word; those that end with one
    match whole words only. ``parts``: constant, total weight, weight by length.
    """

    lexicon: dict[str, float]
    parts: tuple[float, float, float]


class Matcher:
    """The automaton of a lexicon. Of overlapping matches, the leftmost counts, then the longest."""

    def __init__(self, lexicon: dict[str, float]) -> None:
        import ahocorasick

        self.automaton = ahocorasick.Automaton()
        for entry, weight in lexicon.items():
            self.automaton.add_word(entry, (entry, weight))
        self.automaton.make_automaton()

    def matches(self, folded: str) -> Iterator[tuple[int, tuple[str, float]]]:
        """Last position, entry and weight of each match."""
        return self.automaton.iter_long(folded) if len(self.automaton) else iter(())

    def parts(self, text: str | None) -> tuple[float, float]:
        """The weight of all matches, and the weight per 1000 words, both on a log scale."""
        folded = fold(text or "")
        weight = sum(weight for _, (_, weight) in self.matches(folded))
        n_words = (folded.count(" ") + 1) // 2 or 1
        return math.log1p(weight), math.log1p(1000 * weight / n_words)


def _counted(rows: DataFrame, entries_of) -> DataFrame:
    """How many toxic and clean rows (``toxic`` 1 and 0) hold each entry that ``entries_of()`` finds in a text."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = entries_of(), (Counter(), Counter())

        def handed_on() -> pa.RecordBatch:
            entries = list(held[0].keys() | held[1].keys())
            columns = [pa.array(entries, pa.string()), *(pa.array([side[e] for e in entries], pa.int64()) for side in held)]
            return pa.record_batch(columns, ["entry", "n_clean", "n_toxic"])

        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"].to_pylist(), strict=True):
                held[toxic].update(found(fold(text.as_py() or "")))
                if len(held[0]) + len(held[1]) > HELD_ENTRIES:
                    yield handed_on()
                    held = (Counter(), Counter())
        yield handed_on()

    found = rows.select("text", "toxic").mapInArrow(counts, "entry string, n_clean long, n_toxic long")
    return found.groupBy("entry").agg(F.sum("n_clean").alias("n_clean"), F.sum("n_toxic").alias("n_toxic"))


def word_starts() -> callable:
    """A function that finds the different words of a folded text and their beginnings."""

    def found(folded: str) -> set[str]:
        words = {f" {word} " for word in folded.split()}
        return words | {word[: n + 1] for word in words for n in PREFIX_LENGTHS if n < len(word) - 1}

    return found


def phrases_of(lexicon: dict[str, float]) -> callable:
    """A function that finds each listed word of a folded text with the word before and the word after it."""

    def build():
        matcher = Matcher(lexicon)

        def found(folded: str) -> set[str]:
            phrases = set()
            for at, (entry, _) in matcher.matches(folded):
                start = at - len(entry) + 1
                end = folded.find(" ", start + 1)
                before = folded.rfind(" ", 0, max(start - 1, 0))
                if before >= 0:
                    phrases.add(folded[before : end + 1])
                after = folded.find(" ", end + 2)
                if after >= 0:
                    phrases.add(folded[start : after + 1])
            return phrases

        return found

    return build


def _evidence(n: Column, other: Column, total: int, other_total: int) -> Column:
    """The G statistic of an entry's counts in two classes, 0 unless the first class has more than its share."""
    share, rest = total / (total + other_total), other_total / (total + other_total)
    term = lambda seen, expected: F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)
    held = n + other
    unheld = F.lit(total + other_total) - held
    g = 2 * (
        term(n, held * share) + term(other, held * rest)
        + term(F.lit(total) - n, unheld * share) + term(F.lit(other_total) - other, unheld * rest)
    )
    return F.when(n * other_total > other * total, g).otherwise(0.0)


def _significant(counts: DataFrame, n: str, other: str, total: int, other_total: int, most: int) -> list:
    """Entries too one-sided for one of so many to be so by chance, strongest first, ``most`` at most."""
    counts = materialize(counts, "toxicity-counts")
    bar = 2 * math.log(max(counts.count(), 2))
    strength = _evidence(F.col(n), F.col(other), total, other_total)
    return counts.withColumn("evidence", strength).where(F.col("evidence") > bar).orderBy(F.desc("evidence"), "entry").limit(most).collect()


def _without_repeats(lexicon: dict[str, float]) -> dict[str, float]:
    """Leaves out entries that begin with another one of at least their weight."""
    shorter = lambda entry: (lexicon.get(entry[:n], -1.0) for n in range(2, len(entry)))
    return {entry: weight for entry, weight in lexicon.items() if max(shorter(entry), default=-1.0) < weight - 0.1}


def _fit_parts(parts: np.ndarray, toxic: np.ndarray, rows: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression by Newton's method over (total, by length), each row counted ``rows`` times."""
    x = np.column_stack([np.ones(len(parts)), parts])
    weights, ridge = np.zeros(3), np.diag([1e-3, 0.1, 0.1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (rows * (toxic - p)) - ridge @ weights
        weights = weights + np.linalg.solve((x * (rows * p * (1 - p))[:, None]).T @ x + ridge, slope)
    return tuple(weights.tolist())


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
    max_rows: int = TRAINING_ROWS, max_entries: int = LEXICON_ENTRIES,
) -> ToxicityModel:
    """Learns a lexicon, its exception phrases and the score's parts from labelled documents.

    About ``max_rows`` labels at most are used, picked at random; rows without an id or a label
    are ignored. Without any toxic and any clean document, all texts score 0.
    """
    labels = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("row_id"), F.col(label_col).cast("int").alias("toxic"))
    labels = labels.where("row_id IS NOT NULL")
    n_labels = labels.count()
    if n_labels > max_rows:
        labels = labels.sample(max_rows / n_labels, seed=42)
    # At most about max_rows short rows.
    rows = docs.select(F.col(id_col).alias("row_id"), F.col(text_col).alias("text")).join(F.broadcast(labels), "row_id")
    rows = materialize(rows, "toxicity-sample")
    sizes = {r.toxic: r["count"] for r in rows.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel({}, (-30.0, 0.0, 0.0))

    found = _significant(_counted(rows, word_starts), "n_toxic", "n_clean", sizes[1], sizes[0], max_entries)
    odds = lambda r: math.log((r.n_toxic + 0.5) / (sizes[1] + 1)) - math.log((r.n_clean + 0.5) / (sizes[0] + 1))
    lexicon = _without_repeats({r.entry: odds(r) for r in found if odds(r) >= LEAST_WEIGHT})
    if lexicon:
        harmless = _significant(_counted(rows, phrases_of(lexicon)), "n_clean", "n_toxic", sizes[0], sizes[1], max_entries)
        lexicon |= {r.entry: 0.0 for r in harmless}

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(lexicon)
        for batch in batches:
            parts = np.array([matcher.parts(text.as_py()) for text in batch["text"]]).reshape(-1, 2).round(1)
            yield pa.record_batch([pa.array(parts[:, 0]), pa.array(parts[:, 1]), batch["toxic"]], ["total", "by_length", "toxic"])

    # Rounded, both parts have some hundred values, whatever the number of rows.
    table = rows.select("text", "toxic").mapInArrow(measured, "total double, by_length double, toxic int")
    table = np.array(table.groupBy("total", "by_length", "toxic").count().collect(), float)
    return ToxicityModel(lexicon, _fit_parts(table[:, :2], table[:, 2], table[:, 3]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "toxicity") -> DataFrame:
    """``docs`` with a score from 0 to 1 of every row, higher for texts that are likelier toxic.

    Null and empty texts score like texts without any match; repeated rows score alike.
    ``score_col`` must be a new column.
    """
    names = [*docs.columns, score_col]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(model.lexicon)
        for batch in batches:
            parts = np.array([matcher.parts(text.as_py()) for text in batch.column(names.index(text_col))]).reshape(-1, 2)
            scores = 1 / (1 + np.exp(-np.clip(model.parts[0] + parts @ np.array(model.parts[1:]), -700, 700)))
            yield pa.record_batch([*batch.columns, pa.array(scores)], names)

    return docs.mapInArrow(scored, docs.withColumn(score_col, F.lit(0.0)).schema)
