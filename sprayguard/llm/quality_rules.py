"""Quality rules for documents, evaluated as a cascade that stops at the first failure.

All measures are built-in Spark functions over the whole text; a text never leaves its row.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"
WHITE_CHARS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 8
# Rows on which a rule's cost and rejections are estimated.
SAMPLE_ROWS = 2000


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    """The words of a text: what lies between ASCII white space. A null text has none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), lambda w: w != "")


def n_chars_of(text: Column, chars: str) -> Column:
    """How many characters of a text are among ``chars``."""
    text = F.coalesce(text, F.lit(""))
    return (F.length(text) - F.length(F.translate(text, chars, ""))).cast("long")


def n_word_chars(text: Column) -> Column:
    """Code points of a text that belong to words."""
    return F.length(F.translate(F.coalesce(text, F.lit("")), WHITE_CHARS, "")).cast("long")


def n_repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line of the text."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: F.translate(x, WHITE_CHARS, "") != "")
    return _bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def _run_hashes(words: Column) -> Column:
    """A hash for each run of ``WINDOW_WORDS`` words, made by doubling: pairs of words, pairs of pairs and so on."""
    hashes = F.transform(words, lambda x: F.xxhash64(x))
    for doubling in range(WINDOW_WORDS.bit_length() - 1):
        hashes = _bound(hashes, _paired_at(1 << doubling))
    return hashes


def _paired_at(apart: int) -> Callable[[Column], Column]:
    def paired(h: Column) -> Column:
        n = F.greatest(F.size(h) - apart, F.lit(0))
        return F.zip_with(F.slice(h, 1, n), F.slice(h, 1 + apart, n), lambda a, b: F.xxhash64(a, b))

    return paired


def n_repeated_words(words: Column) -> Column:
    """Words that lie in a run of ``WINDOW_WORDS`` (a power of two) words found at least twice in the text.

    Every run is hashed. Only where hashes repeat are they sorted with their places; runs that
    have an equal neighbour then cover words, and one pass over the places in order counts each
    covered word once.
    """

    def covered(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        # The pass emits a place when its hash equals the one before or after it.
        start = F.struct(F.lit(None).cast("long").alias("h"), F.lit(-1).alias("i"), F.lit(False).alias("again"))
        runs = _bound(
            placed,
            lambda p: F.zip_with(
                p,
                F.concat(F.array(start), F.transform(p, lambda x: F.struct(x["h"], x["i"], F.lit(False).alias("again")))),
                lambda x, before: F.struct(
                    F.coalesce(x["h"] == before["h"], F.lit(False)).alias("again"), x["i"].alias("i"), before["i"].alias("before")
                ),
            ),
        )
        places = F.array_sort(
            F.array_distinct(F.flatten(F.transform(F.filter(runs, lambda x: x["again"]), lambda x: F.array(x["before"], x["i"]))))
        )
        counted = F.aggregate(
            places,
            F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
            lambda s, i: F.struct(
                (s["n"] + i + WINDOW_WORDS - F.greatest(s["end"], i)).alias("n"), (i + WINDOW_WORDS).alias("end")
            ),
        )
        return counted["n"]

    repeated = _bound(
        _run_hashes(words), lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0)
    )
    return F.when(F.size(words) > WINDOW_WORDS, repeated).otherwise(0).cast("long")


@dataclass(frozen=True)
class Rule:
    """A named condition under which a document is rejected; null counts as not rejected."""

    name: str
    fails: Column


def measured_rules() -> tuple[Rule, ...]:
    """Rules over the columns ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words`` and ``text``."""
    c = F.col
    return (
        Rule("few_words", c("n_words") < 20),
        Rule("repeated_words", 100 * c("n_repeat_words") > 30 * c("n_words")),
        *_plain_rules(c("text"), c("n_words"), c("word_chars"), c("n_symbols"), c("n_dup_lines")),
    )


def text_rules(text: Column) -> tuple[Rule, ...]:
    """The same rules straight from the text, so that a document pays only for those it reaches."""
    w = words(text)
    return (
        Rule("few_words", F.size(w) < 20),
        Rule("repeated_words", _bound(w, lambda x: 100 * n_repeated_words(x) > 30 * F.size(x))),
        *_plain_rules(text, F.size(w), n_word_chars(text), n_chars_of(text, SYMBOLS), n_repeated_lines(text)),
    )


def _plain_rules(text: Column, n_words: Column, word_chars: Column, n_symbols: Column, n_dup_lines: Column) -> tuple[Rule, ...]:
    capitals = F.length(F.regexp_replace(text, r"[^\p{Lu}]+", ""))
    return (
        Rule("symbols", 100 * n_symbols > 5 * word_chars),
        Rule("capitals", 100 * capitals > 50 * word_chars),
        Rule("repeated_lines", 100 * n_dup_lines > 50 * F.size(F.split(text, "\n"))),
        Rule("word_length", (word_chars < 2 * n_words) | (word_chars > 25 * n_words)),
    )


def order_rules(docs: DataFrame, rules: Sequence[Rule], sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """The rules by falling number of rejections per second of cost, both estimated on a sample.

    The order decides how long a cascade takes and which of several failures it names, never
    which documents it rejects. The sample is the table's first ``sample_rows`` rows; reading them
    stops as soon as there are enough, so the table's size and partitions don't matter.
    """
    rows = docs.take(sample_rows)
    n, sample = len(rows), docs.sparkSession.createDataFrame(rows, docs.schema).cache()
    sample.count()
    worth = {}
    for rule in rules if n else ():
        start = time.perf_counter()
        rejected = sample.select(F.count_if(rule.fails)).first()[0]
        worth[rule.name] = (rejected + 0.5) / (n * (time.perf_counter() - start))
    sample.unpersist()
    return sorted(rules, key=lambda r: -worth.get(r.name, 0))


def first_failure(rules: Sequence[Rule]) -> Column:
    """The name of the first rule that a row fails, null if it passes all; later rules aren't evaluated."""
    found = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in rules:
        found = found.when(rule.fails, F.lit(rule.name))
    return found


def quality_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document with its measures and ``rejected_by``, null for those that pass.

    A null or empty text has no words and is rejected. Repeated rows are judged alike.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    split = docs.select(F.col(id_col), text.alias("text"), words(text).alias("words"))
    measured = split.select(
        id_col,
        "text",
        F.size("words").cast("long").alias("n_words"),
        n_word_chars(F.col("text")).alias("word_chars"),
        n_chars_of(F.col("text"), SYMBOLS).alias("n_symbols"),
        n_repeated_lines(F.col("text")).alias("n_dup_lines"),
        n_repeated_words(F.col("words")).alias("n_repeat_words"),
    )
    # What a rule costs shows on texts; here, the measures are there already.
    order = [rule.name for rule in order_rules(docs.select(F.col(text_col).alias("text")), text_rules(F.coalesce("text", F.lit(""))))]
    rules = sorted(measured_rules(), key=lambda rule: order.index(rule.name))
    return measured.withColumn("rejected_by", first_failure(rules)).drop("text")


def keep_good(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that pass every rule, with all their columns."""
    rules = text_rules(F.coalesce(F.col(text_col), F.lit("")))
    return docs.where(first_failure(order_rules(docs.select(text_col), rules)).isNull())
