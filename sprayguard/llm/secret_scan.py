"""Secrets in texts: known shapes by pattern, unknown ones by the entropy of their characters.

Built-in Spark functions only. A span is ``kind``, ``start`` and ``end`` in code points, the
end exclusive.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_letters, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Shape:
    """A pattern whose matches are secrets if their ``group`` has at least ``least`` characters.

    Shorter matches are dropped after matching, so they still use up the text they cover.
    """

    kind: str
    pattern: str
    group: int
    least: int


SHAPES = (
    Shape("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Shape("access", r"AKIA[A-Z0-9]+", 0, 20),
    Shape("hex", r"[0-9a-f]+", 0, 24),
)

# Candidates for the entropy scan: long runs of these characters that mix letters and digits.
SIGNS = digits + ascii_letters + "+/_=-"
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
# Bits per character from which a window looks random, by the characters that a candidate uses.
ENTROPY = (("^[0-9a-fA-F]+$", 3.0), ("^[0-9A-Za-z]+$", 3.7), ("", 3.9))
# Random-looking strings that are no secrets: UUIDs, digests named as such in links, alphabets
# and placeholders.
ALLOWED = (
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"(?i)^sha(1|256|384|512)[-_=]",
    r"(?i)abcdefghij|0123456789|1234567890|example|placeholder|xxxxxx",
)
SPAN = "array<struct<start:int,rank:int,end:int,kind:string>>"


def _bound(value: Column, use) -> Column:
    return F.transform(F.array(value), use)[0]


def _placed(pieces: Column, hits: Column) -> Column:
    """Start and end of every hit, from the lengths of hits and of the pieces of text between them."""
    lengths = F.zip_with(
        F.slice(pieces, 1, F.size(hits)), hits, lambda p, h: F.struct(F.length(p).alias("gap"), F.length(h).alias("hit"))
    )
    return F.aggregate(
        lengths,
        F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,end:int>>)").alias("spans")),
        lambda s, x: F.struct(
            (s["at"] + x["gap"] + x["hit"]).alias("at"),
            F.concat(
                s["spans"],
                F.array(F.struct((s["at"] + x["gap"]).alias("start"), (s["at"] + x["gap"] + x["hit"]).alias("end"))),
            ).alias("spans"),
        ),
        lambda s: s["spans"],
    )


def _spans(text: Column, shape: Shape, rank: int) -> Column:
    hits, found = F.regexp_extract_all(text, F.lit(shape.pattern), F.lit(0)), F.expr(f"cast(array() as {SPAN})")
    secrets = hits if shape.group == 0 else F.regexp_extract_all(text, F.lit(shape.pattern), F.lit(shape.group))
    long_enough = lambda x: F.length(x) >= shape.least

    def kept(hits: Column) -> Column:
        placed = F.zip_with(
            _placed(F.split(text, shape.pattern, -1), hits), secrets, lambda p, s: F.struct(p.alias("p"), long_enough(s).alias("ok"))
        )
        return F.transform(
            F.filter(placed, lambda x: x["ok"]),
            lambda x: F.struct(
                x["p"]["start"].alias("start"), F.lit(rank).alias("rank"), x["p"]["end"].alias("end"), F.lit(shape.kind).alias("kind")
            ),
        )

    # Most texts have no match that is long enough; only the others are split to place theirs.
    return _bound(hits, lambda h: F.when(F.exists(h, long_enough), kept(h)).otherwise(found))


def peak_entropy(value: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits per character, of any ``window`` of the ``SIGNS`` in a row.

    The window slides by one character at a time and takes the count of each sign along. Only the
    counts of the character that leaves and the one that enters change, so the running sum of
    count * log2(count) is adjusted by these two alone, and the time grows with the length.
    """
    term = lambda n: F.when(n > 1, n * F.log2(n.cast("double"))).otherwise(0.0)
    signs = F.transform(F.split(value, ""), lambda char: F.instr(F.lit(SIGNS), char))

    def peak(signs: Column) -> Column:
        def slide(s: Column, i: Column) -> Column:
            enters, leaves = F.get(signs, i) - 1, F.coalesce(F.get(signs, i - window), F.lit(0)) - 1
            out = F.coalesce(F.get(s["counts"], leaves), F.lit(0))
            into = F.get(s["counts"], enters) - (enters == leaves).cast("int")
            total = s["sum"] - term(out) + term(out - 1) + term(into + 1) - term(into)
            counts = F.transform(s["counts"], lambda n, sign: n + (sign == enters).cast("int") - (sign == leaves).cast("int"))
            entropy = F.when(i >= window - 1, F.log2(F.lit(float(window))) - total / window).otherwise(0.0)
            return F.struct(counts.alias("counts"), total.alias("sum"), F.greatest(s["peak"], entropy).alias("peak"))

        start = F.struct(F.array_repeat(F.lit(0), len(SIGNS)).alias("counts"), F.lit(0.0).alias("sum"), F.lit(0.0).alias("peak"))
        return F.aggregate(F.sequence(F.lit(0), F.length(value) - 1), start, slide, lambda s: s["peak"])

    return F.when(F.length(value) < window, 0.0).otherwise(_bound(signs, peak))


def _mixed(value: Column) -> Column:
    return value.rlike("[0-9]") & value.rlike("[A-Za-z]")


def _looks_random(value: Column, allowed: Sequence[str]) -> Column:
    least = F.lit(None).cast("double")
    for pattern, bits in reversed(ENTROPY):
        least = F.when(value.rlike(pattern), F.lit(bits)).otherwise(least)
    suppressed = F.lit(False)
    for pattern in allowed:
        suppressed = suppressed | value.rlike(pattern)
    return _mixed(value) & ~suppressed & (peak_entropy(value) >= least)


def _random_spans(text: Column, rank: int, allowed: Sequence[str]) -> Column:
    hits, none = F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)), F.expr(f"cast(array() as {SPAN})")

    def kept(hits: Column) -> Column:
        judged = F.zip_with(
            _placed(F.split(text, CANDIDATE, -1), hits), hits, lambda p, h: F.struct(p.alias("p"), _looks_random(h, allowed).alias("ok"))
        )
        return F.transform(
            F.filter(judged, lambda x: x["ok"]),
            lambda x: F.struct(
                x["p"]["start"].alias("start"), F.lit(rank).alias("rank"), x["p"]["end"].alias("end"), F.lit("random").alias("kind")
            ),
        )

    return _bound(hits, lambda h: F.when(F.exists(h, _mixed), kept(h)).otherwise(none))


def find_secrets(
    docs: DataFrame, text_col: str = "text", spans_col: str = "secret_spans", allowed: Sequence[str] = ALLOWED
) -> DataFrame:
    """``docs`` with an array of ``start``, ``rank``, ``end`` and ``kind`` per text, in order of start.

    Spans of the known shapes always stay, also where they overlap. The entropy scan adds spans
    of kind ``random`` that overlap none of them and that ``allowed`` doesn't match. A null
    or empty text has no spans.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    shaped = docs.withColumn(spans_col, F.concat(*(_spans(text, s, i) for i, s in enumerate(SHAPES))))
    extra = _bound(
        F.col(spans_col),
        lambda known: F.concat(
            known,
            F.filter(
                _random_spans(text, len(SHAPES), allowed),
                lambda x: ~F.exists(known, lambda k: (x["start"] < k["end"]) & (k["start"] < x["end"])),
            ),
        ),
    )
    return shaped.withColumn(spans_col, F.array_sort(extra))


def masked(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """The text with every span, or run of overlapping spans, replaced by ``mask``."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    done = F.aggregate(
        spans,
        start,
        lambda s, x: F.struct(
            F.greatest(s["at"], x["end"]).alias("at"),
            F.when(x["start"] < s["at"], s["text"])
            .otherwise(F.concat(s["text"], F.substring(text, s["at"] + 1, x["start"] - s["at"]), F.lit(mask)))
            .alias("text"),
        ),
        lambda s: F.concat(s["text"], F.substring(text, s["at"] + 1, F.length(text))),
    )
    return F.when(F.size(spans) > 0, done).otherwise(text)


def mask_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the secrets in their texts masked; texts without any stay as they are."""
    found = find_secrets(docs, text_col, "__secret_spans")
    return found.withColumn(text_col, masked(F.col(text_col), F.col("__secret_spans"))).drop("__secret_spans")
