"""Secret spans against a plain scan of random texts, and the time that long tokens take. All secrets are made up."""

import random
import re
import time

from sprayguard.llm.secret_scan import SHAPES, find_secrets

PARTS = ["token", "PASSWORD", "api_key", "secret", ":", "=", " ", '"', "'", "AKIA", "ABCDEFGH12345678", "0123abcdef", "deadbeef", "ñ", "🎉", "\n", "x9", "-", "q"]


def plain_spans(text):
    found = []
    for rank, shape in enumerate(SHAPES):
        for match in re.finditer(shape.pattern, text):
            if len(match[shape.group]) >= shape.least:
                found.append((match.start(), rank, match.end(), shape.kind))
    return sorted(found)


def test_known_shapes_match_a_plain_scan(spark):
    rng = random.Random(3)
    rows = [(n, "".join(rng.choices(PARTS, k=rng.randrange(80)))) for n in range(1500)] + [(None, None), (None, "")]
    found = find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == len(rows)
    for row in found:
        assert [tuple(s) for s in row.secret_spans if s.kind != "random"] == plain_spans(row.text or "")


def test_time_grows_with_the_length_of_a_token(spark):
    rng = random.Random(4)

    def seconds(length):
        token = "".join(rng.choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", k=length))
        docs = spark.createDataFrame([(f"a {token} b {'x' * length}",)], "text string")
        start = time.perf_counter()
        spans = find_secrets(docs).first().secret_spans
        assert [tuple(s) for s in spans] == [(2, len(SHAPES), 2 + length, "random")]
        return time.perf_counter() - start

    seconds(2_000)
    assert seconds(80_000) < 8 * seconds(20_000) + 1


def test_no_rows(spark):
    assert find_secrets(spark.createDataFrame([], "text string")).count() == 0
