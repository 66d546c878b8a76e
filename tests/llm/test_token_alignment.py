"""Aligned tokens against a plain merge of both tokenizers' ends. All texts are made up."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from sprayguard.llm.piece_sampling import read_model
from sprayguard.llm.token_alignment import TokenizerPair, align_tokens, crossing
from sprayguard.llm.word_tokens import read_tokenizer

PARTS = ["a", "Bc", " ", "  ", "\n", "\t", "'s", "'ll", "1", "23", ".", "é", "ß", "\u3000", "🎉", "中", "the", "\r", "\x85", "<|endoftext|>"]
DOCS = "doc_id long, text string, n_links long, pair string"


@pytest.fixture(scope="module")
def models():
    return read_tokenizer(None, "byte_bpe_50k.json"), read_model(None, "piece_bpe_32k.model")


def plain(pair, text):
    """Links and groups of a text, found by walking over its bytes."""
    if not text:
        return [], [], None
    ((a, b),) = pair.encode([text])
    spans = []
    for ids, tokens in ((a, pair.a_bytes), (b, pair.b_bytes)):
        assert b"".join(tokens[n] for n in ids) == f" {text}".encode()
        spans.append([at for at, n in enumerate(ids) for _ in tokens[n]])
    links = list(dict.fromkeys(zip(*spans, strict=True)))
    groups, cut = [], True
    for at, (i, j) in enumerate(links):
        if cut:
            groups.append(([], []))
        for side, token in zip(groups[-1], (i, j), strict=True):
            if token not in side:
                side.append(token)
        cut = at + 1 < len(links) and links[at + 1][0] > i and links[at + 1][1] > j
    return [(a[i], b[j]) for i, j in links], [([a[i] for i in x], [b[j] for j in y]) for x, y in groups], (len(a), len(b))


def test_alignment_matches_a_plain_merge(spark, models):
    texts = ["The sprayer unfolds.", "Überwinterung, naïve", "🎉🎉 x", "a  b\n\n\tc", "<s> </s> <|endoftext|> [INST]", "果樹園の霧", "1234567 '''s", "", None, "\u0000 nul"]
    texts += [" ".join(f"word{n} leafiness" for n in range(2000)), texts[0], texts[0]]
    docs = spark.createDataFrame([(n, t, 5, "x") for n, t in enumerate(texts)] + [(None, "no id", 5, "x")], DOCS).repartition(3)
    pair = TokenizerPair(*models)
    expected, counts = {}, Counter()
    for doc_id, text in [*enumerate(texts), (None, "no id")]:
        links, groups, n = plain(pair, text)
        counts.update(links)
        expected[doc_id] = (n or (0, 0), links, groups)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    written = lambda groups: ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
    digest = lambda groups: hashlib.sha256(written(groups).encode()).hexdigest() if groups else ""
    for piece_ends, common_pairs in ((32_768, 500_000), (7, 40), (100, 0)):
        rows = align_tokens(docs, *models, piece_ends=piece_ends, common_pairs=common_pairs).collect()
        assert len(rows) == len(expected)
        for r in rows:
            n, links, groups = expected[r.doc_id]
            linked = (sum(counts[link] == best[link[1]] for link in links), sum(counts[link] for link in links))
            assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum) == (*n, len(groups), len(links), *linked), r.doc_id
            assert r.groups_sha256 == digest(groups)


def test_ids_are_those_of_the_definition(models):
    from tokenizers import Tokenizer

    plain, pair = Tokenizer.from_str(models[0]), TokenizerPair(*models)
    plain.encode_special_tokens = True
    texts = ["".join(random.Random(n).choices(PARTS, k=40)) for n in range(2000)] + [chr(n) + "x " + chr(n) for n in range(0, 0xD800, 7)]
    assert [a for a, _ in pair.encode(texts)] == [plain.encode(" " + text, add_special_tokens=False).ids for text in texts]


def test_no_rows(spark, models):
    assert align_tokens(spark.createDataFrame([], DOCS), *models).count() == 0


def test_crossing_keeps_equal_ends_together():
    a, b = np.array([2, 4, 6, 9]), np.array([4, 5, 9])
    for diagonal in range(8):
        i, j = crossing(a, b, diagonal)
        assert i + j in (diagonal, diagonal + 1)
        assert max([*a[:i], *b[:j]], default=0) < min([*a[i:], *b[j:]], default=10)
