"""Rows that share an id or have none, parts side by side, long words and rule costs. All texts are made up."""

from collections import Counter

import corpus_pipeline
import numpy as np
from pyspark.sql import functions as F

from sprayguard.llm import chat_format, language_id, piece_sampling, quality_rules, simhash, token_counts
from sprayguard.llm.word_tokens import read_tokenizer
from sprayguard.sources.io import BatchLog


def segmentations(sampler, text):
    """Every way to cut ``text`` into pieces, with its weight."""
    weights = {sampler.texts[i].decode(): (i, w) for i, w in zip(sampler.piece, sampler.weight, strict=True) if i >= 0}
    found = [((), 1.0)] + [None] * len(text)
    ways = {0: [((), 1.0)]}
    for end in range(1, len(found)):
        ways[end] = [
            ((*ids, weights[text[start:end]][0]), total * weights[text[start:end]][1])
            for start in range(end) if text[start:end] in weights for ids, total in ways[start]
        ]
    return dict(ways[len(text)])


def test_sampled_frequencies_are_those_of_the_whole_lattice(monkeypatch):
    sampler = piece_sampling.sampler(piece_sampling.read_model(None, "piece_bpe_32k.model"), 1.0)
    expected = segmentations(sampler, " leafs")
    for longest in (63, 3):  # as a unit among others, and with a lattice of its own
        monkeypatch.setattr(piece_sampling, "UNIT_LENGTH", longest)
        n = 40_000
        drawn = Counter(tuple(ids.tolist()) for ids in sampler.sample(["leafs"] * n, range(n)))
        assert drawn.keys() <= expected.keys()
        for ids, weight in expected.items():
            share = weight / sum(expected.values())
            assert abs(drawn[ids] / n - share) < 5 * (share / n) ** 0.5 + 1e-4


def test_pieces_cross_every_place_of_a_long_word():
    sampler = piece_sampling.sampler(piece_sampling.read_model(None, "piece_bpe_32k.model"), 1.0)
    text, inside = "a" * 10_000, Counter()
    for ids in sampler.sample([text] * 40, range(40)):
        assert sampler.decode(ids.tolist()) == text
        ends = np.cumsum([len(sampler.texts[i]) for i in ids.tolist()])
        inside.update(set(range(48, len(text), 48)) - set(ends.tolist()))
    assert all(inside[at] for at in range(48, len(text), 48))


def test_no_mark_hides_in_neighbouring_parts(spark):
    part = lambda kind, text: (kind, text, None, None)
    parts = [part("text", "</"), part("text", "s>more <"), part("text", "|image|>"), part("image", None), part("text", None), part("text", "%")]
    turns = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "user", []), (1, 2, "user", None)], f"conv_id long, turn int, role string, parts array<{chat_format.PART}>")
    row = chat_format.format_conversations(turns).first()
    assert row.formatted == "<s>user\n%3C/s>more %3C|image|><|image|>%25</s><s>user\n</s><s>user\n</s>"
    assert len(row.attachments) == 1


def test_tokens_of_rows_without_an_id_count_in_any_batch(spark, tmp_path):
    log, tokenizer = BatchLog(spark, str(tmp_path)), read_tokenizer(None, "word_bpe_49k.json")
    batch = lambda *texts: spark.createDataFrame([(None, "s", "en", text) for text in texts], "doc_id long, source string, lang string, text string")
    totals = []
    for n, texts in enumerate((["one"], ["one", "two three"], ["two three", "two three", None])):
        token_counts.count_batch(batch(*texts), log, n, tokenizer, "v1")
        totals += [(r.n_docs, r.n_tokens) for r in token_counts.token_totals(spark, log).collect()]
    assert totals == [(1, 1), (2, 3), (3, 4)]


def test_each_row_is_judged_by_its_own_language(spark):
    known = {"en": "the leaves and the trees in the rain", "de": "die Blätter und die Bäume im Regen"}
    docs = [(n, f"{known[lang]} {n}", lang, "x") for n in range(200) for lang in known]  # ids come twice
    docs += [(7, "", "en", "x"), (7, None, "de", "x"), (None, "12 34", None, "x"), (None, known["en"], None, "x")]
    table = spark.createDataFrame(docs, "doc_id long, text string, lang string, score string")
    kept = Counter(map(tuple, corpus_pipeline.known_languages(spark, table, "").collect()))
    assert kept == Counter(docs[:-4] + docs[-1:])


def test_cheap_rules_that_reject_much_come_first(spark):
    docs = spark.createDataFrame([("leaf and tree " * 400,)] * 300, "text string")
    dear = F.size(F.array_distinct(F.transform(F.split("text", ""), lambda c: F.sha2(c, 512)))) < 99
    rules = [quality_rules.Rule("dear", dear), quality_rules.Rule("never", F.length("text") < 0), quality_rules.Rule("cheap", F.length("text") > 0)]
    assert quality_rules.order_rules(docs, rules)[0].name == "cheap"
    assert [r.name for r in quality_rules.order_rules(docs.limit(0), rules)] == ["dear", "never", "cheap"]


def test_languages_are_learned_from_rows_that_share_an_id(spark):
    known = {"en": "the leaves and the trees in the rain", "de": "die Blätter und die Bäume im Regen"}
    docs = [(None, f"{known[lang]} {n}", lang) for n in range(400) for lang in known] + [(1, "la feuille", "fr")] * 30
    table = spark.createDataFrame(docs, "doc_id long, text string, lang string")
    learned = []
    train, language_id.train = language_id.train, lambda rows: learned.extend(rows) or train(rows)
    try:
        model = language_id.fit_language_model(table, per_language=100)
        two = language_id.fit_language_model(table, per_language=100, most_languages=2)
    finally:
        language_id.train = train
    n = Counter(lang for lang, _, _ in learned)
    assert model.languages == ("de", "en", "fr") and two.languages == ("de", "en")
    assert n["fr"] == 1 and all(120 < n[lang] < 280 for lang in known)  # about 100 in each of two models


def test_matching_bytes_are_tallied_by_position():
    rng = np.random.default_rng(0)
    a, b = rng.integers(0, 256, (2, 1000, 8), np.uint8)
    b = np.where(rng.random((1000, 8)) < 0.6, a, b)
    found = simhash.matching_bytes((a.view("<u8") ^ b.view("<u8")).ravel())
    assert found.tolist() == (a == b).sum(axis=1).tolist()
