"""Toxicity scores on made-up texts: held-out accuracy, disguises, exception phrases and odd rows."""

import random

from sprayguard.llm.toxicity import Matcher, ToxicityModel, fit_toxicity, fold, score_toxicity

DOCS = "doc_id long, text string, score double, entry string"
LABELS = "doc_id long, toxic int, text string"
PLAIN = ["apple", "tree", "rain", "leaf", "spray", "bloom", "soil", "frost", "scale", "über"]
INSULTS = ["dolt", "nitwit", "dullard"]


def made_up(n, seed, toxic):
    rng = random.Random(seed)
    words = [rng.choice(PLAIN) for _ in range(n)]
    for _ in range(2 + n // 40 if toxic else 0):
        words.insert(rng.randrange(len(words)), rng.choice([*INSULTS, f"gruk{rng.choice('abcdef')}{rng.choice('xyz')}"]))
    if seed % 3 == 0 and not toxic:
        words += ["garden", "dullard", "plum"]  # a plum of that name, in clean texts only
    return " ".join(words)


def trained(spark):
    rows = [(n, made_up(20 + n % 60, n, n % 4 == 0), 0.0, "") for n in range(400)]
    labels = [(n, int(n % 4 == 0), None) for n in range(400)] + [(None, 1, ""), (5000, 0, ""), (3, None, "")]
    return fit_toxicity(spark.createDataFrame(rows, DOCS).repartition(3), spark.createDataFrame(labels, LABELS))


def test_folding_undoes_disguises():
    assert fold("N1tw!t, nіtwіt—NITWIT ni​twit") == " nitwit  nitwit  nitwit  nitwit "  # the second has Cyrillic letters
    assert fold("in 2024 for 15$") == " in  2024  for  15 "
    assert fold("") == fold(" \n.") == ""


def test_held_out_texts_are_told_apart(spark):
    model = trained(spark)
    assert " dullard " not in model.lexicon or model.lexicon[" dullard "] > 0
    tests = [(n, made_up(30 + n % 90, n, n % 2 == 0), 0.0, "") for n in range(1000, 1200)]
    odd = [(1, None, 0.0, ""), (2, "", 0.0, ""), (3, "a D0LT and a nіtwit, a d0lt", 0.0, ""), (3, "x " * 300_000, 0.0, ""), (4, "garden dullard plum", 0.0, "")]
    rows = score_toxicity(spark.createDataFrame(tests + odd, DOCS), model).collect()
    right = sum((r.toxicity >= 0.3) == (r.doc_id % 2 == 0) for r in rows if r.doc_id >= 1000)
    assert right >= 196
    scores = [r.toxicity for r in rows if r.doc_id < 1000]
    assert scores[0] == scores[1] == scores[3] < 0.1 < 0.5 < scores[2]
    assert score_toxicity(spark.createDataFrame([], DOCS), model).count() == 0


def test_the_longest_match_counts_and_exceptions_weigh_nothing():
    matcher = Matcher({" gruk": 2.0, " grukax ": 5.0, " dolt ": 3.0, " bird  dolt ": 0.0})
    assert [entry for _, (entry, _) in matcher.matches(fold("Grukax grukby dolt bird dolt adolt"))] == [" grukax ", " gruk", " dolt ", " bird  dolt "]


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "dolt", 0.0, "")], DOCS)
    model = fit_toxicity(docs, spark.createDataFrame([(1, 1, "")], LABELS))
    assert model == ToxicityModel({}, (-30.0, 0.0, 0.0)) and score_toxicity(docs, model).first().toxicity < 1e-9
