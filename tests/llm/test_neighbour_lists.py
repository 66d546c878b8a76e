"""Neighbour lists of vectors that many others are near to."""

import random

from sprayguard.llm import neighbour_graph


def test_lists_hold_the_nearest_and_go_on_past_full_ones(spark):
    rng = random.Random(1)
    pairs = [(0, b, rng.choice((0.99, 0.95, 0.9, 0.7, rng.random()))) for b in range(1, 500)]  # a hub, with ties
    pairs += [(a, rng.randrange(500), round(rng.random(), 1)) for a in range(1, 60) for _ in range(12)]
    pairs += rng.sample(pairs, 50)
    found = neighbour_graph.nearest(spark.createDataFrame(pairs, "a long, b long, cosine double"), most=5, threshold=0.9)
    best = {}
    for a, b, cosine in pairs:
        best[a, b] = max(cosine, best.get((a, b), -1))
    expected = set()
    for of in {a for a, _, _ in pairs}:
        places = sorted((-cosine, b) for (a, b), cosine in best.items() if a == of)
        links = sum(-c >= 0.9 for c, _ in places)
        kept = places[:5] + (places[links : links + 5] if links >= 5 else [])
        expected |= {(of, b, -c) for c, b in kept}
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(expected) and set(rows) == expected


def test_all_neighbours_of_a_hub_are_compared(spark):
    ids = range(1000)
    vectors = spark.createDataFrame([(i, [1.0, i / 1000]) for i in ids], "id long, vector array<double>")
    graph = spark.createDataFrame([(i, 0, 0.9) for i in ids if i], "a long, b long, cosine double")
    met = neighbour_graph.refined_pairs(graph, vectors, threshold=2.0)  # nothing links, so each row's nearest come back
    assert {r.a for r in met.select("a").distinct().collect()} == set(ids[1:])
