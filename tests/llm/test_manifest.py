"""The manifest against a tree built level by level in plain Python. All rows are made up."""

import hashlib
import random

from pyspark.sql import functions as F

from sprayguard.llm.manifest import build_manifest, folded, proof_digest

DOCS = "doc_id long, text string, source string, place long, digest string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(doc_id, text, source):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, text)))


def plain_tree(leaves):
    """The root over ``leaves`` and the digests beside each leaf's way to it."""
    beside, members = [[] for _ in leaves], [[n] for n in range(len(leaves))]
    while len(leaves) > 1:
        runs = [range(at, min(at + 16, len(leaves))) for at in range(0, len(leaves), 16)]
        for run in runs:
            for node in run:
                for leaf in members[node]:
                    beside[leaf] += [leaves[n] for n in run if n != node]
        members = [[leaf for n in run for leaf in members[n]] for run in runs]
        leaves = [digest(*(leaves[n] for n in run)) for run in runs]
    return leaves[0], beside


def expected_rows(rows):
    groups = {}
    for doc_id, text, source, *_ in rows:
        groups.setdefault(source, []).append((doc_id is not None, doc_id or 0, leaf_of(doc_id, text, source), doc_id))
    sources = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [plain_tree([row[2] for row in sorted(groups[s], key=lambda r: r[:3])]) for s in sources]
    root, above = plain_tree([subroot for subroot, _ in trees])
    return root, sorted(
        (str(row[3]), row[2], subroot, digest(*beside, *top))
        for s, (subroot, besides), top in zip(sources, trees, above, strict=True)
        for row, beside in zip(sorted(groups[s], key=lambda r: r[:3]), besides, strict=True)
    )


def test_manifest_matches_a_plain_tree(spark):
    rng = random.Random(5)
    rows = [(n, f"text {n} é", rng.choice(["a", "é", "Z"]), 0, "x") for n in range(300)]
    rows += [(1000 + n, "hot", "hot", 1, None) for n in range(4200)]  # more than one block
    rows += [(None, None, None, 2, "y"), (7, "", None, 2, "y"), (9999, "lone", "lone", 3, ""), rows[0], rows[0]]
    found = build_manifest(spark.createDataFrame(rows, DOCS).repartition(5), ["doc_id", "source", "text"], keep=["place", "digest"])
    found = found.withColumn("proven", folded(F.col("leaf"), F.col("proof"))).withColumn("beside", proof_digest(F.col("proof"))).drop("proof").collect()
    root, expected = expected_rows(rows)
    assert {r.root for r in found} == {r.proven for r in found} == {root}
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.beside) for r in found) == expected
    assert {(r.place, r.digest) for r in found if r.doc_id == 9999} == {(3, "")}


def test_many_groups_and_none(spark):
    rows = [(n, "t", f"source {n}", 0, "") for n in range(40)]
    found = build_manifest(spark.createDataFrame(rows, DOCS), ["doc_id", "source", "text"]).collect()
    assert {r.root for r in found} == {expected_rows(rows)[0]} and all(r.leaf == r.subroot for r in found)
    assert build_manifest(spark.createDataFrame([], DOCS), ["doc_id", "source", "text"]).count() == 0


def test_a_changed_row_leads_to_another_root(spark):
    rows = [(n, f"t{n}", "s", 0, "") for n in range(20)]
    found = build_manifest(spark.createDataFrame(rows, DOCS), ["doc_id", "source", "text"])
    changed = F.lit(leaf_of(3, "T3", "s"))
    assert found.where(folded(changed, F.col("proof")) == F.col("root")).count() == 0
