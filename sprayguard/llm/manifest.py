"""A Merkle manifest of a table: one digest for all rows, and a proof that ties each row to it.

Rows are the leaves. Each group of rows (a source, say) has a tree of its own, and the roots of
these trees are the leaves of one more. Both are built by time-forward processing: digests are
messages to parents, handed out in the order of the parents' labels. Within a block of 4096
nodes a priority queue holds the messages; between blocks, written tables and Spark's sorted
shuffle do. A second sweep runs in the reverse order and hands every node the proof above it.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sprayguard.llm.groups import sorted_groups
from sprayguard.sources.io import materialize

FAN_OUT = 16
BLOCK_LEVELS = 3
BLOCK = FAN_OUT**BLOCK_LEVELS
DIGEST = 64  # characters
PROOF = "array<struct<left: string, right: string>>"
PROOF_TYPE = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))


def row_digest(*fields: str | Column) -> Column:
    """SHA-256 over the fields' values, each with its length in bytes in front; ``-`` for a null."""

    def framed(field: str | Column) -> Column:
        text = (F.col(field) if isinstance(field, str) else field).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(framed, fields)), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest leads to with its proof."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 over all digests in a proof, from the leaf's level up, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _levels(in_tree: int) -> int:
    """How many levels a block has above its nodes if their tree has ``in_tree`` of them."""
    levels = 0
    while in_tree > 1 and levels < BLOCK_LEVELS:
        levels, in_tree = levels + 1, -(-in_tree // FAN_OUT)
    return levels


def digests_up(nodes: list[str], in_tree: int) -> list[dict[int, str]]:
    """Digests of a block by level and number, from its nodes to its root.

    Labels (level, number) put children before their parents. The queue yields the messages to
    the lowest label, whose own digest goes to its parent.
    """
    top, found = _levels(in_tree), [dict(enumerate(nodes))]
    queue = [(1, at // FAN_OUT, at, digest) for at, digest in enumerate(nodes)] if top else []
    while queue:
        level, number = queue[0][:2]
        children = []
        while queue and queue[0][:2] == (level, number):
            children.append(heapq.heappop(queue)[3])
        digest = _digest("".join(children))
        if len(found) == level:
            found.append({})
        found[level][number] = digest
        if level < top:
            heapq.heappush(queue, (level + 1, number // FAN_OUT, number, digest))
    return found


def proofs_down(found: list[dict[int, str]], above: list[tuple[str, str]]) -> list[list[tuple[str, str]]]:
    """The proof of each node of a block: what stands left and right of it, then of its parent, and so on.

    The queue now runs from the root (whose proof is ``above``) to the nodes.
    """
    queue, proofs = [(1 - len(found), 0, above)], [above] * len(found[0])
    while queue:
        level, number, proof = heapq.heappop(queue)
        if level == 0:
            proofs[number] = proof
            continue
        below = found[-level - 1]
        first = number * FAN_OUT
        run = "".join(below[n] for n in range(first, min(first + FAN_OUT, len(below))))
        for at in range(len(run) // DIGEST):
            step = (run[: at * DIGEST], run[(at + 1) * DIGEST :])
            heapq.heappush(queue, (level + 1, first + at, [step, *proof]))
    return proofs


def in_order(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with their ``place`` in the given order, counted from 0, without sorting in one task."""
    part = F.shiftrightunsigned("row_at", 33)  # the partition's number; the row's is in the lower bits
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = materialize(rows.withColumn("row_at", F.monotonically_increasing_id()), "manifest-order")
    sizes = rows.groupBy(part.alias("part")).agg(F.count("*").alias("size"))
    # One row for each partition, however many rows there are.
    before = sizes.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"))
    placed = rows.withColumn("part", part).join(F.broadcast(before), "part")
    return placed.withColumn("place", F.col("before") + F.col("row_at").bitwiseAND((1 << 33) - 1)).drop("part", "before", "row_at")


def _blocks(nodes: DataFrame, span: int) -> DataFrame:
    """``nodes``, each over ``span`` leaves, with the place of the first leaf of their block."""
    return nodes.withColumn("block", F.expr(f"start + (place - start) div {span * BLOCK} * {span * BLOCK}"))


def _climb(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The nodes of every sweep upwards, and the roots: ``place``, ``start``, ``size``, ``digest``.

    ``start`` is the place of a tree's first leaf and ``size`` its number of leaves.
    """
    largest, span, sweeps = nodes.agg(F.max("size")).first()[0] or 0, 1, []
    while span == 1 or span < largest:

        def to_roots(batches: Iterator[pa.RecordBatch], span: int = span) -> Iterator[pa.RecordBatch]:
            for block in sorted_groups(batches, "block"):
                first = block.slice(0, 1)
                found = digests_up(block["digest"].to_pylist(), -(-first["size"][0].as_py() // span))
                columns = [first["block"], first["start"], first["size"], pa.array([found[-1][0]])]
                yield pa.record_batch(columns, ["place", "start", "size", "digest"])

        nodes = _blocks(nodes, span)
        sweeps.append(nodes.withColumn("span", F.lit(span).cast("long")))
        dealt = nodes.select("block", "place", "start", "size", "digest").repartition("block").sortWithinPartitions("block", "place")
        nodes = materialize(dealt.mapInArrow(to_roots, "place long, start long, size long, digest string"), "manifest-roots")
        span *= BLOCK
    return sweeps, nodes


def _descend(sweeps: list[DataFrame], roots: DataFrame) -> DataFrame:
    """The nodes of the first sweep with their ``proof`` and ``tree_root``.

    ``roots`` has these two for each tree, by ``place``. Each block gets the message of its root
    as its first row.
    """

    def to_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in sorted_groups(batches, "block"):
            message, nodes = block.slice(0, 1), block.slice(1)
            above = [(step["left"], step["right"]) for step in message["proof"][0].as_py()]
            in_tree = -(-nodes["size"][0].as_py() // nodes["span"][0].as_py())
            proofs = proofs_down(digests_up(nodes["digest"].to_pylist(), in_tree), above)
            ends = [0]
            for proof in proofs:
                ends.append(ends[-1] + len(proof))
            left, right = (pa.array([step[side] for proof in proofs for step in proof], pa.string()) for side in (0, 1))
            steps = pa.StructArray.from_arrays([left, right], ["left", "right"])
            new = {
                "proof": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), steps),
                "tree_root": pa.array([message["tree_root"][0].as_py()] * len(nodes)),
            }
            names = nodes.schema.names
            yield pa.record_batch([new.get(name, nodes[name]) for name in names], names)

    for sweep, nodes in enumerate(reversed(sweeps), 1):
        messages = roots.select(F.col("place").alias("block"), F.lit(-1).cast("long").alias("place"), "proof", "tree_root")
        dealt = nodes.unionByName(messages, allowMissingColumns=True).repartition("block").sortWithinPartitions("block", "place")
        roots = dealt.mapInArrow(to_nodes, dealt.schema)
        if sweep < len(sweeps):
            roots = materialize(roots.select("place", "proof", "tree_root"), "manifest-proofs")
    return roots


def build_manifest(docs: DataFrame, fields: list[str], id_col: str = "doc_id", group_col: str = "source", keep: list[str] = []) -> DataFrame:
    """``id_col`` and the columns ``keep`` of every row, with ``leaf``, ``subroot``, ``root`` and ``proof``.

    A leaf is the digest of the row's ``fields``. Leaves ascend by id within each value of
    ``group_col``, and groups by that value, nulls first in both; leaves of the same id ascend by
    digest. Every 16 neighbours become one node until one is left: the group's ``subroot``, or the
    ``root`` over these. ``proof`` lists, from the leaf's level up, the digests left and right of
    the node on the way (``folded`` follows it). Repeated rows are leaves of their own; an empty
    table gives an empty result. ``keep`` must not name ``id_col`` or columns added here.
    """
    kept = [F.col(name).alias(f"kept_{n}") for n, name in enumerate([id_col, *keep])]
    rows = docs.select(F.col(id_col).alias("row_id"), F.col(group_col).alias("tree"), row_digest(*fields).alias("digest"), *kept)
    # A last key of its own keeps even equal rows in separate ranges.
    rows = materialize(rows.withColumn("row_key", F.monotonically_increasing_id()), "manifest-leaves")
    leaves = in_order(rows, "tree", "row_id", "digest", "row_key").drop("row_id", "row_key")
    trees = leaves.groupBy("tree").agg(F.min("place").alias("start"), F.count("*").alias("size"))
    trees = materialize(trees, "manifest-trees")
    same = leaves["tree"].eqNullSafe(trees["tree"])
    sweeps, subroots = _climb(leaves.join(trees, same).drop("tree"))

    tops = in_order(subroots.select(F.col("place").alias("first_leaf"), "digest"), "first_leaf")
    tops = tops.withColumns({"start": F.lit(0).cast("long"), "size": F.lit(tops.count()).cast("long")})
    top_sweeps, root = _climb(tops)
    root = root.select("place", F.array().cast(PROOF).alias("proof"), F.col("digest").alias("tree_root"))
    tops = materialize(_descend(top_sweeps, root), "manifest-subroots")
    top_digest = root.select("tree_root").first()

    found = _descend(sweeps, tops.select(F.col("first_leaf").alias("place"), "proof", F.col("digest").alias("tree_root")))
    return found.select(
        *(F.col(f"kept_{n}").alias(name) for n, name in enumerate([id_col, *keep])),
        F.col("digest").alias("leaf"),
        F.col("tree_root").alias("subroot"),
        F.lit(top_digest and top_digest[0]).cast("string").alias("root"),
        "proof",
    )
