"""Near-duplicate embeddings from a neighbour graph that neighbours of neighbours refine.

The first graph comes from sorting all vectors by the sides of random planes they lie on, several
times over, and comparing each with those next to it. Each round then brings together a vector
and its neighbours in one place and compares all of them with each other. Pairs are compared
by cosine in double precision, and only those at the threshold or above become links.

Equal vectors are searched as one. A vector's nearest may all be links, as in a group of near
copies; its list then gets as many places again for the nearest vectors beyond its links, so the
search goes on past the group. No comparison drops a link that connects what others don't.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sprayguard.llm.components import connected_components
from sprayguard.llm.groups import sorted_groups
from sprayguard.sources.io import materialize

THRESHOLD = 0.9
# Random sortings of the first graph for up to SMALL vectors, planes in each, and rows compared on either side.
SORTINGS, SMALL, PLANES, BESIDE = 10, 10_000, 30, 8
# Neighbours kept for each vector, and rounds of refinement after the first sortings.
NEIGHBOURS, ROUNDS = 5, 2
# Neighbours of one vector that are compared with each other; of more, each cell of about this size is.
GROUP = 64
# Vectors compared at once; larger groups are cut into cells, and every pair of cells is compared.
CELL = 1024
# Vectors of the recall audit, which are compared with all rows, and the share of links to find.
AUDITED, RECALL = 500, 0.95
# Each repeat doubles the sortings; one that still misses the share after so many is an error.
MOST_REPEATS = 7


def usable_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id`` and ``vector`` (as given, floats or doubles) of rows that can link with any other.

    Null and zero vectors and those with null or non-finite components can't.
    """
    vector = F.col(vector_col)
    if dict(rows.dtypes)[vector_col] != "array<float>":
        vector = vector.cast("array<double>")
    sound = rows.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector")).where(
        F.col("id").isNotNull()
        & F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
        & F.exists("vector", lambda x: x != 0)
    )
    return sound.dropDuplicates(["id"])


def _units(vectors: pa.Array) -> np.ndarray:
    """Vectors of an Arrow list array as rows of length 1."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    values = values / np.abs(values).max(axis=1, keepdims=True)  # no overflow in the squares
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def distinct_vectors(vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row (``id``, ``vector``, ``weight``) for all equal vectors, and the ``node`` and ``weight`` of every id.

    The node is the smallest id of the equal vectors, the weight their number.
    """
    keys = {"key": F.xxhash64("vector"), "key2": F.xxhash64(F.lit(1), "vector")}  # 128 bits in all
    keyed = vectors.select("id", *(key.alias(name) for name, key in keys.items()))
    first = keyed.groupBy(*keys).agg(F.min("id").alias("node"), F.count("*").alias("weight"))
    copies = materialize(keyed.join(first, list(keys)).select("id", "node", "weight"), "vector-copies")
    nodes = copies.where("id = node").select("id", "weight")
    return materialize(vectors.join(nodes, "id").select("id", "vector", "weight"), "distinct-vectors"), copies


Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]


def _best_pairs(ids: np.ndarray, cosines: np.ndarray, others: np.ndarray, most: int = 2) -> Pairs:
    """Each row's ``most`` nearest others, as ``a``, ``b`` and ``cosine``."""
    most = min(most, cosines.shape[1])
    best = np.argpartition(-cosines, most - 1, axis=1)[:, :most]
    near = np.take_along_axis(cosines, best, axis=1).ravel()
    a, b = np.repeat(ids, most), np.take_along_axis(others, best, axis=1).ravel()
    real = near > -2
    return a[real], b[real], near[real]


def _kept_pairs(ids: np.ndarray, cosines: np.ndarray, others: np.ndarray, links: list[Pairs], threshold: float) -> pa.RecordBatch:
    """Each row's nearest others, the nearest that aren't links if those all are, and ``links``."""
    linked = cosines >= threshold
    full = linked.sum(axis=1) >= 2
    beyond = _best_pairs(ids[full], np.where(linked[full], -3.0, cosines[full]), others[full])
    columns = zip(_best_pairs(ids, cosines, others), beyond, *links, strict=True)
    return pa.record_batch([pa.array(np.concatenate(column)) for column in columns], ["a", "b", "cosine"])


PAIR = "a long, b long, cosine double"


def sortings_for(n_vectors: int, threshold: float = THRESHOLD) -> int:
    """Random sortings that find a pair at ``threshold`` about as surely among ``n_vectors`` as ``SORTINGS`` do among ``SMALL``.

    Vectors stay side by side if no plane parts them until few others are left with them. Each
    doubling of the table takes one more plane, which parts such a pair with its angle over pi.
    """
    together = 1 - np.arccos(np.clip(threshold, 0, 1)) / np.pi
    return int(np.ceil(SORTINGS * max(1.0, n_vectors / SMALL) ** -np.log2(together)))


def first_pairs(vectors: DataFrame, seed: int, threshold: float = THRESHOLD, sortings: int = SORTINGS) -> DataFrame:
    """Near pairs among vectors that one of ``sortings`` random sortings puts side by side."""

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            units = _units(batch["vector"])
            for sorting in range(sortings):
                planes = np.random.default_rng((seed, sorting)).normal(size=(units.shape[1], PLANES))
                code = (units @ planes > 0) @ (1 << np.arange(PLANES, dtype=np.int64)) + (sorting << PLANES)
                yield pa.record_batch([pa.array(code), batch["id"], batch["vector"]], ["code", "id", "vector"])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not len(batch):
                continue
            table = pa.Table.from_batches([held, batch] if held else [batch]).combine_chunks()
            whole = table.to_batches()[0]
            ids, units = whole["id"].to_numpy(), _units(whole["vector"])
            cosines, others = np.full((len(ids), 2 * BESIDE), -3.0), np.zeros((len(ids), 2 * BESIDE), np.int64)
            links, next_to, closer = [], None, None
            for by in range(1, min(BESIDE, len(ids) - 1) + 1):
                near = np.einsum("ij,ij->i", units[by:], units[:-by])
                linked = near >= threshold
                # A link is left out if the row between, next to the later one, links both.
                new = np.flatnonzero(linked if by == 1 else linked & ~(next_to[by - 1 :] & closer[:-1]))
                links.append((ids[new + by], ids[new], near[new]))
                next_to, closer = linked if by == 1 else next_to, linked
                cosines[by:, by - 1], others[by:, by - 1] = near, ids[:-by]
                cosines[:-by, BESIDE + by - 1], others[:-by, BESIDE + by - 1] = near, ids[by:]
            yield _kept_pairs(ids, cosines, others, links, threshold)
            held = whole.slice(max(0, len(whole) - BESIDE))

    rows = vectors.select("id", "vector").mapInArrow(coded, f"code long, id long, vector {dict(vectors.dtypes)['vector']}")
    return rows.repartitionByRange("code").sortWithinPartitions("code", "id").mapInArrow(compared, PAIR)


def nearest(pairs: DataFrame, most: int = NEIGHBOURS, threshold: float = THRESHOLD) -> DataFrame:
    """The ``most`` nearest neighbours ``b`` of every ``a``; if all are links, also the ``most`` nearest beyond its links."""
    distinct = pairs.groupBy("a", "b").agg(F.max("cosine").alias("cosine")).withColumn("linked", F.col("cosine") >= threshold)
    nearest_first = (F.desc("cosine"), "b")
    # The first choice is made before rows move, so a vector with very many pairs fills no task.
    place = F.row_number().over(Window.partitionBy("a", "linked").orderBy(*nearest_first))
    chosen = distinct.withColumn("place", place).where(F.col("place") <= most)
    of_a = Window.partitionBy("a")
    places = {"place": F.row_number().over(of_a.orderBy(*nearest_first)), "links": F.count_if("linked").over(of_a)}
    return chosen.withColumns(places).where((F.col("place") <= most) | (F.col("links") >= most)).select("a", "b", "cosine")


def refined_pairs(graph: DataFrame, vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Near pairs among each vector's neighbours, in both directions.

    A vector that is a neighbour of very many has its group dealt into cells, so that no group
    grows with the data.
    """
    graph = materialize(graph.select("a", "b"), "neighbour-lists")
    both = graph.union(graph.select("b", "a")).distinct()
    large = both.groupBy("a").agg(F.count("*").alias("n")).where(F.col("n") > GROUP)
    cell = F.pmod(F.xxhash64("b"), F.ceil(F.coalesce("n", F.lit(1)) / GROUP))
    met = both.join(large, "a", "left").select(F.xxhash64("a", cell).alias("group"), F.col("b").alias("id"))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, "group"):
            if len(group) > 1:
                ids, units = group["id"].to_numpy(), _units(group["vector"])
                cosines = units @ units.T
                np.fill_diagonal(cosines, -3.0)
                # A link is left out if an earlier row links both of its ends.
                linked = np.tril(cosines >= threshold)
                a, b = np.nonzero(linked & (linked.astype(np.float32) @ linked.T.astype(np.float32) == 0))
                links = [(ids[a], ids[b], cosines[a, b])]
                yield _kept_pairs(ids, cosines, np.broadcast_to(ids, cosines.shape), links, threshold)

    return met.join(vectors.select("id", "vector"), "id").repartition("group").sortWithinPartitions("group").mapInArrow(compared, PAIR)


def link_counts(vectors: DataFrame, groups: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``id`` and ``n_links`` for members of ``groups`` (``node``, ``component``): all links within a group.

    A link to a vector counts as often as its weight; links between equal vectors aren't counted.
    A neighbour list that holds nothing but links says nothing about how many there are. So the
    whole group is compared, cell by cell; only counts leave a task.
    """
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / CELL).alias("n_cells"))
    members = groups.join(sizes, "component").withColumn("own", F.pmod(F.xxhash64("node"), F.col("n_cells")))
    members = members.select("*", F.explode(F.sequence(F.lit(0), F.col("n_cells") - 1)).alias("other")).select(
        F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other")).alias("group"),
        F.col("node").alias("id"),
        (F.col("own") <= F.col("other")).alias("low"),
        (F.col("own") >= F.col("other")).alias("high"),
    )

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, "group"):
            units, ids = _units(group["vector"]), group["id"].to_numpy()
            low, high = (group[c].to_numpy(zero_copy_only=False) for c in ("low", "high"))
            linked, weight = units[low] @ units[high].T >= threshold, group["weight"].to_numpy()
            within = bool((low & high).all())  # one cell with itself
            if within:
                np.fill_diagonal(linked, False)
            counts = [(ids[low], linked @ weight[high])] + ([] if within else [(ids[high], weight[low] @ linked)])
            for of, n in counts:
                yield pa.record_batch([pa.array(of), pa.array(n.astype(np.int64))], ["id", "n"])

    dealt = members.join(vectors, "id").repartition("group").sortWithinPartitions("group")
    return dealt.mapInArrow(counted, "id long, n long").groupBy("id").agg(F.sum("n").alias("n_links"))


def audited_recall(vectors: DataFrame, found: DataFrame, threshold: float = THRESHOLD, sample: int = AUDITED) -> float:
    """The share of links that ``found`` has, on at most ``sample`` vectors compared with every row.

    It is the lower of the share of all their links and the mean share of a vector's links, so
    that large groups, which are easy to find, don't hide missed pairs.
    """
    picked = vectors.orderBy(F.xxhash64("id"), "id").limit(sample).collect()
    if not picked:
        return 1.0
    ids = np.array([r.id for r in picked])
    asked = _units(pa.array([r.vector for r in picked]))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(ids), np.int64)
        for batch in batches:
            for at in range(0, len(batch), CELL):
                part = batch.slice(at, CELL)
                linked = (_units(part["vector"]) @ asked.T >= threshold) & (part["id"].to_numpy()[:, None] != ids)
                total += part["weight"].to_numpy() @ linked
        yield pa.record_batch([pa.array(ids), pa.array(total)], ["id", "n"])

    true = vectors.mapInArrow(counted, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    n_found = F.coalesce("n_links", F.lit(0))
    row = true.where("n > 0").join(found, "id", "left").agg(F.sum(n_found) / F.sum("n"), F.avg(n_found / F.col("n"))).first()
    return 1.0 if row[0] is None else min(row)


def linked_groups(vectors: DataFrame, threshold: float = THRESHOLD) -> tuple[DataFrame, DataFrame]:
    """The groups (``node``, ``component``) and link counts (``id``, ``n_links``) of distinct vectors of one length.

    Sortings and rounds are added to the graph until the audit finds ``RECALL`` of all links.
    """
    sortings = sortings_for(vectors.count(), threshold)
    pairs, recall = None, 0.0
    for attempt in range(MOST_REPEATS):
        new = materialize(first_pairs(vectors, attempt, threshold, sortings << attempt), "first-pairs")
        pairs = new if pairs is None else pairs.union(new)
        for _ in range(ROUNDS + attempt):
            graph = nearest(pairs, threshold=threshold)
            pairs = pairs.union(materialize(refined_pairs(graph, vectors, threshold), "refined-pairs"))
        groups = materialize(connected_components(pairs.where(F.col("cosine") >= threshold).select("a", "b")), "vector-groups")
        links = materialize(link_counts(vectors, groups, threshold), "link-counts")
        recall = audited_recall(vectors, links, threshold)
        if recall >= RECALL:
            return groups, links
    raise RuntimeError(f"only {recall:.3f} of the links between vectors were found, {RECALL} are needed")


def embedding_duplicates(
    rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", threshold: float = THRESHOLD
) -> DataFrame:
    """``id``, ``n_links`` and ``component`` (smallest id reachable by links) of every row.

    Rows that can't link (see ``usable_vectors``) have no links and are their own component.
    Vectors link with those of their own length, and each length is searched by itself. It is an error if the search can't find ``RECALL`` of all links (see ``linked_groups``).
    """
    vectors, copies = distinct_vectors(materialize(usable_vectors(rows, id_col, vector_col), "vectors"))
    length = F.size("vector")
    lengths = [r.n for r in vectors.groupBy(length.alias("n")).count().where("count > 1").orderBy("n").collect()]
    found = [linked_groups(vectors.where(length == n), threshold) for n in lengths] or [linked_groups(vectors.limit(0), threshold)]
    groups, links = (reduce(DataFrame.union, parts) for parts in zip(*found, strict=True))
    ids = rows.select(F.col(id_col).cast("long").alias("id"))
    n_links = F.coalesce("n_links", F.lit(0)) + F.coalesce(F.col("weight") - 1, F.lit(0))
    return (
        ids.join(copies, "id", "left")
        .join(groups, "node", "left")
        .join(links.withColumnRenamed("id", "node"), "node", "left")
        .select("id", n_links.cast("long").alias("n_links"), F.coalesce("component", "node", "id").alias("component"))
    )
