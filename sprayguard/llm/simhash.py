"""Near-duplicate documents by SimHash: a fingerprint per text, linked at a few differing bits.

Two 64-bit fingerprints that differ in at most 3 bits differ in at most 3 of their 8 bytes.
So at least 5 positional bytes match, and an inverted index over positional bytes finds every
such pair. The index posts a fingerprint under groups of 4 byte positions rather than single
bytes, which would put one 256th of all rows into each list: the 14 groups whose positions
XOR to 0 have the property that any 3 positions lie in exactly one of them, and the rest of
the positions is again one of them. Whatever 3 bytes differ, one whole group matches. Pairs that
meet in a list have their matching positional bytes tallied, and only those that reach the
guaranteed number are verified on their bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sprayguard.llm.components import connected_components
from sprayguard.llm.groups import sorted_groups
from sprayguard.sources.io import materialize

BYTE_GROUPS = tuple(g for g in combinations(range(8), 4) if g[0] ^ g[1] ^ g[2] ^ g[3] == 0)
MAX_BITS = 3
HASH_SEED = 42
# The lowest bit of each byte.
LOWEST_BITS = np.uint64(0x0101010101010101)
# Fingerprints of one index list that are compared in one task; longer lists are cut into
# cells of this size and every pair of cells is compared.
CELL = 4096
# Shingle hashes whose bits are counted at once.
COUNTED = 1 << 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of one UTF-8 text; 0 if it has no word.

    A bit is set if it is set in more than half of the hashes of the word shingles. A text of
    fewer words than a shingle is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED)
    n = len(words) - shingle_words + 1
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", n)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, COUNTED):
        bits = np.unpackbits(hashes[i : i + COUNTED].view(np.uint8), bitorder="little").reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``fingerprint`` (the 64 bits as a bigint) of every row; a null text has no words."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_py() or b"", shingle_words) for t in batch["text"]), "<u8", len(batch))
            yield pa.record_batch([batch["id"], pa.array(prints.view("<i8"))], ["id", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(of_batches, "id long, fingerprint long")


def matching_bytes(shared: np.ndarray) -> np.ndarray:
    """How many of the 8 positional bytes match, for pairs of fingerprints XORed into ``shared``."""
    differing = shared | shared >> np.uint64(4)
    differing |= differing >> np.uint64(2)
    differing |= differing >> np.uint64(1)
    return 8 - np.bitwise_count(differing & LOWEST_BITS)


def _linked(prints: np.ndarray, max_bits: int) -> np.ndarray:
    """For each fingerprint, the first one of its linked group within this array."""
    root = np.full(len(prints), -1)
    for first in range(len(prints)):
        if root[first] >= 0:
            continue
        root[first] = first
        todo = [first]
        while todo:
            at = todo.pop()
            shared = prints ^ prints[at]
            likely = np.flatnonzero((root < 0) & (matching_bytes(shared) >= 8 - max_bits))
            near = likely[np.bitwise_count(shared[likely]) <= max_bits]
            root[near] = first
            todo.extend(near.tolist())
    return root


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` between rows of ``node``, ``fingerprint`` (each fingerprint once).

    They connect exactly what pairs at ``max_bits`` or fewer differing bits connect. A group in
    which all are alike gives one link per member, never all pairs.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be 0 to {MAX_BITS}: the index guarantees no match beyond")
    masks = np.array([sum(0xFF << (8 * i) for i in group) for group in BYTE_GROUPS], np.uint64).view(np.int64)
    keys = [F.col("fingerprint").bitwiseAND(F.lit(int(mask))) for mask in masks]
    posted = prints.select("node", "fingerprint", F.posexplode(F.array(*keys)).alias("list", "key"))
    sizes = posted.groupBy("list", "key").agg(F.count("*").alias("n")).where("n > 1")
    cells = posted.join(sizes, ["list", "key"]).withColumn("n_cells", F.ceil(F.col("n") / CELL))
    own = F.pmod(F.xxhash64("node"), F.col("n_cells"))
    cells = cells.withColumn("own", own).select(
        "list", "key", "node", "fingerprint", "own", F.explode(F.sequence(F.lit(0), F.col("n_cells") - 1)).alias("other")
    )
    cells = cells.select(
        F.xxhash64("list", "key", F.least("own", "other"), F.greatest("own", "other")).alias("cell"), "node", "fingerprint"
    )

    def of_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, "cell"):
            nodes = group["node"].to_numpy()
            root = _linked(group["fingerprint"].to_numpy().view("<u8"), max_bits)
            linked = np.flatnonzero(root != np.arange(len(root)))
            if len(linked):
                yield pa.record_batch([pa.array(nodes[linked]), pa.array(nodes[root[linked]])], ["a", "b"])

    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(of_groups, "a long, b long")


def simhash_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = MAX_BITS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id``, ``fingerprint`` (bigint) and ``component`` (smallest id reachable by links) per row.

    Texts are lower-cased (A to Z) and cut into words at ASCII white space. Equal fingerprints
    are linked, zero included: rows without words form one group. A repeated row comes back as
    often as it came; rows with a null id are kept and link with nothing. Rows of one
    fingerprint are reduced to one before any search, so copies cost nothing more.
    """
    prints = materialize(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    distinct = prints.where("id IS NOT NULL").groupBy("fingerprint").agg(F.min("id").alias("node"))
    distinct = materialize(distinct, "distinct-fingerprints")
    links = fingerprint_links(distinct.select("node", "fingerprint"), max_bits)
    groups = distinct.join(connected_components(links), "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component")
    )
    found = prints.join(groups, "fingerprint", "left")
    return found.select("id", "fingerprint", F.when(F.col("id").isNotNull(), F.col("component")).alias("component"))
