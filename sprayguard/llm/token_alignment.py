"""How two tokenizers cut the same texts: which of their tokens overlap, and where both cut.

The sorted ends of a text's tokens are merged along the merge path: binary searches on its
diagonals divide the merging into pieces of equal work, however long a text is. Each piece finds the
overlaps within it, and groups of tokens that run across pieces are stitched together. Pieces are
written once; later passes over them count linked pairs of ids over all texts and score every link.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sprayguard.sources.io import materialize

# How the byte-level tokenizer splits texts into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Merged ends in a piece, and characters that are encoded at once.
PIECE_ENDS = 8_192
ENCODED_CHARS = 200_000
# Pairs of ids whose counts every task holds; rarer ones are joined.
COMMON_PAIRS = 500_000
# Links that a task counts at once.
COUNTED_LINKS = 1_000_000
ID_BITS = 32

PIECES = (
    "text_at long, row_id long, a_ids binary, b_ids binary, a_open boolean, b_open boolean, lead int, "
    "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
)


def byte_letters() -> dict[str, int]:
    """The letter by which byte-level vocabularies write each byte: itself if it is visible, else one from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + n): b for n, b in enumerate(hidden)}


def id_type(vocabulary: np.ndarray) -> str:
    """The smallest type that holds the ids of a vocabulary."""
    return "<u2" if len(vocabulary) <= 1 << 16 else "<u4"


class TokenizerPair:
    """Both tokenizers, with the bytes of each of their tokens.

    The byte-level one must split texts by WORDS, and its ids must ascend in the order of its
    merges; then merging by ids gives what its definition does, in a third of the time.
    """

    def __init__(self, byte_level: str, pieces: bytes) -> None:
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        letters, definition = byte_letters(), json.loads(byte_level)
        special = {token["id"] for token in definition["added_tokens"]}
        vocabulary = {n: bytes(map(letters.__getitem__, entry)) for entry, n in definition["model"]["vocab"].items() if n not in special}
        self.a_bytes = [vocabulary.get(n, b"") for n in range(max(vocabulary) + 1)]
        self.a = Encoding("byte-level", pat_str=WORDS, mergeable_ranks={token: n for n, token in vocabulary.items()}, special_tokens={})
        self.b = SentencePieceProcessor(model_proto=pieces)
        piece = lambda n: bytes([int(self.b.id_to_piece(n)[1:-1], 16)]) if self.b.is_byte(n) else self.b.id_to_piece(n).replace("▁", " ").encode()
        self.b_bytes = [piece(n) for n in range(self.b.get_piece_size())]

    def encode(self, texts: list[str]) -> Iterator[tuple[list[int], list[int]]]:
        """Ids of each text with a space in front, by both tokenizers."""
        return zip((self.a.encode_ordinary(f" {text}") for text in texts), self.b.encode(texts, num_threads=1), strict=True)


def crossing(a: np.ndarray, b: np.ndarray, diagonal: int) -> tuple[int, int]:
    """How many of the ``diagonal`` smallest values are from ``a`` and ``b``, both sorted; equal values stay together."""
    low, high = max(0, diagonal - len(b)), min(diagonal, len(a))
    while low < high:
        middle = (low + high) // 2
        if a[middle] <= b[diagonal - middle - 1]:
            low = middle + 1
        else:
            high = middle
    from_b = diagonal - low
    if low and from_b < len(b) and a[low - 1] == b[from_b]:
        from_b += 1
    return low, from_b


class GroupDigest:
    """Digest of ``a1,a2|b1;a3|b2,b3``: the ids of each group of tokens, read piece by piece."""

    def __init__(self, written: list[str]) -> None:
        self.written, self.digest, self.n_groups = written, sha256(), 0
        self.rest = [np.empty(0, np.int64)] * 4

    def add(self, a_ids: np.ndarray, a_ends: np.ndarray, b_ids: np.ndarray, b_ends: np.ndarray) -> None:
        a_ids, a_ends, b_ids, b_ends = map(np.concatenate, zip(self.rest, (a_ids, a_ends, b_ids, b_ends), strict=True))
        common = np.intersect1d(a_ends, b_ends, assume_unique=True)
        a_last, b_last = np.searchsorted(a_ends, common), np.searchsorted(b_ends, common)
        n_a, n_b = (int(last[-1]) + 1 if len(last) else 0 for last in (a_last, b_last))
        self.rest = [a_ids[n_a:], a_ends[n_a:], b_ids[n_b:], b_ends[n_b:]]
        if not len(common):
            return
        # Each id gets its place among all ids, and a comma, bar or semicolon behind it.
        marks_a, marks_b = np.zeros(n_a, np.int64), np.zeros(n_b, np.int64)
        marks_a[a_last], marks_b[b_last] = 1, 2
        group_a, group_b = np.cumsum(marks_a == 1) - (marks_a == 1), np.cumsum(marks_b == 2) - (marks_b == 2)
        codes = np.empty(n_a + n_b, np.int64)
        codes[np.arange(n_a) + np.concatenate([[0], b_last + 1])[group_a]] = 3 * a_ids[:n_a] + marks_a
        codes[np.arange(n_b) + (a_last + 1)[group_b]] = 3 * b_ids[:n_b] + marks_b
        text = "".join(map(self.written.__getitem__, codes.tolist()))
        self.digest.update((";" * (self.n_groups > 0) + text[:-1]).encode())
        self.n_groups += len(common)


def aligned_pieces(docs: DataFrame, byte_level: str, pieces: bytes, id_col: str = "doc_id", text_col: str = "text", piece_ends: int = PIECE_ENDS) -> DataFrame:
    """Every text's tokens in pieces of about ``piece_ends`` merged ends.

    A piece has the ids of the tokens that end in it, as packed integers, and where ``a_open`` or ``b_open`` says so
    the next one, which it overlaps. ``lead`` tells by how many bytes its first ``a`` token begins
    after its first ``b`` token. The text's last piece carries its digest of groups.
    """

    def of_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = TokenizerPair(byte_level, pieces)
        a_sizes, b_sizes = (np.array([len(token) for token in side], np.int64) for side in (pair.a_bytes, pair.b_bytes))
        written = [f"{n}{mark}" for n in range(max(len(a_sizes), len(b_sizes))) for mark in ",|;"]

        def cut(text_at: int, row_id: int | None, raw: bytes, ids: tuple[list[int], list[int]]) -> Iterator[tuple]:
            same = raw and b"".join(map(pair.a_bytes.__getitem__, ids[0])) == b" " + raw == b"".join(map(pair.b_bytes.__getitem__, ids[1]))
            if not same:
                yield text_at, row_id, b"", b"", False, False, 0, 0, 0, 0, 0, ""
                return
            a, b = (np.array(side, np.int64) for side in ids)
            a_ends, b_ends = np.cumsum(a_sizes[a]), np.cumsum(b_sizes[b])
            groups, (i, j), seen = GroupDigest(written), (0, 0), 0
            for diagonal in range(piece_ends, len(a) + len(b) + piece_ends, piece_ends):
                i2, j2 = crossing(a_ends, b_ends, min(diagonal, len(a) + len(b)))
                groups.add(a[i:i2], a_ends[i:i2], b[j:j2], b_ends[j:j2])
                lead = (a_ends[i - 1] if i else 0) - (b_ends[j - 1] if j else 0)
                n_groups = groups.n_groups - seen
                last = i2 == len(a) and j2 == len(b)
                yield (
                    text_at, row_id, a[i : i2 + 1].astype(id_type(a_sizes)).tobytes(), b[j : j2 + 1].astype(id_type(b_sizes)).tobytes(), i2 < len(a), j2 < len(b), int(lead),
                    i2 - i, j2 - j, n_groups, i2 - i + j2 - j - n_groups, groups.digest.hexdigest() if last else None,
                )
                i, j, seen = i2, j2, groups.n_groups
                if last:
                    break

        schema = pa.schema([
            ("text_at", pa.int64()), ("row_id", pa.int64()), ("a_ids", pa.binary()), ("b_ids", pa.binary()),
            ("a_open", pa.bool_()), ("b_open", pa.bool_()), ("lead", pa.int32()), ("n_a", pa.int64()), ("n_b", pa.int64()),
            ("n_groups", pa.int64()), ("n_links", pa.int64()), ("groups_sha256", pa.string()),
        ])
        for batch in batches:
            start = 0
            while start < len(batch):
                raws, held = [], 0
                while start + len(raws) < len(batch) and held < ENCODED_CHARS:
                    raws.append(batch["raw"][start + len(raws)].as_py() or b"")
                    held += len(raws[-1])
                keys = zip(*(batch[name].slice(start, len(raws)).to_pylist() for name in ("text_at", "row_id")), strict=True)
                ids = pair.encode([raw.decode(errors="replace") for raw in raws])
                rows = [piece for key, raw, found in zip(keys, raws, ids, strict=True) for piece in cut(*key, raw, found)]
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema)
                start += len(raws)

    rows = docs.select(F.monotonically_increasing_id().alias("text_at"), F.col(id_col).cast("long").alias("row_id"), F.col(text_col).cast("binary").alias("raw"))
    return rows.mapInArrow(of_texts, PIECES)


def links_of(pieces: pa.RecordBatch, a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and pair of ids (``a`` in the upper half) of every overlap of two tokens.

    Between two neighbouring ends lies one overlap, so each different end stands for one link.
    """
    ids, ends, closed = [], [], []
    for side, sizes in (("a", a_sizes), ("b", b_sizes)):
        packed, kind = pieces[f"{side}_ids"].to_pylist(), id_type(sizes)
        lengths = np.array([len(ids) for ids in packed], np.int64) // np.dtype(kind).itemsize
        flat = np.frombuffer(b"".join(packed), kind)
        last = np.cumsum(lengths)
        total = np.concatenate([[0], np.cumsum(sizes[flat])])
        # Ends of different rows are far apart.
        base = (np.arange(len(pieces), dtype=np.int64) << 40) + (1 << 39) - total[last - lengths]
        if side == "a":
            base += pieces["lead"].to_numpy()
        is_closed = np.ones(len(flat), bool)
        is_closed[last[np.array(pieces[f"{side}_open"].to_pylist(), bool)] - 1] = False
        ids.append(flat.astype(np.int64))
        ends.append(total[1:] + np.repeat(base, lengths))
        closed.append(is_closed)
    cuts = np.sort(np.concatenate([end[of] for end, of in zip(ends, closed, strict=True)]), kind="stable")
    cuts = cuts[np.diff(cuts, prepend=-1) > 0]
    a, b = (of[np.searchsorted(end, cuts)] for of, end in zip(ids, ends, strict=True))
    return cuts >> 40, a << ID_BITS | b


def _small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in slices with a bounded number of links each."""
    for batch in batches:
        at = np.concatenate([[0], np.cumsum(batch["n_links"].to_numpy())])
        start = 0
        while start < len(batch):
            end = max(start + 1, int(np.searchsorted(at, at[start] + COUNTED_LINKS, "right")) - 1)
            yield batch.slice(start, end - start)
            start = end


def _pair_counts(pieces: DataFrame, a_sizes: np.ndarray, b_sizes: np.ndarray) -> DataFrame:
    """How many links hold each pair of ids, over all texts, and whether that is the most for its ``b`` id."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _small_batches(batches):
            pairs, counts = np.unique(links_of(batch, a_sizes, b_sizes)[1], return_counts=True)
            yield pa.record_batch([pa.array(pairs), pa.array(counts)], ["pair", "n"])

    columns = pieces.select("a_ids", "b_ids", "a_open", "b_open", "lead", "n_links")
    pairs = materialize(columns.mapInArrow(counted, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")), "linked-pairs")
    b_id = F.col("pair").bitwiseAND((1 << ID_BITS) - 1)
    most = pairs.groupBy(b_id.alias("b_id")).agg(F.max("n").alias("most"))  # as many rows as the vocabulary at most
    return pairs.join(F.broadcast(most), b_id == F.col("b_id")).select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def _common_from(pairs: DataFrame, most: int) -> int:
    """The least power of two such that at most ``most`` pairs have so high a count."""
    sizes = pairs.groupBy(F.floor(F.log2("n")).alias("power")).count()
    found = sizes.select("power", F.sum("count").over(Window.orderBy(F.desc("power"))).alias("held")).where(F.col("held") <= most)
    lowest = found.agg(F.min("power")).first()[0]
    return 1 << (62 if lowest is None else lowest)


def align_tokens(
    docs: DataFrame, byte_level: str, pieces: bytes, id_col: str = "doc_id", text_col: str = "text",
    piece_ends: int = PIECE_ENDS, common_pairs: int = COMMON_PAIRS,
) -> DataFrame:
    """Per text, how the tokens of a byte-level tokenizer (a) and a SentencePiece model (b) overlap.

    Both read the text with a space in front. ``n_links`` counts overlapping tokens; ``count_sum``
    adds up how often each link's pair of ids is linked in all texts, and ``n_best`` counts links
    with the most frequent pair of their b id. ``n_groups`` and ``groups_sha256`` are about the
    groups of tokens between ends that both share. Texts that are null, empty or not restored by
    both have no tokens: zeros, and an empty digest. Repeated rows count each time.
    """
    cut = materialize(aligned_pieces(docs, byte_level, pieces, id_col, text_col, piece_ends), "aligned-pieces")
    pair = TokenizerPair(byte_level, pieces)
    a_sizes, b_sizes = (np.array([len(token) for token in side], np.int64) for side in (pair.a_bytes, pair.b_bytes))
    pairs = materialize(_pair_counts(cut, a_sizes, b_sizes), "pair-counts")
    common_from = _common_from(pairs, common_pairs)
    common = pairs.where(F.col("n") >= common_from).toPandas().sort_values("pair")  # common_pairs rows at most
    known, counts, best = (common[name].to_numpy() for name in ("pair", "n", "best"))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sums over links of common pairs, and rows of their own for rarer pairs."""
        for batch in _small_batches(batches):
            row, pair = links_of(batch, a_sizes, b_sizes)
            at = np.minimum(np.searchsorted(known, pair), max(len(known) - 1, 0))
            found = known[at] == pair if len(known) else np.zeros(len(pair), bool)
            sums = np.bincount(row[found], counts[at[found]], len(batch)).astype(np.int64)
            bests = np.bincount(row[found], best[at[found]], len(batch)).astype(np.int64)
            text_at, n = batch["text_at"].to_numpy(), len(batch)
            rare = ~found
            columns = [
                pa.array(np.concatenate([text_at, text_at[row[rare]]])),
                pa.array(np.concatenate([np.zeros(n, np.int64), pair[rare]]), mask=np.arange(n + rare.sum()) < n),
                *(pa.array(np.concatenate([part, np.zeros(rare.sum(), np.int64)])) for part in (bests, sums)),
            ]
            yield pa.record_batch(columns, ["text_at", "pair", "n_best", "count_sum"])

    columns = cut.select("text_at", "a_ids", "b_ids", "a_open", "b_open", "lead", "n_links")
    links = materialize(columns.mapInArrow(scored, "text_at long, pair long, n_best long, count_sum long"), "scored-links")
    rare = links.where("pair IS NOT NULL").groupBy("text_at", "pair").count()
    rare = rare.join(pairs.where(F.col("n") < common_from), "pair").select(
        "text_at", F.when(F.col("best"), F.col("count")).otherwise(0).alias("n_best"), (F.col("count") * F.col("n")).alias("count_sum")
    )
    sums = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    parts = cut.select("text_at", "row_id", *sums[:4], "groups_sha256")
    for more in (links.where("pair IS NULL").drop("pair"), rare):
        parts = parts.unionByName(more, allowMissingColumns=True)
    found = parts.groupBy("text_at").agg(
        F.max("row_id").alias(id_col), *(F.sum(name).alias(name) for name in sums), F.max("groups_sha256").alias("groups_sha256")
    )
    return found.drop("text_at")
