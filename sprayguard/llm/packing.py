"""Packs tokenized documents into training sequences of a fixed length.

Documents are cut into pieces of at most one sequence, and each piece is placed whole. Within
a task, bounded-space best-fit keeps a limited number of sequences open and puts a piece into
the one that it fills best.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sprayguard.llm.word_tokens import word_tokens
from sprayguard.sources.io import materialize

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
# Sequences that a task keeps open. More hardly save any: see ``pack_documents``.
OPEN_SEQUENCES = 64
# Pieces that one task places. More tasks leave more sequences half empty at their end.
PIECES_PER_TASK = 20_000
PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


class BestFit:
    """Open sequences by free space, with a bit set for each amount of space that some have.

    The fullest open sequence closes first when one too many would be open. ``place`` returns
    the number of a sequence and the piece's offset in it.
    """

    def __init__(self, capacity: int, most_open: int) -> None:
        self.capacity, self.most_open = capacity, most_open
        self.free: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.spaces = 0
        self.n_open = self.n_sequences = 0

    def _take(self, space: int) -> int:
        """One of the sequences with this much space."""
        found = self.free[space].pop()
        if not self.free[space]:
            self.spaces &= ~(1 << space)
        self.n_open -= 1
        return found

    def place(self, length: int) -> tuple[int, int]:
        fitting = self.spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            space, sequence = self.capacity, self.n_sequences
            self.n_sequences += 1
        if left := space - length:
            self.free[left].append(sequence)
            self.spaces |= 1 << left
            self.n_open += 1
            if self.n_open > self.most_open:
                self._take((self.spaces & -self.spaces).bit_length() - 1)
        return sequence, self.capacity - space


def tokenized_pieces(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_DOCUMENT,
    with_ids: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The pieces of every document: its ids, then ``end_id``, cut after each ``capacity`` ids.

    ``ids_crc32`` is the checksum of the piece's ids as little-endian unsigned 32-bit integers;
    ``with_ids`` adds them as ``ids``.
    """
    end = np.array([end_id], "<u4").tobytes()

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_tokens(tokenizer)
        for batch in batches:
            rows, pieces = [], []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = tokens.ids(text.as_py() or b"") + end
                for n, at in enumerate(range(0, len(ids), 4 * capacity)):
                    piece = ids[at : at + 4 * capacity]
                    rows.append((doc_id, n, at // 4, len(piece) // 4, zlib.crc32(piece)))
                    if with_ids:
                        pieces.append(np.frombuffer(piece, "<u4").astype(np.int32))
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)] if rows else []
            if rows:
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                if with_ids:
                    columns.append(pa.array(pieces, pa.list_(pa.int32())))
                yield pa.record_batch(columns, [*names, *["ids"] * with_ids])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(of_batches, PIECE + ", ids array<int>" * with_ids)


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_DOCUMENT,
    most_open: int = OPEN_SEQUENCES,
    pieces_per_task: int = PIECES_PER_TASK,
    with_ids: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Every piece of every document with its ``sequence_id`` and ``offset`` there.

    ``tokenizer`` is a definition as ``word_tokens.read_tokenizer`` gives it. A null or empty
    text is just the end mark; repeated rows are packed as often as they come. Only the sizes of
    pieces are shuffled, unless ``with_ids`` asks for the ids. Each task gets about
    ``pieces_per_task`` pieces at random and places them online, in the order of their documents,
    whatever comes later. Its memory is that of ``most_open`` sequences. Sequence ids are unique
    but have gaps.
    """
    pieces = materialize(
        tokenized_pieces(docs, tokenizer, capacity, end_id, with_ids, id_col, text_col), "tokenized-pieces"
    )
    tasks = max(1, -(-pieces.count() // pieces_per_task))

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, first = BestFit(capacity, most_open), None
        for batch in batches:
            if len(batch):
                if first is None:  # no other partition has rows of this task number
                    first = batch["task"][0].as_py() << 40
                placed = [packer.place(n) for n in batch["length"].to_pylist()]
                sequence, offset = zip(*placed, strict=True)
                columns = [c for c, name in zip(batch.columns, batch.schema.names, strict=True) if name != "task"]
                names = [name for name in batch.schema.names if name != "task"]
                ids = pa.array(np.array(sequence, np.int64) + first)
                yield pa.record_batch([*columns, ids, pa.array(offset, pa.int64())], [*names, "sequence_id", "offset"])

    # Partition numbers come from the rows: a task that runs again gives the same sequences.
    task = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(tasks)).alias("task")
    dealt = pieces.select("*", task).repartitionByRange(tasks, "task").sortWithinPartitions(
        "task", "doc_id", "piece", "start", "length", "ids_crc32"
    )
    return dealt.mapInArrow(of_task, PIECE + ", ids array<int>" * with_ids + ", sequence_id long, offset long")
