"""Random but reproducible segmentations of texts into the pieces of a SentencePiece model.

A text's lattice has an edge for each piece that fits somewhere. Forward filtering sums up the
weights of all ways to reach a place; backward sampling then draws a way from the end to the
start with its exact probability. The draws are seeded by the row's key, so a row gets the
same pieces wherever and whenever it is computed.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"  # stands for a space in pieces
# A unit is a word with the spaces before it, however long. No piece of the supported models
# reaches beyond one.
UNIT = re.compile(r" *[^ \n]+| +|\n")
# Units up to this length share one lattice; a longer one gets its own.
UNIT_LENGTH = 63
# Places after which a long lattice's forward weights are brought back to a usual size.
STRETCH = 32
# Characters whose units are sampled together.
TOGETHER = 1_000_000

_loaded: dict[tuple[int, float], "Sampler"] = {}


def read_model(path: str | None, name: str) -> bytes:
    """The bytes of a model, from ``path`` or the folder that TOKENIZER_DIR names on the driver."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def sampler(model: bytes, sharpness: float) -> "Sampler":
    """The sampler of this process for a model, built once."""
    key = (hash(model), sharpness)
    if key not in _loaded:
        _loaded[key] = Sampler(model, sharpness)
    return _loaded[key]


class Sampler:
    """Samples segmentations and decodes them.

    A piece's weight falls with its rank in the vocabulary, as word frequencies do; a higher
    ``sharpness`` favours few and common pieces more. Characters without a piece, and the sign
    that stands for a space, become byte pieces, so that every text can be restored.
    """

    def __init__(self, model: bytes, sharpness: float) -> None:
        from sentencepiece import SentencePieceProcessor

        vocabulary = SentencePieceProcessor(model_proto=model)
        self.texts: list[bytes] = []
        self.bytes: dict[int, int] = {}
        pieces: dict[str, int] = {}
        for i in range(vocabulary.get_piece_size()):
            piece = vocabulary.id_to_piece(i)
            if vocabulary.is_byte(i):
                self.bytes[int(piece[1:-1], 16)] = i
                self.texts.append(bytes([int(piece[1:-1], 16)]))
            elif vocabulary.is_control(i) or vocabulary.is_unknown(i):
                self.texts.append(b"")
            else:
                text = piece.replace(SPACE, " ")
                if "\n" in text or re.search("[^ ] ", text):
                    raise ValueError(f"piece {i} reaches beyond a word")
                pieces[text] = i
                self.texts.append(text.encode())
        if len(self.bytes) < 256:
            raise ValueError("the model has no byte pieces, so it can't restore every text")
        self.longest = max(map(len, pieces))
        # A tree of all beginnings of pieces: the state after a first character, then the next state
        # by state and kind of character. State 0 ends a walk.
        self.kinds, self.firsts = np.zeros(0x110000, np.int16), np.zeros(0x110000, np.int32)
        inner = sorted({char for text in pieces for char in text[1:]})
        for kind, char in enumerate(inner, 1):
            self.kinds[ord(char)] = kind
        states: dict[str, int] = {}
        for text in pieces:
            for n in range(1, len(text) + 1):
                states.setdefault(text[:n], len(states) + 1)
        self.moves = np.zeros((len(states) + 1, len(inner) + 1), np.int32)
        for text, state in states.items():
            if len(text) == 1:
                self.firsts[ord(text)] = state
            else:
                self.moves[states[text[:-1]], self.kinds[ord(text[-1])]] = state
        self.piece = np.full(len(states) + 1, -1, np.int32)
        self.weight = np.zeros(len(states) + 1)
        for rank, (text, i) in enumerate(pieces.items()):
            self.piece[states[text]], self.weight[states[text]] = i, (rank + 10.0) ** -sharpness
        self.rare = (len(pieces) + 10.0) ** -sharpness

    def _all_lattices(self, units: list[str]) -> tuple[np.ndarray, ...]:
        """As ``_lattices``, for units of any length; -1 stands for the place before a unit."""
        short = [n for n, unit in enumerate(units) if len(unit) <= UNIT_LENGTH]
        groups = [short] * bool(short) + [[n] for n, unit in enumerate(units) if len(unit) > UNIT_LENGTH]
        last, parts, offset, n_edges = np.empty(len(units), np.int64), [], 0, 0
        for group in groups:
            ends, before, ids, shares = self._lattices([units[n] for n in group])
            size = int(ends[-1]) + 1
            last[group] = ends + offset
            parts.append((np.where(before == size, -1, before + offset), ids, shares + offset))
            offset += size
        return last, *(np.concatenate(column) for column in zip(*parts, strict=True))

    def _lattices(self, units: list[str]) -> tuple[np.ndarray, ...]:
        """All lattices of different units: the place after each character, and the edges by the place they reach.

        Returns the first place of each unit, then the edges' ends, starts, ids and shares. A
        share is the part of its place's weight that an edge and those before it bring, plus the
        number of the place, so the array rises throughout and one search finds a random edge.
        """
        lengths = np.fromiter(map(len, units), np.int64, len(units))
        codes = np.frombuffer("".join(units).encode("utf-32-le", "surrogatepass"), "<u4")
        first = np.cumsum(lengths) - lengths
        left = np.repeat(first + lengths, lengths) - np.arange(len(codes))  # characters from here to the unit's end
        kinds = self.kinds[codes]
        start, state, found = np.arange(len(codes)), self.firsts[codes], []
        for n in range(self.longest):
            if n:
                state = self.moves[state, kinds[start + n]]
            start, state = start[state > 0], state[state > 0]
            has = self.piece[state] >= 0
            found.append((start[has], np.full(has.sum(), n + 1), self.piece[state[has]], self.weight[state[has]]))
            more = left[start] > n + 1
            start, state = start[more], state[more]
        single = np.zeros(len(codes), bool)
        single[found[0][0]] = True
        bare = np.flatnonzero(~single)
        found.append((bare, np.ones(len(bare), int), -1 - codes[bare].astype(np.int64), np.full(len(bare), self.rare)))
        start, length, ids, weight = (np.concatenate(x) for x in zip(*found, strict=True))
        end = start + length - 1
        # Forward filtering, by how far a place is from its unit's start.
        depth = (end - np.repeat(first, lengths)[end]).astype(np.int32)
        order = np.lexsort((end, depth))
        start, end, ids, weight, depth = start[order], end[order], ids[order], weight[order], depth[order]
        reached = np.ones(len(codes) + 1)  # by place; the last stands for every unit's start
        before = np.where(start == np.repeat(first, lengths)[end], len(codes), start - 1)
        bounds = np.searchsorted(depth, np.arange(int(lengths.max()) + 1))
        for at, (low, high) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
            if low == high:
                continue
            if at > UNIT_LENGTH and at % STRETCH == 0:  # a long unit, alone: only ratios within reach of a piece matter
                reached[at - self.longest : at] /= reached[at - self.longest : at].max()
            part = weight[low:high] * reached[before[low:high]]
            heads = np.flatnonzero(np.r_[True, end[low + 1 : high] != end[low : high - 1]])
            reached[end[low:high][heads]] = np.add.reduceat(part, heads)
            weight[low:high] = part / reached[end[low:high]]
        order = np.argsort(end, kind="stable")
        end, before, ids, weight = end[order], before[order], ids[order], weight[order]
        total = np.cumsum(weight)
        heads = np.flatnonzero(np.r_[True, end[1:] != end[:-1]])
        inside = total - np.repeat((total - weight)[heads], np.diff(np.r_[heads, len(end)]))
        inside[np.r_[heads[1:] - 1, len(end) - 1]] = 1.0
        return first + lengths - 1, before, ids, end + inside

    def sample(self, texts: Sequence[str], keys: Sequence[int]) -> Iterator[np.ndarray]:
        """Piece ids of each text; a leading space is added, as the models do."""
        known: dict[str, int] = {}
        found = [UNIT.findall(f" {text}") if text else [] for text in texts]
        unit = np.array([known.setdefault(u, len(known)) for units in found for u in units], np.int64)
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        ends = np.cumsum(sizes)
        if not len(unit):
            yield from (np.zeros(0, np.int32) for _ in texts)
            return
        last, before, ids, shares = self._all_lattices(list(known))
        # Backward sampling of all units at once, each draw a hash of the key, the unit's number
        # in its text and the step.
        number = np.arange(len(unit)) - np.repeat(ends - sizes, sizes)
        seed = _mixed(np.repeat(np.array(keys, np.uint64), sizes) + number.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        at, who, steps = last[unit], np.arange(len(unit)), []
        n_pieces = np.zeros(len(unit), np.int64)
        while len(who):
            draw = (_mixed(seed[who] + np.uint64(len(steps))) >> np.uint64(11)) * 2.0**-53
            edge = np.minimum(np.searchsorted(shares, at + draw, "right"), len(ids) - 1)
            steps.append((who, ids[edge]))
            n_pieces[who] += 1
            at = before[edge]
            on = at >= 0
            at, who = at[on], who[on]
        place = np.cumsum(n_pieces)
        sampled = np.empty(place[-1], np.int64)
        for step, (who, piece) in enumerate(steps, 1):
            sampled[place[who] - step] = piece
        for low, high in zip(np.r_[0, ends[:-1]], ends, strict=True):
            own = sampled[place[low - 1] if low else 0 : place[high - 1] if high else 0]
            yield self._with_bytes(own).astype(np.int32)

    def _with_bytes(self, ids: np.ndarray) -> np.ndarray:
        """Ids with the byte pieces of characters that have no piece of their own."""
        if not (ids < 0).any():
            return ids
        split = ([i] if i >= 0 else [self.bytes[b] for b in chr(-1 - i).encode("utf-8", "surrogatepass")] for i in ids.tolist())
        return np.array([i for part in split for i in part], np.int64)

    def decode(self, ids: Sequence[int]) -> str:
        """The text that ``ids`` stand for, without the added space."""
        return b"".join(map(self.texts.__getitem__, ids)).decode("utf-8", "surrogatepass")[1:]


def _mixed(x: np.ndarray) -> np.ndarray:
    """A well-spread hash of each 64-bit number (the finalizer of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def sample_pieces(
    docs: DataFrame, model: bytes, seed: int = 0, sharpness: float = 1.0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id``, ``ids`` (sampled pieces) and ``restored`` (whether they decode to the same text) per row.

    Null and empty texts have no pieces. Rows of one key and text get the same pieces; another
    ``seed`` gives another sample, as for the next epoch of a training.
    """

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = sampler(model, sharpness)
        for batch in batches:
            texts = [text or "" for text in batch["text"].to_pylist()]
            ends = np.cumsum([len(text) for text in texts]) // TOGETHER
            cuts = [0, *(np.flatnonzero(np.diff(ends)) + 1).tolist(), len(texts)]
            keys = batch["key"].to_pylist()
            for low, high in zip(cuts[:-1], cuts[1:], strict=True):
                ids = list(pieces.sample(texts[low:high], keys[low:high]))
                restored = [pieces.decode(i.tolist()) == text for i, text in zip(ids, texts[low:high], strict=True)]
                columns = [batch["id"][low:high], pa.array(ids, pa.list_(pa.int32())), pa.array(restored, pa.bool_())]
                yield pa.record_batch(columns, ["id", "ids", "restored"])

    key = F.abs(F.xxhash64(F.col(id_col).cast("long"), F.lit(seed)) % (1 << 62))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), key.alias("key"), F.col(text_col).alias("text"))
    return rows.mapInArrow(of_batches, "id long, ids array<int>, restored boolean")


def decode_pieces(encoded: DataFrame, model: bytes, ids_col: str = "ids") -> DataFrame:
    """``id`` and ``text`` for every row of ``id`` and piece ids; null ids give an empty text."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = sampler(model, 1.0)
        for batch in batches:
            texts = pa.array([pieces.decode(x.as_py() or ()) for x in batch["ids"]], pa.string())
            yield pa.record_batch([batch["id"], texts], ["id", "text"])

    return encoded.select("id", F.col(ids_col).alias("ids")).mapInArrow(of_batches, "id long, text string")
