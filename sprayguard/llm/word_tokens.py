"""Token ids of whole texts through a cache of words, for tokenizers that drop white space."""

from __future__ import annotations

import os

import numpy as np

# Words whose ids a worker process holds at a time.
CACHED_WORDS = 700_000
# Words of letters, with one of these behind them, are put together from two parts.
ENDINGS = (".", ",")
# Letters before this one have no other form that a tokenizer's normalization would unite with them.
BEYOND_LATIN = "\u0250"

_loaded: dict[int, "WordTokens"] = {}


def read_tokenizer(path: str | None, name: str) -> str:
    """The definition of a tokenizer, from ``path`` or the folder that TOKENIZER_DIR names.

    It is a file of the driver of one or two megabytes and travels to the tasks as text, so
    executors need no copy of it.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def word_tokens(definition: str) -> "WordTokens":
    """The tokenizer of this process for a definition, with what it has cached so far."""
    key = hash(definition)
    if key not in _loaded:
        _loaded[key] = WordTokens(definition)
    return _loaded[key]


class Signs(dict):
    """What the tokenizer's pre-tokenization makes of a letter, by code point."""

    def __init__(self, tokenizer) -> None:
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str

    def __missing__(self, code: int) -> str:
        self[code] = "".join(part for part, _ in self.split(chr(code)))
        return self[code]


class WordTokens(dict):
    """Encodes texts word by word.

    The tokenizer must never join characters across ASCII white space, so that a text's ids
    are those of its words, one after another. Most words come again and again; as a
    dictionary, this keeps their ids as little-endian unsigned 32-bit integers.
    """

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.signs = Signs(self.tokenizer)
        if self._whole("Ab cd. Ef") != b"".join(map(self._whole, ("Ab", "cd.", "Ef"))):
            raise ValueError("this tokenizer joins characters across white space")
        # Whether lower-cased letters are one unit for the model, and what ends them another.
        self.plain = all(
            self._whole(word + ending) == self._letters(word) + (self._whole(ending) if ending else b"")
            for word in ("Tokenizing", "Éclairé")
            for ending in ("", *ENDINGS)
        )

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _letters(self, word: str) -> bytes:
        word = word.lower()
        if not word.isascii():
            word = word.translate(self.signs)
        return np.array([t.id for t in self.model.tokenize(word)], "<u4").tobytes()

    def _new(self, word: str) -> bytes:
        if self.plain and (word.isascii() or max(word) < BEYOND_LATIN):
            lower = word.lower()
            if word.isalpha() and lower.isalpha():  # a dot may come off a capital I
                return (self.get(lower.encode()) if lower != word else None) or self._letters(lower)
            if word[-1] in ENDINGS and lower[:-1].isalpha():
                return self[word[:-1].encode()] + self[word[-1].encode()]
        return self._whole(word)

    def __missing__(self, word: bytes) -> bytes:
        ids = self._new(word.decode())
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = ids
        return ids

    def ids(self, text: bytes) -> bytes:
        """The ids of a UTF-8 text, 4 bytes each."""
        return b"".join(map(self.__getitem__, text.split()))
