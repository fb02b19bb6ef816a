"""Token ids of whole texts by a tokenizer file of the ``tokenizers`` library.

The word-level tokenizers used here ignore the case of letters, drop white
space and never join across it or across a letter and the punctuation behind
it.  A text's ids are thus those of its words and punctuation behind one
another.  Texts repeat words far more often than they bring new ones: each is
encoded once, and all later ones are found by their hash.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from lifecycle_analytics.llm.words import SPACED, split_words, text_blocks

CACHE_BYTES = 24 << 20

#: Words are encoded so many at a time, since the library's results take far more memory than the ids.
_BATCH = 1 << 14

#: Known words are looked up by so many leading bits of their hashes.
_LEADING_BITS = 18

_ALPHANUMERIC = np.array([chr(i).isalnum() and i < 128 for i in range(256)])
_CLOSING = np.isin(np.arange(256), list(b"!\"#$%&()*+,-./:;<=>?@[\\]^`{|}~"))


def tokenizer_path(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in ``folder``, or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all ranges ``start : start + length``, range by range."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


class Letters(dict):
    """How the model of a tokenizer is given each letter, for ``str.translate``.

    A word of letters alone reaches the model as these forms behind one
    another, so it needs no pass through the tokenizer's normalizer and
    patterns, which take most of the time.  Characters that may change with
    their neighbours become a space.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, code: int) -> str:
        letter, form = chr(code), " "
        # Jamo from U+1100 on join into syllables.
        if letter.isalpha() and not 0x1100 <= code < 0x1200:
            text = self.tokenizer.normalizer.normalize_str(f"a{letter}a")
            pieces = [piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]
            if len(pieces) == 1 and len(pieces[0]) > 2 and pieces[0][0] == pieces[0][-1] == "a":
                form = pieces[0][1:-1]
        self[code] = form
        return form


def _leading(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _LEADING_BITS)).astype(np.int64)


@functools.cache
def _tokenizer(path: str) -> tuple[Tokenizer, Letters]:
    """One tokenizer for all tasks that a Python worker runs."""
    tokenizer = Tokenizer.from_file(path)
    return tokenizer, Letters(tokenizer)


class WordEncoder:
    """Encodes texts word by word, with the ids of known words at hand in up to ``CACHE_BYTES``.

    A task makes its own, so its memory is free when the task ends.
    """

    def __init__(self, path: str):
        self.tokenizer, self.letters = _tokenizer(path)
        # The last entry is no word; it ends every search.
        self.hashes = np.full(1, np.iinfo(np.uint64).max)
        self.starts, self.lengths = np.zeros((2, 1), np.int64)
        self.used = np.full(1, np.iinfo(np.int64).max)
        self.first = np.zeros(1 << _LEADING_BITS, np.int64)
        self.ids = np.zeros(0, np.uint32)
        self.turn = 0

    def _encode_words(self, words: list[bytes]) -> list[list[int]]:
        found: list[list[int]] = [[]] * len(words)
        other = []
        model = self.tokenizer.model
        for i, word in enumerate(words):
            text = word.decode("utf-8", "replace")
            if not word.isalpha():
                text = text.translate(self.letters)
            if " " in text:
                other.append(i)
            else:
                found[i] = [t.id for t in model.tokenize(text)]
        for first in range(0, len(other), _BATCH):
            batch = other[first:first + _BATCH]
            texts = [words[i].decode("utf-8", "replace") for i in batch]
            for i, e in zip(batch, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
                found[i] = e.ids
        return found

    def _size(self) -> int:
        return sum(x.nbytes for x in (self.hashes, self.starts, self.lengths, self.used, self.ids))

    def _learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        if self._size() > CACHE_BYTES:
            kept = self.used >= min(np.median(self.used), self.turn)
            self.ids = self.ids[spread(self.starts[kept], self.lengths[kept])]
            self.hashes, self.lengths, self.used = self.hashes[kept], self.lengths[kept], self.used[kept]
            self.starts = np.cumsum(self.lengths) - self.lengths
        found = self._encode_words(words)
        lengths = np.array([len(x) for x in found], np.int64)
        new = np.array([i for x in found for i in x], np.uint32)
        starts = np.cumsum(lengths) - lengths + len(self.ids)
        order = np.argsort(np.concatenate([self.hashes, hashes]), kind="stable")
        self.hashes = np.concatenate([self.hashes, hashes])[order]
        self.starts = np.concatenate([self.starts, starts])[order]
        self.lengths = np.concatenate([self.lengths, lengths])[order]
        self.used = np.concatenate([self.used, np.full(len(hashes), self.turn)])[order]
        self.ids = np.concatenate([self.ids, new])
        often = np.bincount(_leading(self.hashes), minlength=len(self.first))
        self.first = np.cumsum(often) - often

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """Where each hash stands among the known ones, or the next greater one if it is new."""
        at = self.first[_leading(hashes)]
        behind = np.flatnonzero(self.hashes[at] < hashes)
        while len(behind):
            at[behind] += 1
            behind = behind[self.hashes[at[behind]] < hashes[behind]]
        return at

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a run of texts behind one another, and the texts' borders among them."""
        closing = np.flatnonzero(_CLOSING[data[1:]] & _ALPHANUMERIC[data[:-1]]) + 1
        words = split_words(data, offsets, SPACED, closing)
        self.turn += 1
        at = self._find(words.hashes)
        known = self.hashes[at] == words.hashes
        self.used[at[known]] = self.turn
        new = np.flatnonzero(~known)
        if len(new):
            raw = data.tobytes().lower()
            distinct, example = np.unique(words.hashes[new], return_index=True)
            places = new[example]
            self._learn(distinct, [raw[a:b] for a, b in zip(words.starts[places].tolist(),
                                                            words.ends[places].tolist())])
            at = self._find(words.hashes)
        lengths = self.lengths[at]
        borders = np.concatenate(([0], np.cumsum(lengths)))[words.first]
        return self.ids[spread(self.starts[at], lengths)], borders


def encode_all(texts: pa.Array, encode: WordEncoder) -> Iterator[np.ndarray]:
    """The ids of each text of an Arrow array; a null text has none."""
    for _, data, offsets in text_blocks(texts):
        ids, borders = encode.encode(data, offsets)
        special = b"<|" in data.tobytes()
        for i, (a, b) in enumerate(zip(borders.tolist(), borders[1:].tolist())):
            # Special tokens are matched by case and may hold any character, so such texts are encoded whole.
            text = data[offsets[i]:offsets[i + 1]].tobytes() if special else b""
            yield (np.array(encode.tokenizer.encode(text.decode("utf-8", "replace"), add_special_tokens=False).ids,
                            np.uint32) if b"<|" in text else ids[a:b])
