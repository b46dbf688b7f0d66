"""Token ids of whole texts, from the ids of their distinct words.

Tokenizers that never join characters across the start of white space give a text the ids
of its words in order, so a task encodes each distinct word once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

from ledgermatch.llm import text

END_ID = 1
_BLOCK_BYTES = 2 << 20
_JOINED_WORDS = 50
# The tokenizers library returns much more than the ids, so only so many groups of joined words are encoded at once.
_GROUPS_AT_ONCE = 100


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The slices values[start:start + length], joined."""
    ends = np.cumsum(lengths)
    if not len(ends) or not ends[-1]:
        return values[:0]
    return values[np.arange(ends[-1]) + np.repeat(starts - (ends - lengths), lengths)]


class TextEncoder:
    """Encodes Arrow text columns; subclasses encode lists of distinct words.

    `with_space` hands out each word with the white space before it, for tokenizers whose
    tokens hold white space.
    """

    with_space = False
    known_words = 500_000  # beyond this many the tables start anew

    def __init__(self) -> None:
        self._forget()

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all words, number of ids of each)."""
        raise NotImplementedError

    def _forget(self) -> None:
        # Known words by ascending hash: a few dozen bytes each, as every Python worker has these tables.
        self._hashes = np.zeros(0, np.uint64)
        self._ids = np.zeros(0, np.uint32)
        self._starts = np.zeros(0, np.int64)
        self._lengths = np.zeros(0, np.int32)

    def _learn(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Places of the words data[start:end], given by ascending hash, in the tables of known
        words; encodes the new ones."""
        if len(self._hashes) > self.known_words:
            self._forget()
        at = np.searchsorted(self._hashes, hashes)
        new = np.searchsorted(self._hashes, hashes, "right") == at
        if new.any():
            ids, lengths = self.encode_words([data[a:b].tobytes() for a, b in zip(starts[new].tolist(), ends[new].tolist())])
            self._starts = np.insert(self._starts, at[new], len(self._ids) + np.cumsum(lengths) - lengths)
            self._lengths = np.insert(self._lengths, at[new], lengths)
            self._hashes = np.insert(self._hashes, at[new], hashes[new])
            self._ids = np.concatenate([self._ids, ids.astype(np.uint32)])
            at = np.searchsorted(self._hashes, hashes)
        return at

    def _encode(self, data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids, offsets) of the texts between the edges."""
        starts, ends = text.split_at(*text.runs(data, self.with_space), edges[1:-1])
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(edges), np.int64)
        hashes, first, index = np.unique(text.span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        place = self._learn(hashes, data, starts[first], ends[first])[index]
        lengths = self._lengths[place].astype(np.int64)
        ids = gather(self._ids, self._starts[place], lengths)
        return ids, np.concatenate([[0], np.cumsum(lengths)])[np.searchsorted(starts, edges)]

    def documents(self, column: pa.Array) -> Iterator[np.ndarray]:
        """Ids of each text; a null text has none."""
        data, offsets = text.text_bytes(column)
        first = 0
        while first < len(offsets) - 1:
            last = int(np.searchsorted(offsets, offsets[first] + _BLOCK_BYTES, "right")) - 1
            last = min(max(last, first + 1), len(offsets) - 1)
            edges = offsets[first:last + 1]
            if last == first + 1:
                parts = [self._encode(data[a:b], np.array([0, b - a]))[0] for a, b in text.cuts_of(data, int(edges[0]), int(edges[1]))]
                yield np.concatenate([np.zeros(0, np.uint32), *parts])
            else:
                ids, bounds = self._encode(data[edges[0]:edges[-1]], edges - edges[0])
                for a, b in zip(bounds[:-1], bounds[1:]):
                    yield ids[a:b]
            first = last


class WordTokenizer(TextEncoder):
    """A tokenizer file of the tokenizers library that drops white space. Every document
    ends with END_ID."""

    known_words = 1_200_000

    def __init__(self, path: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encodes some words at a time, joined by spaces; the offsets tell whose an id is."""
        texts = [w.decode() for w in words]
        groups = [texts[i:i + _JOINED_WORDS] for i in range(0, len(texts), _JOINED_WORDS)]
        ids, lengths = [], []
        for first in range(0, len(groups), _GROUPS_AT_ONCE):
            part = groups[first:first + _GROUPS_AT_ONCE]
            for group, found in zip(part, self._tokenizer.encode_batch([" ".join(g) for g in part], add_special_tokens=False)):
                ends = np.cumsum([len(w) + 1 for w in group])
                at = np.array([start for start, _ in found.offsets], np.int64)
                ids.append(np.array(found.ids, np.uint32))
                lengths.append(np.bincount(np.searchsorted(ends, at, "right"), minlength=len(group)))
        return np.concatenate(ids), np.concatenate(lengths)

    def documents(self, column: pa.Array) -> Iterator[np.ndarray]:
        for ids in super().documents(column):
            yield np.append(ids, np.uint32(END_ID))


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per Python worker, so that later tasks know the words of earlier ones."""
    return WordTokenizer(path)
