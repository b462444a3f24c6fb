"""Token ids of whole texts under a byte-level tokenizer, looked up piece by piece.

Such a tokenizer first cuts a text into words, each with the blank before it,
and then merges bytes inside every word alone.  The cuts used here are a subset of its
own, so the ids of the pieces between them, joined, are those of the text.  Pieces
repeat far more often than they are new: each is named by a 64-bit hash, and only
those not met before go to the tokenizer.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tickbars.llm.text import SPACES, RollingHash, text_blocks

#: Bytes of text looked up together; a longer text is taken alone.
BLOCK_BYTES = 1 << 19
#: Pieces that a process remembers; when there are more, it starts afresh.
CACHE_PIECES = 400_000

_LETTER = np.zeros(256, bool)
_LETTER[[*b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"]] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[[*b"0123456789"]] = True
_MARK = np.zeros(256, bool)
_MARK[[*b"""!"#$%&'()*+,-./:;<=>?@[]^_`{|}~"""]] = True
#: White space beyond ASCII, as UTF-8.
_WIDE_SPACES = [chr(c).encode() for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]


def white_space(data: np.ndarray) -> np.ndarray:
    """Which bytes of UTF-8 text belong to white space."""
    space = SPACES[data]
    leads = np.flatnonzero((data == 0xC2) | ((data >= 0xE1) & (data <= 0xE3)))
    if len(leads):
        ends = np.concatenate((data, np.zeros(2, np.uint8)))
        two, three = ends[leads + 1].astype(int), ends[leads + 2].astype(int)
        codes = (data[leads].astype(int) << 16) | (two << 8) | np.where(data[leads] == 0xC2, 0, three)
        for wide in _WIDE_SPACES:
            found = leads[codes == int.from_bytes(wide.ljust(3, b"\0"), "big")]
            for at in range(len(wide)):
                space[found + at] = True
    return space


def latin_letters(data: np.ndarray) -> np.ndarray:
    """Which bytes belong to ASCII letters or to those from À to ÿ."""
    letter = _LETTER[data]
    lead = np.flatnonzero(data[:-1] == 0xC3)
    lead = lead[(data[lead + 1] != 0x97) & (data[lead + 1] != 0xB7)]
    letter[lead] = letter[lead + 1] = True
    return letter


def piece_starts(data: np.ndarray, offsets: np.ndarray, letter: np.ndarray) -> np.ndarray:
    """Places where the tokenizer always starts a new word, every text's first byte among them.

    They are the start of white space, a blank right before a word, and a mark right after a letter or digit.
    """
    if not len(data):
        return np.zeros(0, np.int64)
    space = white_space(data)
    before = np.concatenate(([False], space[:-1]))
    after = np.concatenate((space[1:], [True]))
    ends = offsets[1:][np.diff(offsets) > 0]
    after[ends - 1] = True
    starts = space & ~before | (data == 0x20) & ~after
    starts[1:] |= _MARK[data[1:]] & (letter | _DIGIT[data])[:-1]
    starts[ends - np.diff(offsets)[np.diff(offsets) > 0]] = True
    return np.flatnonzero(starts)


def _ranges(begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """All indexes from each ``begin`` up to its ``end``, joined."""
    sizes = end - begin
    total = np.cumsum(sizes)
    return np.arange(total[-1] if len(total) else 0) + np.repeat(begin - total + sizes, sizes)


def _put(array: np.ndarray, at: int, values: np.ndarray) -> np.ndarray:
    """``array`` with ``values`` from ``at`` on, in twice the space if there is no room."""
    while at + len(values) > len(array):
        array = np.concatenate((array, np.zeros_like(array)))
    array[at : at + len(values)] = values
    return array


class ByteEncoder:
    """``ids(texts)`` gives the tokenizer's ids of each text, joined, and where each text's ids begin and end."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=True)
        self.width = 2 if max(vocabulary.values()) < 1 << 16 else 4
        self._starts_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._starts_word[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True
        self._special = [token.content.encode() for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        self._names, self._places = np.zeros(1, np.uint64), np.zeros(1, np.int64)  # sorted; place 0 is an empty piece
        self._ids, self._bounds = np.zeros(1 << 20, np.uint32), np.zeros(1 << 20, np.int64)
        self._known = 1

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        parts, lengths = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for _, offsets, data in text_blocks(texts, BLOCK_BYTES):
            found, bounds = self._block(data, offsets)
            parts.append(found)
            lengths.append(np.diff(bounds))
        return np.concatenate(parts), np.concatenate(([0], np.cumsum(np.concatenate(lengths)))).astype(np.int64)

    def _block(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        raw = data.tobytes()
        if any(token in raw for token in self._special):  # a special token may take in what stands beside it
            found = [self._encode(raw[a:b].decode()) for a, b in zip(offsets, offsets[1:])]
            return np.concatenate(found), np.concatenate(([0], np.cumsum([len(ids) for ids in found])))
        letter = latin_letters(data)
        starts = piece_starts(data, offsets, letter)
        ends = np.append(starts[1:], len(data))[: len(starts)]
        names, first, piece = np.unique(RollingHash(data).ranges(starts, ends), return_index=True, return_inverse=True)
        if self._known > CACHE_PIECES:
            self._forget()
        at = np.searchsorted(self._names, names)
        near = np.minimum(at, len(self._names) - 1)
        places = self._places[near]
        new = np.flatnonzero(self._names[near] != names)
        if len(new):
            others = np.concatenate(([0], np.cumsum(~letter)))
            plain = (data[starts] == 0x20) & (others[ends] - others[starts] == 1) & (ends - starts > 1)
            order = np.argsort(~plain[first[new]], kind="stable")  # plain words first
            a, b, words = starts[first[new[order]]], ends[first[new[order]]], int(plain[first[new]].sum())
            places[new[order]] = np.arange(self._known, self._known + len(new))
            self._learn(data[_ranges(a[:words], b[:words])].tobytes().decode(), words, [raw[i:j].decode() for i, j in zip(a[words:], b[words:])])
            self._names, self._places = np.insert(self._names, at[new], names[new]), np.insert(self._places, at[new], places[new])
        place = places[piece]
        begin, end = self._bounds[place], self._bounds[place + 1]
        total = np.concatenate(([0], np.cumsum(end - begin)))
        return self._ids[_ranges(begin, end)], total[np.searchsorted(starts, offsets)]

    def _learn(self, joined: str, words: int, pieces: list[str]) -> None:
        """Keep the ids of new pieces: words of letters, joined and told apart by the blank before each, then all others."""
        ids = self._encode(joined)
        starts = np.flatnonzero(self._starts_word[ids])
        if len(starts) != words:
            raise ValueError("the tokenizer doesn't mark the blank before a word as byte-level tokenizers do")
        rest = [encoding.ids for encoding in self._tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        ids = np.concatenate((ids, np.fromiter(chain.from_iterable(rest), np.uint32)))
        sizes = np.concatenate((np.diff(np.append(starts, len(ids) - sum(map(len, rest)))), np.fromiter(map(len, rest), np.int64)))
        bounds = self._bounds[self._known] + np.cumsum(sizes)
        self._ids = _put(self._ids, self._bounds[self._known], ids)
        self._bounds = _put(self._bounds, self._known + 1, bounds)
        self._known += len(sizes)

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)


@lru_cache(maxsize=2)
def byte_encoder(tokenizer_json: str) -> ByteEncoder:
    """One encoder per worker process and tokenizer, so that what it remembers outlives a task."""
    return ByteEncoder(tokenizer_json)
