"""Token ids of whole texts, with a bounded per-process cache of the words seen so far.

The word tokenizer lower-cases, splits at white space and between letters and
marks, and only then merges pieces, so a text's ids are its words' ids in
order.  Words repeat far more often than they are new, and looking one up is
much cheaper than merging it again.
"""

from __future__ import annotations

import os
import re
import unicodedata
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

#: Words kept per process. The first to come include the frequent ones; later new words are encoded each time.
CACHE_WORDS = 300_000
#: A mark between a letter and white space is a word of its own to the tokenizer.
_MARK = re.compile(r"(?<=[a-z])([.,])(?=[ \n]|$)")


class WordEncoder:
    """``ids(text)`` gives the ids that the tokenizer gives for ``text``, as little-endian unsigned 32-bit numbers."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._cache: dict[str, bytes] = {}
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def ids(self, text: str) -> bytes:
        if "<|" in text or "Σ" in text or not unicodedata.is_normalized("NFC", text):
            return self._encode(text)  # special tokens, final sigmas and composed letters depend on their surroundings
        parts = _MARK.sub(r" \1", text.lower()).replace("\n", " ").split(" ")
        found = list(map(self._cache.get, parts))
        if None in found:
            new = self._encode_words(list({part for part, ids in zip(parts, found) if ids is None}))
            found = [new[part] if ids is None else ids for part, ids in zip(parts, found)]
            if len(self._cache) < CACHE_WORDS:
                self._cache.update(new)
        return b"".join(found)

    def _encode_words(self, words: list[str]) -> dict[str, bytes]:
        """Encode single words together, as each ends with its only piece marked as a word's end; others one by one."""
        plain = [word for word in words if word.isalpha()]
        ids = np.frombuffer(self._encode(" ".join(plain)), "<u4")
        ends = np.flatnonzero(self._ends_word[ids]) + 1
        if len(ends) == len(plain):
            raw, ends = ids.tobytes(), (4 * ends).tolist()
            out = {word: raw[a:b] for word, a, b in zip(plain, [0, *ends], ends)}
        else:
            out = {}
        return out | {word: self._encode(word) for word in words if word not in out}

    def _encode(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


@lru_cache(maxsize=2)
def word_encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder per worker process and tokenizer, so that its cache outlives a task."""
    return WordEncoder(tokenizer_json)
