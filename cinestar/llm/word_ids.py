"""Token ids of whole batches of texts, encoding each different word once.

For a byte-level BPE that lower-cases, drops white space and never joins
characters across it, a text's ids are those of its words in a row. Words are
told apart by their 64-bit fingerprints, in which A-Z counts as a-z.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Tokenizer

from cinestar.llm.hashing import byte_chunks, word_hashes, word_spans

#: Different words whose ids one worker remembers, and how many of them are kept
#: in a dictionary, which takes ten times the memory, before they join the rest.
KNOWN_WORDS, RECENT_WORDS = 800_000, 40_000
#: The tokenizer's split pattern.
_PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
#: Characters that no normalization changes but for their case.
_PLAIN = re.compile(r"[!-~\u00a1-\u00ff]+")
_SPECIAL = re.compile(rb"<\|(?:start|end)oftext\|>", re.IGNORECASE)
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
#: Byte-level BPE writes a byte as the character of its number, or the next free one from 256 on.
_BYTE_NAMES = {b: 256 + k for k, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


class WordTokenizer:
    """A tokenizer file and the ids of the words met so far."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self._forget()

    @staticmethod
    @lru_cache(maxsize=4)
    def of(path: str) -> "WordTokenizer":
        return WordTokenizer(path)

    def _forget(self) -> None:
        # Sorted fingerprints with the place of each word, and those met lately.
        self._hashes, self._places = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self._recent: dict[int, int] = {}
        # Ids of all words in a row, with where each word begins and how many it
        # has. Place 0 is the token that ends a text.
        self._known = np.zeros(1, np.uint32)
        self._begins, self._sizes = np.zeros(1, np.int64), np.ones(1, np.int32)

    def _places_of(self, hashes: np.ndarray) -> np.ndarray:
        """The place of each word, by fingerprint; -1 for an unknown one."""
        places = np.full(len(hashes), -1, np.int64)
        if len(self._hashes):
            at = np.minimum(np.searchsorted(self._hashes, hashes), len(self._hashes) - 1)
            places = np.where(self._hashes[at] == hashes, self._places[at], -1)
        left = np.flatnonzero(places < 0)
        places[left] = [self._recent.get(h, -1) for h in hashes[left].tolist()]
        return places

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _learn(self, hashes: list[int], words: list[bytes]) -> None:
        ids: list[int] = []
        ends = []
        tokenize = self._model.tokenize
        for word in map(bytes.decode, words):
            if word.isascii() and word.isalpha():
                ids += [token.id for token in tokenize(word.lower())]
            elif "<|" in word or not _PLAIN.fullmatch(word):
                ids += self._ids(word)
            else:
                for part in _PARTS.findall(word.lower()):
                    named = part if part.isascii() else part.encode().decode("latin-1").translate(_BYTE_NAMES)
                    ids += [token.id for token in tokenize(named)]
            ends.append(len(ids))
        sizes, known = np.diff(ends, prepend=0), len(self._sizes)
        self._begins = np.append(self._begins, len(self._known) + np.array(ends) - sizes)
        self._sizes = np.append(self._sizes, sizes.astype(np.int32))
        self._known = np.append(self._known, np.array(ids, np.uint32))
        self._recent.update(zip(hashes, range(known, known + len(hashes))))
        if len(self._recent) > RECENT_WORDS:
            every = np.append(self._hashes, np.fromiter(self._recent, np.uint64))
            places = np.append(self._places, np.fromiter(self._recent.values(), np.int32))
            order = np.argsort(every)
            self._hashes, self._places, self._recent = every[order], places[order], {}

    def encode(self, texts: pa.Array, end_token: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(first row, ids, row bounds within them) of groups of texts, each closed with ``end_token``."""
        for first, data, bounds in byte_chunks(texts):
            raw = data.tobytes()
            if any(name != name.lower() for name in _SPECIAL.findall(raw)):
                # Only in lower case such a name is a special token, which the fingerprints don't tell.
                each = [
                    np.array([*self._ids(raw[a:b].decode()), end_token], np.uint32) for a, b in zip(bounds, bounds[1:])
                ]
                yield first, np.concatenate(each), np.cumsum([0, *map(len, each)])
                continue
            hashes, counts = word_hashes(data, bounds)
            unique, at, word = np.unique(hashes, return_index=True, return_inverse=True)
            if len(self._sizes) + len(unique) > KNOWN_WORDS:
                self._forget()
            found = self._places_of(unique)
            new = np.flatnonzero(found < 0)
            if len(new):
                starts, ends = word_spans(data, bounds)
                spans = zip(starts[at[new]].tolist(), ends[at[new]].tolist())
                found[new] = np.arange(len(self._sizes), len(self._sizes) + len(new))
                self._learn(unique[new].tolist(), [raw[a:b] for a, b in spans])
            self._known[0] = end_token
            places = np.insert(found[word], np.cumsum(counts), 0)
            sizes = self._sizes[places].astype(np.int64)
            stops = np.cumsum(sizes)
            total = int(stops[-1])
            yield (
                first,
                self._known[np.repeat(self._begins[places] - stops + sizes, sizes) + np.arange(total)],
                np.concatenate([[0], stops[np.cumsum(counts + 1) - 1]]),
            )
