"""Byte-pair merging of many words at once with numpy.

A vocabulary's merge rules become one sorted array of pair keys. The symbols
of a whole batch of distinct words lie in one flat array; each round looks up
all neighbouring pairs by binary search, takes the lowest-ranked pair of every
word, and merges its occurrences from left to right. Words without a mergeable
pair drop out, so later rounds work on few symbols.

One pair per word and round equals the one-merge-at-a-time definition, because
a pair that holds a newly merged symbol always ranks behind the merge that
made the symbol. ``MergeTable`` checks this property of the vocabulary.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np

# Symbols merged together in one call; bounds the working arrays.
SYMBOLS_PER_CALL = 1 << 20


@lru_cache(maxsize=1)
def byte_symbols() -> tuple[str, ...]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in byte order.
    """
    own = {b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174}
    others = iter(range(256, 512))
    return tuple(chr(b if b in own else next(others)) for b in range(256))


class MergeTable:
    """Merge rules of a byte-level BPE vocabulary, ready for batched lookups."""

    def __init__(self, tokenizer_json: str):
        model = json.loads(tokenizer_json)["model"]
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        left = np.array([vocab[a] for a, _ in merges], np.int64)
        right = np.array([vocab[b] for _, b in merges], np.int64)
        cut = len(suffix)
        made = np.array([vocab[(a[:-cut] if cut and a.endswith(suffix) else a) + b] for a, b in merges], np.int64)
        born = {int(t): rank for rank, t in reversed(list(enumerate(made)))}
        if any(born.get(int(x), -1) >= rank for rank, pair in enumerate(zip(left, right)) for x in pair):
            raise ValueError("a merge rule uses a symbol that only a later rule makes")
        if len(np.unique(made)) != len(made):
            raise ValueError("two merge rules make the same symbol")
        keys = left << 32 | right
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.made = keys[order], order.astype(np.int64), made
        symbols = byte_symbols()
        self.first = np.array([vocab[s] for s in symbols], np.int64)
        self.last = np.array([vocab[s + suffix] for s in symbols], np.int64)

    def encode(self, words: list[bytes]) -> list[bytes]:
        """Token ids of each non-empty word, as little-endian 32-bit integers."""
        out: list[bytes] = []
        start = size = 0
        for i, word in enumerate(words):
            if size and size + len(word) > SYMBOLS_PER_CALL:
                out += self._encode(words[start:i])
                start, size = i, 0
            size += len(word)
        return out + self._encode(words[start:]) if start < len(words) else out

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the rule that merges each pair; the number of rules where there is none."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], len(self.made))

    def _encode(self, words: list[bytes]) -> list[bytes]:
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(lengths)
        data = np.frombuffer(b"".join(words), np.uint8)
        symbols = self.first[data]
        symbols[ends - 1] = self.last[data[ends - 1]]
        word = np.repeat(np.arange(len(words), dtype=np.int32), lengths)
        never = len(self.made)
        # rank[i] belongs to the pair of symbols i and i + 1; a word's last symbol has no pair.
        rank = np.append(self._ranks(symbols[:-1], symbols[1:]), never).astype(np.int32)
        rank[ends - 1] = never
        done_symbols, done_word = [], []
        while len(symbols):
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            sizes = np.diff(starts, append=len(word))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            keep = lowest != never
            if not keep.all():
                done_symbols.append(symbols[~keep])
                done_word.append(word[~keep])
            where = np.flatnonzero((rank == lowest) & keep)
            if not len(where):
                break
            # In a run of equal symbols every pair matches: take every other one, from the left.
            count = np.arange(len(where))
            run_start = np.maximum.accumulate(np.where(np.diff(where, prepend=-2) != 1, count, 0))
            where = where[(count - run_start) % 2 == 0]
            symbols[where] = self.made[rank[where]]
            keep[where + 1] = False
            rank[where] = rank[where + 1]  # still "no pair" where the merged symbol ends its word
            ended = rank[where] == never
            ended &= np.append(word[1:] != word[:-1], True)[np.minimum(where + 1, len(word) - 1)]
            merged = np.cumsum(keep)[where] - 1
            symbols, word, rank = symbols[keep], word[keep], rank[keep]
            after = merged[~ended]
            rank[after] = self._ranks(symbols[after], symbols[after + 1])
            before = merged[merged > 0] - 1
            before = before[word[before] == word[before + 1]]
            rank[before] = self._ranks(symbols[before], symbols[before + 1])
        symbols, word = np.concatenate(done_symbols), np.concatenate(done_word)
        order = np.argsort(word, kind="stable")
        ids = symbols[order].astype("<i4").tobytes()
        ends = (4 * np.cumsum(np.bincount(word, minlength=len(words)))).tolist()
        return [ids[a:b] for a, b in zip([0, *ends], ends)]
