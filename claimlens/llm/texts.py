"""Helpers for functions that see texts in Arrow batches inside tasks.

Texts repeat most of their words, so the tokenising operators cut each text at
its single spaces and remember the value of every chunk between them. A text
then costs one split and one dictionary lookup per chunk.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from claimlens.session import stored

# Text handled at once inside a task; bounds the lists of chunks and working arrays.
SLICE_BYTES = 1 << 19

# The caches start afresh beyond these sizes, which bounds a worker's memory.
MAX_CHUNKS = 120_000
MAX_WORDS = 100_000
MAX_CACHED_CHARS = 64

# Up to here the character classes of all Unicode versions agree.
OTHER_SCRIPTS = re.compile("[^\0-ԯ]")

# Signs that are a pre-token of their own right after a letter, at the end of a chunk.
MARKS = frozenset(".,;:!?")

# Begins the key of a special string; no text can hold an unpaired surrogate.
SPECIAL = "\ud800"

SPACE_BETWEEN_WORDS = re.compile(r"(?<!\s) (?=\S)")


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive zero-copy parts of a string or binary array of about ``max_bytes`` each.

    Nulls become empty. A single longer text is a part of its own.
    """
    texts = texts.fill_null("")
    sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    start, before = 0, 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(sizes, before + max_bytes, side="right")))
        yield texts.slice(start, end - start)
        start, before = end, int(sizes[end - 1])


def joined(parts: Iterable[pa.Array], kind: pa.DataType) -> pa.Array:
    """One array of all ``parts``. Each is built from Python objects of its own slice, so those of a batch never exist at once."""
    return pa.concat_arrays([pa.array([], kind), *parts])


def in_stretches(text: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """A text as consecutive parts of at most ``max_bytes`` bytes or so, cut at white space where there is any."""
    size, start = max_bytes // 4, 0
    while start < len(text):
        end = start + size
        if end < len(text) and (space := text.rfind(" ", start + size // 2, end)) > 0:
            end = space
        yield pa.array([text[start:end]])
        start = end


def summed(texts: pa.Array, measure: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """``measure``'s (sums, counts) of every text, long texts added up over their stretches.

    The working memory does not grow with the length of a text.
    """
    found = []
    for part in text_slices(texts):
        if len(part) == 1 and pc.binary_length(part)[0].as_py() > 2 * SLICE_BYTES:
            pieces = [measure(stretch) for stretch in in_stretches(part[0].as_py())]
            found.append((sum(sums for sums, _ in pieces), sum(counts for _, counts in pieces)))
        else:
            found.append(measure(part))
    return np.concatenate([sums for sums, _ in found]), np.concatenate([counts for _, counts in found])


# Texts longer than this many bytes are taken for training only where shorter ones do not suffice.
LONG_BYTES = 8192
LONG = 1 << 62


def sample_key(text: str = "text") -> Column:
    """A hash of a text that puts long texts behind all others. Compute it before joins, which then carry no texts."""
    hashed = F.xxhash64(text).bitwiseAND(F.lit(LONG - 1))
    return F.when(F.octet_length(text) > LONG_BYTES, hashed + F.lit(LONG)).otherwise(hashed)


def distinct_sample(rows: DataFrame, group: str, size: int, most: int) -> list[tuple]:
    """(group, text) of at most ``size`` different texts of each group and ``most`` in all.

    ``rows`` has the columns ``group``, ``text`` and ``key``, the text's
    ``sample_key``, which decides the choice. Copies of a text take one place.
    The keys are counted in ranges that double in width, and only those of the
    lowest ranges are put in order, so no task orders a whole group. Texts are
    read for the chosen keys alone.
    """
    keys = stored(rows.select(group, "key").distinct(), "text-keys")
    short = F.col("key") < LONG
    width = F.length(F.bin(F.when(short, F.col("key")).otherwise(F.col("key") - F.lit(LONG)))) + F.when(short, 0).otherwise(64)
    keys = keys.withColumn("range", width)
    below = Window.partitionBy(group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = keys.groupBy(group, "range").agg(F.count(F.lit(1)).alias("n")).withColumn("before", F.coalesce(F.sum("n").over(below), F.lit(0)))
    lowest = keys.join(ranges.filter(F.col("before") < size).select(group, "range"), [group, "range"])
    place = F.row_number().over(Window.partitionBy(group).orderBy("key"))
    chosen = lowest.withColumn("place", place).filter(F.col("place") <= size).orderBy("place", group).limit(most)
    wanted = {(r[group], r["key"]) for r in chosen.collect()}
    texts = rows.filter(F.col("key").isin([key for _, key in wanted])).groupBy(group, "key").agg(F.min("text").alias("text"))
    return [(r[group], r["text"]) for r in texts.collect() if (r[group], r["key"]) in wanted]


def is_irregular(chunk) -> bool:
    """Whether a chunk after a space may belong to a longer run of white space."""
    return isinstance(chunk, str) and (not chunk or chunk[0].isspace())


class ChunkValues:
    """Values of the chunks of texts under a byte-level tokenizer.

    ``word_values`` gives the values of a list of distinct pre-tokens, and
    ``total`` combines those of one chunk. With ``spaces`` the pre-tokens keep
    their leading space, otherwise white space is dropped. ``special`` gives
    the value of each special string, which texts may contain. The first chunk
    of a text has no space before it, so its key is a tuple.
    """

    def __init__(self, tokenizer: Tokenizer, pattern: str, word_values: Callable[[list[str]], list],
                 total: Callable, special: dict[str, object], spaces: bool):
        self.tokenizer, self.word_values, self.total, self.spaces = tokenizer, word_values, total, spaces
        self.normalizer = tokenizer.normalizer
        self.find = regex.compile(pattern).findall
        self.special = special
        self.special_split = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        self.words: dict[str, object] = {}
        self.chunks: dict[object, object] = {}

    def _normal(self, text: str) -> str:
        if self.normalizer is None:
            return text
        return text.lower() if text.isascii() else self.normalizer.normalize_str(text)

    def _is_word(self, chunk: str) -> bool:
        """Whether a chunk is one run of letters, also after normalising: some letters become a letter and a mark."""
        return chunk.isalpha() and (chunk.isascii() or not OTHER_SCRIPTS.search(chunk) and self._normal(chunk).isalpha())

    def _pieces(self, text: str) -> list[str]:
        text = self._normal(text)
        if OTHER_SCRIPTS.search(text):
            return [text[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]
        return self.find(text)

    def _pieces_with_special(self, text: str) -> list[str]:
        if self.special_split is None or "<" not in text:
            return self._pieces(text)
        parts = self.special_split.split(text)
        return [p for i, part in enumerate(parts) for p in ([SPECIAL + part] if i % 2 else self._pieces(part))]

    def _learn(self, chunks: list) -> dict:
        """Values of unknown chunks.

        Plain words, alone or with one mark behind them, make up most chunks and
        need no pattern matching.
        """
        lead = " " if self.spaces else ""
        alone, marked, others = {}, {}, {}
        for chunk in chunks:
            if type(chunk) is tuple:
                others[chunk] = self._pieces_with_special(chunk[0])
            elif self._is_word(chunk):
                alone[chunk] = lead + self._normal(chunk)
            elif chunk[-1:] in MARKS and self._is_word(chunk[:-1]):
                marked[chunk] = lead + self._normal(chunk[:-1])
            else:
                others[chunk] = self._pieces_with_special(lead + chunk)
        if len(self.words) > MAX_WORDS:
            self.words = {}
        words = self.words
        missing = list(set(alone.values()).union(marked.values(), MARKS, *others.values()).difference(words))
        words.update(zip(missing, self._word_values(missing)))
        found = {chunk: words[word] for chunk, word in alone.items()}
        found.update((chunk, self.total((words[word], words[chunk[-1]]))) for chunk, word in marked.items())
        found.update((chunk, self.total(map(words.__getitem__, pieces))) for chunk, pieces in others.items())
        for word in missing:
            if len(word) > MAX_CACHED_CHARS:
                del words[word]
        return found

    def _word_values(self, words: list[str]) -> list:
        plain = [w for w in words if not w.startswith(SPECIAL)]
        if len(plain) == len(words):
            return self.word_values(words)
        values = dict(zip(plain, self.word_values(plain)))
        return [self.special[w[len(SPECIAL):]] if w.startswith(SPECIAL) else values[w] for w in words]

    def __call__(self, texts: list[str]) -> Iterator[Iterator]:
        """For each text, the values of its chunks in order."""
        split = [text.split(" ") for text in texts]
        for chunks in split:
            chunks[0] = (chunks[0],)
        unknown = set().union(*split).difference(self.chunks)
        if self.spaces and (irregular := set(filter(is_irregular, unknown))):
            for i, chunks in enumerate(split):
                if not irregular.isdisjoint(chunks):
                    split[i] = chunks = SPACE_BETWEEN_WORDS.split(texts[i])
                    chunks[0] = (chunks[0],)
            unknown = set().union(*split).difference(self.chunks)
        fresh = self._learn(list(unknown)) if unknown else {}
        if len(self.chunks) > MAX_CHUNKS:
            fresh |= {chunk: self.chunks[chunk] for chunk in set().union(*split).difference(fresh)}
            self.chunks = {}
        self.chunks.update(fresh)
        for chunks in split:
            yield map(self.chunks.__getitem__, chunks)
        for chunk in fresh:
            if len(chunk if isinstance(chunk, str) else chunk[0]) > MAX_CACHED_CHARS:
                del self.chunks[chunk]


# Base of the hash polynomials: odd, so that it has an inverse modulo 2**64.
POWER_BASE = 0x9E3779B97F4A7C15

# ASCII white space, as a lookup by byte.
IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts with one space before and after each, and each text's offset (plus the end)."""
    data = np.frombuffer((" " + "  ".join(texts.to_pylist()) + " ").encode() if len(texts) else b"", np.uint8)
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64) + 2
    return data, np.concatenate([[0], np.cumsum(sizes)])


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words in bytes that begin and end with white space."""
    space = IS_SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    return edges[::2], edges[1::2]


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the sequences ``values[start:end]``: polynomials of their values, then mixed."""
    powers, inverses = _powers(1 << int(len(values)).bit_length())
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * powers[: len(values)], dtype=np.uint64)])
    return mixed((sums[ends] - sums[starts]) * inverses[starts])


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the words that lie at ``starts`` to ``ends`` in ``data``."""
    return range_hashes(data + np.uint64(1), starts, ends)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64."""
    tables = []
    for base in (POWER_BASE, pow(POWER_BASE, -1, 1 << 64)):
        factors = np.full(size + 1, base, np.uint64)
        factors[0] = 1
        tables.append(np.cumprod(factors, dtype=np.uint64))
    return tables[0], tables[1]
