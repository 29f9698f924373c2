"""Pack tokenised documents into sequences of a fixed length with next to no padding.

Documents longer than a sequence fill whole sequences first; what is left of
each is a tail shorter than the sequence. A task packs its tails in groups:

1. It enumerates pairs and triples of tail lengths that fill a sequence exactly.
2. It solves, by non-negative least squares, how often to repeat each
   combination so that together they use up the histogram of tail lengths.
3. It rounds the counts and takes tails accordingly, uncut, then solves again
   for what is left, until no combination fits.
4. It lays the remaining tails end to end, longest first, and cuts them at the
   sequence ends.

Only the last sequence of a group can be short. Tasks need nothing from each
other, so packing takes no shuffle, and a lost task is simply run again.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.bpe import byte_symbols
from claimlens.llm.texts import text_slices
from claimlens.llm.token_counts import PRE_TOKENS

# Tails packed together, which bounds a task's memory at about 4 kB a tail.
TAILS_PER_GROUP = 1 << 14
COMBINATIONS = 4096
STEPS = 200
ROWS_PER_BATCH = 4096


@lru_cache(maxsize=2)
def encoding(tokenizer_json: str) -> tiktoken.Encoding:
    """The byte-level vocabulary of a tokenizers file, ready to encode whole texts without a cache of words.

    Ids serve as merge ranks, so they must follow the order of the merge rules.
    """
    described = json.loads(tokenizer_json)
    model = described["model"]
    special = {t["content"]: t["id"] for t in described["added_tokens"]}
    made = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if described["normalizer"] or made != sorted(made):
        raise ValueError("needs a vocabulary without a normalizer whose ids follow the order of its merge rules")
    byte_of = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
    ranks = {bytes(byte_of[c] for c in entry): i for entry, i in model["vocab"].items() if entry not in special}
    return tiktoken.Encoding("packing", pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=2)
def combinations(window: int) -> np.ndarray:
    """All pairs and triples of lengths that add up to ``window``; pairs have a third length of 0."""
    a = np.arange(1, window)
    first, second = np.meshgrid(a, np.arange(0, window), indexing="ij")
    third = window - first - second
    kept = (first >= third) & (third >= second) & (third > 0)
    return np.stack([first[kept], third[kept], second[kept]], 1)


def least_squares(combos: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """How often to use each combination, not below 0, so that the lengths used come closest to the histogram.

    Accelerated projected gradient steps; the length 0 of pairs does not count.
    """
    target = histogram.astype(np.float64)
    target[0] = 0
    used_by = np.bincount(combos.ravel(), minlength=len(target))
    used_by[0] = 0
    step = 1 / (3.0 * used_by.max())
    x = y = np.zeros(len(combos))
    momentum = 1.0
    for _ in range(STEPS):
        excess = np.bincount(combos.ravel(), np.repeat(y, 3), len(target)) - target
        excess[0] = 0
        new = np.maximum(y - step * excess[combos].sum(axis=1), 0)
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        y, x, momentum = new + (momentum - 1) / following * (new - x), new, following
    return x


def repeat_counts(histogram: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """(combinations, how often to use each) so that no length is used more often than it occurs.

    ``histogram[n]`` counts the tails of length n. The most promising
    combinations are solved for, their counts rounded and cut to what is there,
    and the rest of the histogram is solved again until no combination fits it.
    Of counts that all round to 0, the larger half is taken once.
    """
    left = histogram.astype(np.int64)
    found, repeats = [np.zeros((0, 3), np.int64)], [np.zeros(0, np.int64)]
    every = combinations(window)
    needed = (every[:, :, None] == every[:, None, :]).sum(axis=2)
    while True:
        available = left.copy()
        available[0] = histogram.sum()
        scarcest = (available[every] // needed).min(axis=1)
        every, needed, scarcest = every[scarcest > 0], needed[scarcest > 0], scarcest[scarcest > 0]
        combos = every[np.argsort(-scarcest, kind="stable")[:COMBINATIONS]]
        if not len(combos):
            return np.concatenate(found), np.concatenate(repeats)
        x = least_squares(combos, left)
        wanted = np.rint(x).astype(np.int64)
        if not wanted.any():
            wanted = (x >= np.median(x)).astype(np.int64)
        counts = np.zeros(len(combos), np.int64)
        for i in np.argsort(-x, kind="stable"):
            if wanted[i]:
                lengths, need = np.unique(combos[i][combos[i] > 0], return_counts=True)
                counts[i] = min(wanted[i], (left[lengths] // need).min())
                left[lengths] -= counts[i] * need
        found.append(combos[counts > 0])
        repeats.append(counts[counts > 0])


def place_tails(lengths: np.ndarray, window: int) -> Iterator[tuple[int, int, int, int, int]]:
    """(tail, start in it, length, sequence, offset in it) of each piece; sequences count from 0."""
    order = np.argsort(lengths, kind="stable")
    histogram = np.bincount(lengths, minlength=window)
    following = np.cumsum(histogram) - histogram
    sequence = 0
    taken = np.zeros(len(lengths), bool)
    for combo, times in zip(*repeat_counts(histogram, window)):
        for _ in range(times):
            offset = 0
            for length in combo[combo > 0]:
                tail = order[following[length]]
                following[length] += 1
                taken[tail] = True
                yield int(tail), 0, int(length), sequence, offset
                offset += int(length)
            sequence += 1
    offset = 0
    for tail in order[::-1]:
        start = 0
        while not taken[tail] and start < lengths[tail]:
            length = int(min(lengths[tail] - start, window - offset))
            yield int(tail), start, length, sequence, offset
            start, offset = start + length, offset + length
            if offset == window:
                sequence, offset = sequence + 1, 0


def pack(docs: DataFrame, tokenizer_path: str, end_id: int, window: int = 1024, key: str = "doc_id",
         text: str = "text") -> DataFrame:
    """Pieces of the documents' token sequences and their places in packed sequences.

    Each text becomes its token ids followed by ``end_id``; null texts count as
    empty, so every row gives at least one token. Each id lies in exactly one
    piece. Returns the key, ``start`` (ids of the document before the piece),
    ``length``, ``ids`` (little-endian 32-bit integers), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (place in the sequence, without gaps).
    Repeated rows and repeated keys are packed once per row. Other columns are
    not carried. Each partition leaves about one short sequence, so coalesce
    very small partitions first.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    key_type = source.schema["key"].dataType.simpleString()
    end = np.array([end_id], "<i4").tobytes()
    step = 4 * window

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(tokenizer_json)
        sequence = TaskContext.get().partitionId() << 40
        rows, tails, schema = [], [], None

        def flush() -> pa.RecordBatch:
            keys, *columns = zip(*rows)
            arrays = [pa.array(keys, schema.field("key").type), *map(pa.array, columns)]
            rows.clear()
            return pa.RecordBatch.from_arrays(arrays, ["key", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        def pack_tails() -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            last = -1
            for tail, start, length, place, offset in place_tails(np.array([len(t[2]) // 4 for t in tails]), window):
                doc, before, ids, total = tails[tail]
                rows.append((doc, before + start, length, ids[4 * start : 4 * (start + length)], total, sequence + place, offset))
                last = place
                if len(rows) >= ROWS_PER_BATCH:
                    yield flush()
            sequence += last + 1
            tails.clear()

        for batch in batches:
            schema = batch.schema
            done = 0
            for part in text_slices(batch["text"]):
                keys = batch["key"].slice(done, len(part)).to_pylist()
                done += len(part)
                for doc, content in zip(keys, part.to_pylist()):
                    ids = encoder.encode_to_numpy(content, allowed_special="all").astype("<i4").tobytes() + end
                    total = len(ids) // 4
                    whole = len(ids) - len(ids) % step
                    for start in range(0, whole, step):
                        rows.append((doc, start // 4, window, ids[start : start + step], total, sequence, 0))
                        sequence += 1
                        if len(rows) >= ROWS_PER_BATCH:
                            yield flush()
                    if whole < len(ids):
                        tails.append((doc, whole // 4, ids[whole:], total))
                if len(tails) >= TAILS_PER_GROUP:
                    yield from pack_tails()
        if tails:
            yield from pack_tails()
        if rows:
            yield flush()

    pieces = source.mapInArrow(run, f"key {key_type}, start bigint, length bigint, ids binary, doc_tokens bigint, "
                                    "sequence_id bigint, offset bigint")
    return pieces.withColumnRenamed("key", key)
