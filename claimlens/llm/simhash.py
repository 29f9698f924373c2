"""SimHash fingerprints and the groups of texts whose fingerprints nearly agree.

A fingerprint has a bit set where over half of the text's shingle hashes have
it. Two of them link when at most ``max_distance`` bits differ. Spread over
five blocks, three differing bits leave two blocks untouched, so all links are
found among fingerprints that agree on some pair of blocks.

Those candidates are compared bit-sliced: the fingerprints of a block of rows
are turned into bit planes, one plane per bit position with one bit per row, and
carry-save counters add up the differences of 64 rows per machine word. A query
abandons the block as soon as every other row is beyond the distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from claimlens.llm.texts import text_slices
from claimlens.operators.components import connected_components
from claimlens.session import stored

HASH_SEED = 42
UPPER, LOWER = bytes(range(65, 91)), bytes(range(97, 123))
# Rows compared at once; larger groups are split into pairs of parts of half this size.
BLOCK_ROWS = 4096
SMALL_BLOCK_ROWS = 512
# Bit planes read between two looks at which queries still have a row within the distance.
PLANES_PER_TEST = 8


def fingerprints_of(texts: list[bytes], shingle_words: int) -> np.ndarray:
    """Fingerprints (uint64) of UTF-8 texts."""
    lower = bytes.maketrans(UPPER, LOWER)
    hashes, sizes = [], []
    for text in texts:
        words = text.translate(lower).split()
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) >= shingle_words \
            else [b" ".join(words)] if words else []
        own = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
        hashes.append(own)
        sizes.append(len(own))
    sizes = np.array(sizes)
    prints = np.zeros(len(texts), np.uint64)
    filled = np.flatnonzero(sizes)
    if len(filled):
        bits = np.unpackbits(np.concatenate(hashes).astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        starts = (np.cumsum(sizes) - sizes)[filled]
        ones = np.add.reduceat(bits, starts, axis=0, dtype=np.int64)
        majority = 2 * ones > sizes[filled][:, None]
        prints[filled] = np.packbits(majority, axis=1).view(">u8").ravel()
    return prints


def with_fingerprint(docs: DataFrame, shingle_words: int = 3, text: str = "text", out: str = "fingerprint") -> DataFrame:
    """``docs`` with a long column ``out``, the SimHash of each whole text.

    ASCII capitals are lower-cased and words are separated by ASCII white space.
    A text of fewer words than a shingle has one shingle, its whole word
    sequence; null texts and texts without a word have fingerprint 0.
    """

    @F.arrow_udf("bigint")
    def fingerprint(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [fingerprints_of(part.cast(pa.binary()).to_pylist(), shingle_words) for part in text_slices(batch)]
            yield pa.array(np.concatenate([*parts, np.zeros(0, np.uint64)]).view(np.int64), pa.int64())

    return docs.withColumn(out, fingerprint(F.col(text)))


def block_masks(max_distance: int) -> list[int]:
    """Masks of which at least one covers only equal bits of any two linked fingerprints."""
    edges = np.linspace(0, 64, max_distance + 3).round().astype(int)
    blocks = [(1 << int(b)) - (1 << int(a)) for a, b in zip(edges, edges[1:])]
    masks = [x | y for x, y in combinations(blocks, 2)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Row b holds bit b of all values, 64 of them to a word; missing values count as 0."""
    padded = np.zeros(-(-len(values) // 64) * 64, np.uint64)
    padded[: len(values)] = values
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(bits.T.copy(), axis=1, bitorder="little").view(np.uint64)


def near_rows(values: np.ndarray, max_distance: int) -> np.ndarray:
    """Bit matrix (rows, words): bit j of row i says whether values i and j differ in at most ``max_distance`` bits."""
    n = len(values)
    words = -(-n // 64)
    planes = bit_planes(values)
    levels = max_distance.bit_length()
    near = np.zeros((n, words), np.uint64)
    spare = np.zeros(words, np.uint64)
    spare[-1] = ~(~np.uint64(0) >> np.uint64(64 * words - n))
    for start in range(0, n, 256):
        rows = np.arange(start, min(start + 256, n))
        # A query is always near itself: its own bit and those after the last row don't keep it going.
        own = np.zeros((len(rows), words), np.uint64)
        own[np.arange(len(rows)), rows // 64] = np.uint64(1) << (rows % 64).astype(np.uint64)
        near[rows] = own
        own |= spare
        counters = np.zeros((levels, len(rows), words), np.uint64)
        beyond = np.zeros_like(own)
        for bit in range(64):
            carry = planes[bit] ^ (np.uint64(0) - (values[rows] >> np.uint64(bit) & np.uint64(1)))[:, None]
            for level in range(levels):
                counters[level], carry = counters[level] ^ carry, counters[level] & carry
            beyond |= carry
            if bit % PLANES_PER_TEST == PLANES_PER_TEST - 1:
                going = (beyond | own != ~np.uint64(0)).any(axis=1)
                if not going.all():
                    rows, own, beyond, counters = rows[going], own[going], beyond[going], counters[:, going]
                if not len(rows):
                    break
        # The counters hold distances up to 2 ** levels - 1: compare them with the limit, highest bit first.
        equal, more = ~beyond, beyond
        for level in reversed(range(levels)):
            if max_distance >> level & 1:
                equal = equal & counters[level]
            else:
                more = more | equal & counters[level]
                equal = equal & ~counters[level]
        near[rows] = ~more
    near[:, -1] &= ~np.uint64(0) >> np.uint64(64 * words - n)
    return near


def local_groups(values: np.ndarray, max_distance: int) -> Iterator[tuple[int, np.ndarray]]:
    """(smallest member, other members) of each group of linked values within one block of rows."""
    near = near_rows(values, max_distance)
    seen = np.zeros(near.shape[1], np.uint64)
    for i in np.flatnonzero(np.bitwise_count(near).sum(axis=1) > 1):
        if seen[i // 64] >> np.uint64(i % 64) & np.uint64(1):
            continue
        group, fresh = np.zeros_like(seen), near[i]
        while fresh.any():
            group = group | fresh
            rows = np.flatnonzero(np.unpackbits(fresh.view(np.uint8), bitorder="little"))
            fresh = np.bitwise_or.reduce(near[rows], axis=0) & ~group
        seen |= group
        members = values[np.flatnonzero(np.unpackbits(group.view(np.uint8), bitorder="little"))].view(np.int64)
        members = np.unique(members)
        if len(members) > 1:
            yield int(members[0]), members[1:]


def links(prints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Links (a, b) that connect exactly the distinct fingerprints within ``max_distance`` of each other.

    ``prints`` has one long column ``fingerprint`` without repeats. Not every
    linked pair is listed: each compared block gives a star per group.
    """
    masks = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
                      for i, m in enumerate(block_masks(max_distance))])
    keyed = prints.select("fingerprint", F.inline(masks))
    sizes = stored(keyed.groupBy("mask", "bits").agg(F.count(F.lit(1)).alias("size")).filter("size > 1"), "block-sizes")
    half = BLOCK_ROWS // 2
    parts = F.ceil(F.col("size") / half)
    own = F.pmod(F.xxhash64("fingerprint"), parts)
    # Two rows of a large group meet in the pair of parts that they belong to.
    pair = F.when(F.col("size") <= BLOCK_ROWS, F.array(F.lit(0).cast("long"))).otherwise(
        F.transform(F.sequence(F.lit(0).cast("long"), parts - 1), lambda other: F.least(own, other) * parts + F.greatest(own, other)))
    candidates = (keyed.join(sizes, ["mask", "bits"]).select("fingerprint", "mask", "bits", F.explode(pair).alias("pair"))
                  .repartition("mask", "bits", "pair").sortWithinPartitions("mask", "bits", "pair"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = np.stack([batch[name].to_numpy(zero_copy_only=False) for name in ("fingerprint", "mask", "bits", "pair")])
            rest = table if rest is None else np.concatenate([rest, table], axis=1)
            starts = np.flatnonzero((rest[1:, 1:] != rest[1:, :-1]).any(axis=0)) + 1
            if len(starts):
                yield from _stars(rest[0, : starts[-1]], starts[:-1], max_distance)
                rest = rest[:, starts[-1] :]
        if rest is not None:
            starts = np.flatnonzero((rest[1:, 1:] != rest[1:, :-1]).any(axis=0)) + 1
            yield from _stars(rest[0], starts, max_distance)

    return candidates.mapInArrow(compare, "a bigint, b bigint")


def _stars(values: np.ndarray, starts: np.ndarray, max_distance: int) -> Iterator[pa.RecordBatch]:
    """Links found in consecutive groups; small groups share a block, whose extra links are as true as the others."""
    begin = 0
    ends = np.append(starts, len(values))
    while begin < len(values):
        at = max(np.searchsorted(ends, begin + SMALL_BLOCK_ROWS, side="right") - 1, np.searchsorted(ends, begin, side="right"))
        end = int(ends[at])
        for first, others in local_groups(values[begin:end].view(np.uint64), max_distance):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(others), first)), pa.array(others)], ["a", "b"])
        begin = end


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, key: str = "doc_id",
                          text: str = "text") -> DataFrame:
    """(key, ``fingerprint``, ``component_id``): one row per row of ``docs``.

    ``component_id`` is the smallest key reachable over links between
    fingerprints, the row's own included. Equal fingerprints, also those of
    empty texts, always link. Repeated rows stay repeated; rows with a null key
    are grouped but name no group, so a group of null keys only has a null id.
    """
    prints = stored(with_fingerprint(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), shingle_words)
                    .select("key", "fingerprint"), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("key").alias("smallest")), "distinct-fingerprints")
    roots = stored(connected_components(links(distinct.select("fingerprint"), max_distance)), "fingerprint-groups")
    rooted = (distinct.join(roots, distinct["fingerprint"] == roots["node"], "left")
              .select("fingerprint", "smallest", F.coalesce("component", "fingerprint").alias("root")))
    smallest = stored(rooted.groupBy("root").agg(F.min("smallest").alias("component_id")), "group-ids")
    groups = stored(rooted.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint-groups")
    return prints.join(groups, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, key: str = "doc_id",
                       text: str = "text") -> DataFrame:
    """One row of each group of near copies: the one with the smallest key.

    Of rows with an equal key one stays. Rows with a null key stay, one of each text.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance, key, text)
    others = groups.filter(F.col(key) != F.col("component_id")).select(key).distinct()
    unnamed = F.when(F.col(key).isNull(), F.xxhash64(text))
    return docs.join(others, key, "left_anti").withColumn("_unnamed", unnamed).dropDuplicates([key, "_unnamed"]).select(docs.columns)
