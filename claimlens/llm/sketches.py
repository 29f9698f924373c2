"""Document fingerprints that estimate how much of one text is found in another.

Every run of ``SPAN`` bytes of a text is hashed, and all hashes below a fixed
fraction of the hash range are kept. Long texts keep more than short ones, so a
page can be looked up in a book: the share of its hashes that the book also
holds estimates the share of its content. The sketch of two texts together is
the union of their sketches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, StructField, StructType
from xxhash import xxh32_intdigest

from claimlens.llm.texts import mixed, text_slices

SPAN = 12
# One hash in 16 is kept.
KEPT_BITS = 4
BUCKETS_PER_PARTITION = 4
SLICE_BYTES = 1 << 18


def span_hashes(data: np.ndarray) -> np.ndarray:
    """32-bit hashes of every run of 12 bytes."""
    four = data[:-3].astype(np.uint32)
    for k in range(1, 4):
        four |= data[k : len(data) - 3 + k].astype(np.uint32) << np.uint32(8 * k)
    hashes = four[:-8] * np.uint32(0x9E3779B1)
    hashes ^= hashes >> np.uint32(15)
    hashes += four[4:-4]
    hashes *= np.uint32(0x85EBCA77)
    hashes ^= hashes >> np.uint32(13)
    hashes += four[8:]
    hashes *= np.uint32(0xC2B2AE3D)
    return hashes ^ hashes >> np.uint32(16)


def stored_hashes(data: np.ndarray, kept: np.ndarray) -> np.ndarray:
    """Independent 32-bit hashes of the runs that start at ``kept``, which tell kept runs apart."""
    value = np.zeros(len(kept), np.uint64)
    for k in range(SPAN):
        value = (value ^ data[kept + k]) * np.uint64(0x100000001B3) + np.uint64(1)
    return mixed(value) >> np.uint64(32)


def sketches_of(texts: pa.Array) -> list[bytes]:
    """Sorted big-endian 32-bit hashes of each text."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    first, last = int(offsets[0]), int(offsets[-1])
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[first:last]
    starts, ends = offsets[:-1] - first, offsets[1:] - first
    hashes = span_hashes(data) if len(data) >= SPAN else np.zeros(0, np.uint32)
    kept = np.flatnonzero(hashes < 1 << 32 - KEPT_BITS)
    text = np.searchsorted(ends, kept, side="right")
    inside = kept + SPAN <= ends[text]
    kept, text = kept[inside], text[inside]
    values = np.unique(text.astype(np.uint64) << np.uint64(32) | stored_hashes(data, kept))
    cuts = np.searchsorted(values >> np.uint64(32), np.arange(len(texts) + 1))
    packed = values.astype(">u4").tobytes()
    out = [packed[4 * a : 4 * b] for a, b in zip(cuts, cuts[1:])]
    for i in np.flatnonzero(cuts[1:] == cuts[:-1]):  # nothing below the fraction: keep the smallest hash
        a, b = int(starts[i]), int(ends[i])
        own = (stored_hashes(data, np.array([a + hashes[a : b - SPAN + 1].argmin()]))[0] if b - a >= SPAN
               else xxh32_intdigest(data[a:b].tobytes()))
        out[i] = int(own).to_bytes(4, "big")
    return out


def share_of(own: bytes, other: bytes) -> float:
    """Share (0 to 1) of the first text's content that the second holds, from their sketches."""
    if own == other:
        return 1.0
    mine, others = np.frombuffer(own, ">u4").astype(np.uint32), np.frombuffer(other, ">u4").astype(np.uint32)
    if not len(mine) or not len(others):
        return 0.0
    at = np.minimum(np.searchsorted(others, mine), len(others) - 1)
    return float((others[at] == mine).mean())


@F.arrow_udf(BinaryType())
def sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Sketch of each whole text; null counts as empty. Equal texts have equal sketches, and none is empty."""
    for batch in batches:
        yield pa.array([s for part in text_slices(batch, SLICE_BYTES) for s in sketches_of(part)], pa.binary())


@F.arrow_udf(DoubleType())
def containment(own: pa.Array, other: pa.Array) -> pa.Array:
    """Share (0 to 1) of the first text's content that the second holds, from their sketches."""
    return pa.array([share_of(a or b"", b or b"") for a, b in zip(own.to_pylist(), other.to_pylist())], pa.float64())


def compared(text: str | Column, others: dict[str, Column]) -> Column:
    """A struct: ``own``, the text's sketch, and for each other text ``name`` its sketch and ``share_name``.

    Does in one pass over the texts what ``sketch`` and ``containment`` do one by one.
    """
    fields = [StructField("own", BinaryType())]
    for name in others:
        fields += [StructField(name, BinaryType()), StructField(f"share_{name}", DoubleType())]

    @F.arrow_udf(StructType(fields))
    def compare(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            own, *rest = [[s for part in text_slices(column, SLICE_BYTES) for s in sketches_of(part)] for column in batch]
            arrays = [pa.array(own, pa.binary())]
            for sketches in rest:
                arrays += [pa.array(sketches, pa.binary()), pa.array(list(map(share_of, own, sketches)), pa.float64())]
            yield pa.StructArray.from_arrays(arrays, [field.name for field in fields])

    return compare(text, *others.values())


def merged(a: str | Column, b: str | Column) -> Column:
    """Sketch of two texts together."""

    @F.arrow_udf("binary")
    def union(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = zip(left.fill_null(b"").to_pylist(), right.fill_null(b"").to_pylist())
        return pa.array([np.union1d(np.frombuffer(x, ">u4"), np.frombuffer(y, ">u4")).astype(">u4").tobytes() for x, y in pairs], pa.binary())

    return union(a, b)


def with_next_text(docs: DataFrame, key: str = "doc_id", text: str = "text", out: str = "next_text") -> DataFrame:
    """(key, text, ``out``): each row with the text of the next row in key order; the last row gets the first one's.

    Rows are dealt into key ranges of about equal size, and the first row of
    each range is also sent to the range before it, so no task sees more than
    its own range. Equal keys are ordered by text; null keys come first. The
    range limits and first keys, a few per shuffle partition, pass the driver.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).cast("long").alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    ranges = BUCKETS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / ranges for i in range(1, ranges)]
    limits = rows.agg(F.percentile_approx("key", shares, 10 * ranges)).first()[0]
    limits = np.unique(np.array(limits or [], np.int64))

    lowest = -(1 << 63)  # stands for a null key

    def ranges_of(keys: np.ndarray) -> np.ndarray:
        return np.searchsorted(limits, keys, side="right").astype(np.int32)

    @F.arrow_udf("int")
    def range_of(keys: pa.Array) -> pa.Array:
        return pa.array(ranges_of(keys.to_numpy(zero_copy_only=False)))

    firsts = (rows.select(F.coalesce("key", F.lit(lowest)).alias("key")).groupBy(range_of("key").alias("range"))
              .agg(F.min("key").alias("first")).orderBy("range").collect())
    before = {f["first"]: firsts[i - 1]["range"] for i, f in enumerate(firsts)}

    @F.arrow_udf("array<int>")
    def places(keys: pa.Array) -> pa.Array:
        values = keys.fill_null(lowest).to_numpy(zero_copy_only=False)
        return pa.array([[r, before[k]] if k in before else [r] for k, r in zip(values.tolist(), ranges_of(values).tolist())],
                        pa.list_(pa.int32()))

    placed = rows.select("key", "text", F.posexplode(places("key")).alias("guest", "range"))
    order = Window.partitionBy("range").orderBy("guest", F.col("key").asc_nulls_first(), "text")
    return (placed.withColumn("next", F.lead("text").over(order)).filter("guest = 0")
            .select(F.col("key").alias(key), F.col("text").alias(text), F.col("next").alias(out)))
