"""Compress vectors to short codes: each part of a vector is named by the nearest entry of a codebook.

The codebooks are refined by Lloyd's rounds whose members stay where they are.
Parts are dealt by (position, entry, salt) to the tasks that own an entry, in
blocks that carry the sum of their members. A round adds up the resident blocks
of each entry, which gives the new codebooks, and compares every member with
them. Only parts that now belong to another entry travel in the next shuffle.

Codebooks are the one thing that every task holds: positions x entries short
integer vectors, whatever the number of rows. All arithmetic is on integers, so
results depend neither on the order of rows nor on retries.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.session import stored

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256

# Vectors gathered before their parts are dealt, and members that one owner of an entry is meant to hold.
VECTORS_PER_DEAL = 1 << 16
MEMBERS_PER_OWNER = 1 << 18

# Owners exchange members by position, entry and salt; each block has its members' keys, values and sum.
BLOCK = pa.schema([("position", pa.int32()), ("entry", pa.int32()), ("salt", pa.int32()), ("moved", pa.bool_()), ("members", pa.int64()),
                   ("total", pa.list_(pa.int64())), ("keys", pa.binary()), ("parts", pa.binary())])
BLOCK_DDL = ("position int, entry int, salt int, moved boolean, members bigint, total array<bigint>, keys binary, parts binary")
ASSIGNED_DDL = "key bigint, position int, entry int, error bigint"


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(index of the nearest entry, squared distance) of each part; ties go to the lower index."""
    found, distances = [], []
    for start in range(0, len(parts), 1 << 14):
        apart = parts[start : start + (1 << 14), None, :] - entries
        squared = (apart * apart).sum(axis=2)
        best = squared.argmin(axis=1)
        found.append(best)
        distances.append(squared[np.arange(len(best)), best])
    return np.concatenate([np.zeros(0, np.int64), *found]), np.concatenate([np.zeros(0, np.int64), *distances])


def _narrow(values: np.ndarray) -> bytes:
    """Integers in as few bytes as all of them fit in; the first byte says how many."""
    for size in (1, 2, 4):
        if not len(values) or abs(int(values.min())) < 1 << 8 * size - 1 > int(values.max()):
            return bytes([size]) + values.astype(f"<i{size}").tobytes()
    return bytes([8]) + values.astype("<i8").tobytes()


def _wide(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, f"<i{packed[0]}", offset=1).astype(np.int64)


def _blocks(position: int, entries: np.ndarray, keys: np.ndarray, parts: np.ndarray, salts: int, moved: np.ndarray) -> list[dict]:
    """The parts of one position as one block per entry, those that moved apart from the others."""
    group = entries * 2 + moved
    order = np.argsort(group, kind="stable")
    starts = np.flatnonzero(np.diff(group[order], prepend=-1))
    out = []
    for start, end in zip(starts, [*starts[1:], len(order)]):
        own = order[start:end]
        out.append({"position": position, "entry": int(entries[own[0]]), "salt": int(keys[own[0]]) % salts, "moved": bool(moved[own[0]]),
                    "members": len(own), "total": parts[own].sum(axis=0), "keys": keys[own].astype("<i8").tobytes(),
                    "parts": _narrow(parts[own].ravel())})
    return out


def _dealt(vectors: DataFrame, codebooks: np.ndarray, salts: int) -> DataFrame:
    """Blocks of the parts of all ``vectors`` (key, vector), each with its nearest entry."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, count = [], 0
        for batch in batches:
            waiting.append(batch)
            count += len(batch)
            if count >= VECTORS_PER_DEAL:
                yield whole(waiting)
                waiting, count = [], 0
        if count:
            yield whole(waiting)

    def whole(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        keys = np.concatenate([batch["key"].to_numpy() for batch in batches])
        values = np.concatenate([batch["vector"].flatten().to_numpy(zero_copy_only=False) for batch in batches])
        parts = scaled(values).reshape(len(keys), len(codebooks), -1)
        rows = []
        for position, entries in enumerate(codebooks):
            own = parts[:, position]
            rows += _blocks(position, nearest(own, entries)[0], keys, own, salts, np.ones(len(keys), bool))
        return pa.RecordBatch.from_pylist(rows, BLOCK)

    return vectors.mapInArrow(deal, BLOCK_DDL)


def scaled(values: np.ndarray) -> np.ndarray:
    return np.floor(values.astype(np.float64) * SCALE).astype(np.int64)


def _members(batch: pa.RecordBatch, codebooks: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(position, entry so far, keys, parts, nearest entry, squared distance) of each block."""
    for row in batch.select(["position", "entry", "keys", "parts"]).to_pylist():
        parts = _wide(row["parts"]).reshape(-1, codebooks.shape[2])
        yield row["position"], row["entry"], np.frombuffer(row["keys"], "<i8"), parts, *nearest(parts, codebooks[row["position"]])


def _compared(blocks: DataFrame, codebooks: np.ndarray, salts: int) -> DataFrame:
    """The blocks anew, with members that are now nearer to another entry in blocks of their own."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row for position, entry, keys, parts, entries, _ in _members(batch, codebooks)
                    for row in _blocks(position, entries, keys, parts, salts, entries != entry)]
            yield pa.RecordBatch.from_pylist(rows, BLOCK)

    return blocks.mapInArrow(compare, BLOCK_DDL)


def _moved_to_owners(blocks: DataFrame) -> DataFrame:
    return blocks.repartition("position", "entry", "salt")


def updated(codebooks: np.ndarray, blocks: DataFrame) -> np.ndarray:
    """Codebooks whose entries are the means of their resident members, rounded down; unused entries stay."""
    sums = F.array(*[F.sum(F.col("total")[i]) for i in range(codebooks.shape[2])])
    out = codebooks.copy()
    for row in blocks.groupBy("position", "entry").agg(F.sum("members").alias("members"), sums.alias("total")).collect():
        out[row["position"], row["entry"]] = np.array(row["total"], np.int64) // row["members"]
    return out


def usable(vector: str) -> F.Column:
    """Whether a vector has only finite components, at least one."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def with_codes(docs: DataFrame, key: str = "vec_id", vector: str = "embedding", parts: int = PARTS, entries: int = ENTRIES,
               rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """(rows with ``code`` and ``error``, codebooks as (part, entry, component) integers).

    Rows whose vector is null, empty or has a null or non-finite component are
    left out, as are vectors of another length than that of the smallest key.
    Other columns stay. ``key`` is a unique integer; of rows that repeat a key with equal
    vectors all are returned. Components count as floor(256 x). The codebooks start from
    the vectors with the smallest keys. ``code`` has two hexadecimal digits per
    part, ``error`` is the sum of the parts' squared distances from their
    entries. A table without a usable vector gives no rows.
    """
    kept = docs.filter(usable(vector) & F.col(key).isNotNull())
    seeds = [r[vector] for r in kept.select(key, vector).orderBy(key, vector).limit(entries).collect()]
    seeds = [seed for seed in seeds if len(seed) == len(seeds[0])]
    if not seeds:
        return docs.limit(0).withColumns({"code": F.lit(""), "error": F.lit(0).cast("long")}), np.zeros((parts, 0, 0), np.int64)
    if len(seeds[0]) % parts:
        raise ValueError(f"vectors of {len(seeds[0])} components cannot be cut into {parts} equal parts")
    codebooks = scaled(np.array(seeds)).reshape(len(seeds), parts, -1).transpose(1, 0, 2)
    kept = kept.filter(F.size(vector) == len(seeds[0]))
    vectors = kept.select(F.col(key).cast("long").alias("key"), F.col(vector).cast("array<double>").alias("vector"))
    salts = 1 + vectors.count() // MEMBERS_PER_OWNER
    blocks = stored(_moved_to_owners(_dealt(vectors, codebooks, salts)), "members")
    for done in range(1, rounds + 1):
        codebooks = updated(codebooks, blocks)
        if done < rounds:
            compared = stored(_compared(blocks, codebooks, salts), "compared-members")
            blocks = compared.filter("not moved").unionByName(stored(_moved_to_owners(compared.filter("moved")), "moved-members"))
    codes = _codes(blocks, codebooks).withColumnRenamed("key", "_key")
    return kept.join(codes, F.col(key).cast("long") == F.col("_key")).drop("_key"), codebooks


def _codes(blocks: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """(key, code, error) after a last comparison with the codebooks."""
    columns = ["key", "position", "entry", "error"]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for position, _, keys, _, entries, errors in _members(batch, codebooks):
                yield pa.record_batch([pa.array(keys), pa.array(np.full(len(keys), position, np.int32)), pa.array(entries.astype(np.int32)),
                                       pa.array(errors)], columns)

    found = blocks.mapInArrow(assign, ASSIGNED_DDL)
    # A repeated key has equal entries; its errors count once.
    digits = [F.lpad(F.lower(F.hex(F.max(F.when(F.col("position") == i, F.col("entry"))))), 2, "0") for i in range(len(codebooks))]
    copies = F.count(F.lit(1)) / len(codebooks)
    return found.groupBy("key").agg(F.concat(*digits).alias("code"), (F.sum("error") / copies).cast("long").alias("error"))


def codebooks_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components in decimal, by part, entry and place, joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def with_group_sums(rows: DataFrame, group: str, value: str, out: str, salts: int = 16) -> DataFrame:
    """``rows`` with the sum of ``value`` over all rows with an equal ``group``, nulls together.

    Each sum is looked up in ``salts`` places, so a group with most of the rows is no single task.
    """
    sums = (rows.groupBy(F.col(group).alias("_group")).agg(F.sum(value).alias(out))
            .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))))
    salted = rows.withColumn("_own", F.pmod(F.xxhash64(*rows.columns), F.lit(salts)).cast("int"))
    return salted.join(sums, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_own") == F.col("_salt"))).drop("_group", "_salt", "_own")
