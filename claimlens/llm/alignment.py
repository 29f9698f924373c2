"""Align the tokens of two tokenizers and count, over a whole corpus, which tokens meet.

Both tokenizers cut a text into pieces of its bytes. Wherever two tokens end at
the same byte they are linked, and the tokens between two such places form a
group. How often each pair of ids is linked anywhere is counted outside of
memory:

1. A task sorts its pair-document records by the second tokenizer's id, then
   the first's, and writes them as compressed runs, one per range of ids (radix).
2. Tasks merge the runs of one radix with a heap and count each pair. The runs of
   a large radix are dealt to several tasks, whose counts are added up.
3. In this order all pairs of a side lie together, so its highest count is
   known when the side ends.
4. The runs are streamed once more past the counts of their radix, and every
   record returns its share to its document.

Only the counts of one radix are in a task's memory: they are bounded by the
vocabularies, not by the corpus.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.packing import encoding
from claimlens.llm.texts import SPACE_BETWEEN_WORDS, text_slices
from claimlens.session import stored

# A record is one 64-bit integer: radix and rest of the side's id, the other id, and the document's place in its run.
RADIX_BITS = 4
SIDE_BITS = 20
OTHER_BITS = 20
PLACE_BITS = 24

# Records of a run, and compressed bytes of one radix that a task merges at once.
RUN_RECORDS = 1 << 21
MERGE_BYTES = 8 << 20

# Longer texts are cut between words before they are encoded; no token reaches across.
STRETCH_CHARS = 1 << 16

DOCUMENT = [("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("groups_sha256", pa.string())]
RUN = pa.schema([("run", pa.int64()), ("place", pa.int64()), ("key", pa.int64()), *DOCUMENT, ("radix", pa.int32()), ("records", pa.binary())])
RUN_DDL = "run bigint, place bigint, key bigint, n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, radix int, records binary"


class Side:
    """One tokenizer's ids, token bytes and the decimal texts of its ids."""

    def __init__(self, token_bytes: list[bytes]):
        self.bytes = token_bytes
        self.sizes = np.array([len(b) for b in token_bytes], np.int64)
        width = len(str(len(token_bytes))) + 1
        self.digits = {mark: np.array([f"{i}{mark}" for i in range(len(token_bytes))], f"S{width}") for mark in ",|;"}


class Aligner:
    """Encodes texts with a byte-level vocabulary (A) and a piece vocabulary (B) and links their tokens."""

    def __init__(self, byte_json: str, piece_model: bytes):
        self.byte_level = encoding(byte_json)
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        special = set(self.byte_level._special_tokens.values())
        self.a = Side([b"" if i in special else self.byte_level.decode_single_token_bytes(i) for i in range(self.byte_level.n_vocab)])
        self.b = Side([bytes([int(piece[3:-1], 16)]) if self.pieces.is_byte(i) else piece.replace("▁", " ").encode()
                       for i, piece in ((i, self.pieces.id_to_piece(i)) for i in range(self.pieces.vocab_size()))])

    def ids(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a space and the text under A, and of the text under B, which adds the space itself."""
        parts = list(between_words(text))
        a = [self.byte_level.encode_to_numpy(" " + part, disallowed_special=()) for part in parts]
        b = self.pieces.encode(parts, num_threads=1)
        return np.concatenate(a).astype(np.int64), np.fromiter(chain.from_iterable(b), np.int64)

    def align(self, texts: list[str]) -> tuple[list[dict], np.ndarray, np.ndarray, np.ndarray]:
        """(measures of each text, text of each link, its A id, its B id)."""
        encoded, kept = [], []
        for place, text in enumerate(texts):
            a, b = self.ids(text) if text else (np.zeros(0, np.int64), np.zeros(0, np.int64))
            source = (" " + text).encode()
            if text and all(b"".join(map(side.bytes.__getitem__, ids.tolist())) == source for side, ids in ((self.a, a), (self.b, b))):
                encoded.append((a, b))
                kept.append(place)
        rows = [{"n_a": 0, "n_b": 0, "n_groups": 0, "groups_sha256": ""} for _ in texts]
        if not kept:
            return rows, *[np.zeros(0, np.int64)] * 3
        a, b = (np.concatenate(ids) for ids in zip(*encoded))
        a_ends, b_ends = np.cumsum(self.a.sizes[a]), np.cumsum(self.b.sizes[b])
        a_last, b_last = (self._shared(own, other) for own, other in ((a_ends, b_ends), (b_ends, a_ends)))
        a_at, b_at = np.flatnonzero(a_last), np.flatnonzero(b_last)
        # In the written form, the A tokens of a group stand before its B tokens.
        text = np.empty(len(a) + len(b), self.a.digits[","].dtype if len(self.a.sizes) >= len(self.b.sizes) else self.b.digits[","].dtype)
        text[np.arange(len(a)) + np.append(0, b_at + 1)[np.cumsum(a_last) - a_last]] = np.where(a_last, self.a.digits["|"][a], self.a.digits[","][a])
        text[np.arange(len(b)) + a_at[np.cumsum(b_last) - b_last] + 1] = np.where(b_last, self.b.digits[";"][b], self.b.digits[","][b])
        a_stop, b_stop = (np.cumsum([len(ids) for ids in side]) for side in zip(*encoded))
        groups = np.searchsorted(a_at, a_stop)
        before = 0
        for i, place in enumerate(kept):
            end = int(a_stop[i] + b_stop[i])
            written = text[before:end].tobytes().replace(b"\0", b"")[:-1]
            rows[place] = {"n_a": len(encoded[i][0]), "n_b": len(encoded[i][1]), "n_groups": int(groups[i] - (groups[i - 1] if i else 0)),
                           "groups_sha256": hashlib.sha256(written).hexdigest()}
            before = end
        return rows, np.repeat(kept, np.diff(groups, prepend=0)), a[a_at], b[b_at]

    @staticmethod
    def _shared(own: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Which of the sorted ends ``own`` are among ``other``, which has the same last one."""
        marks = np.zeros(int(own[-1]) + 1, bool)
        marks[other] = True
        return marks[own]


def between_words(text: str) -> Iterator[str]:
    """Stretches of a text, cut at single spaces between words; the spaces are left out."""
    start = 0
    while len(text) - start > STRETCH_CHARS and (space := SPACE_BETWEEN_WORDS.search(text, start + STRETCH_CHARS)):
        yield text[start : space.start()]
        start = space.end()
    yield text[start:]


@lru_cache(maxsize=1)
def _aligner(byte_json: str, piece_model: bytes) -> Aligner:
    return Aligner(byte_json, piece_model)


def packed(records: np.ndarray) -> bytes:
    """Sorted 64-bit integers as compressed differences, byte by byte."""
    steps = np.diff(records, prepend=np.uint64(0))
    return zstandard.compress(steps.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint64).ravel(), dtype=np.uint64)


def _side_key(side: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Pairs as integers in side-major order; the lowest bits of the side's id, its radix, come first."""
    turned = (side & (1 << RADIX_BITS) - 1) << SIDE_BITS - RADIX_BITS | side >> RADIX_BITS
    return (turned << OTHER_BITS | other).astype(np.uint64)


def aligned(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One table with a row per document (``radix`` null) and a row per run of pair-document records."""
    byte_json, piece_model = Path(byte_tokenizer).read_text(encoding="utf-8"), Path(piece_tokenizer).read_bytes()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_json, piece_model)
        run, place, waiting, count = TaskContext.get().partitionId() << 32, 0, [], 0
        for batch in batches:
            done = 0
            for part in text_slices(batch["text"]):
                rows, document, a, b = aligner.align(part.to_pylist())
                keys = batch["key"].slice(done, len(part)).to_pylist()
                done += len(part)
                yield pa.RecordBatch.from_pylist([row | {"run": run, "place": place + i, "key": k}
                                                  for i, (row, k) in enumerate(zip(rows, keys))], RUN)
                waiting.append(_side_key(b, a) << np.uint64(PLACE_BITS) | (document + place).astype(np.uint64))
                place, count = place + len(part), count + len(a)
                if count >= RUN_RECORDS or place > (1 << PLACE_BITS) - 100_000:
                    yield _run(run, waiting)
                    run, place, waiting, count = run + 1, 0, [], 0
        if waiting:
            yield _run(run, waiting)

    return docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).mapInArrow(align, RUN_DDL)


def _run(run: int, records: list[np.ndarray]) -> pa.RecordBatch:
    """The records of one run, sorted and compressed, a row for each radix."""
    records = np.sort(np.concatenate(records))
    edges = np.searchsorted(records >> np.uint64(64 - RADIX_BITS), np.arange((1 << RADIX_BITS) + 1))
    return pa.RecordBatch.from_pylist([{"run": run, "radix": radix, "records": packed(records[start:end])}
                                       for radix, (start, end) in enumerate(zip(edges, edges[1:])) if end > start], RUN)


def _repeats(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values and how often each occurs."""
    starts = np.flatnonzero(np.append(True, sorted_values[1:] != sorted_values[:-1]))
    return sorted_values[starts], np.diff(starts, append=len(sorted_values))


def merged_counts(runs: list[bytes]) -> Iterator[tuple[int, int]]:
    """(pair, links) in order, from the compressed runs of one radix, merged with a heap."""
    streams = []
    for run in runs:
        pairs, counts = _repeats(unpacked(run) >> np.uint64(PLACE_BITS))
        streams.append(zip(pairs.tolist(), counts.tolist()))
    current, total = None, 0
    for pair, count in heapq.merge(*streams):
        if pair != current:
            if total:
                yield current, total
            current, total = pair, 0
        total += count
    if total:
        yield current, total


def _grouped(batches: Iterator[pa.RecordBatch], *names: str) -> Iterator[tuple[tuple, Iterator[dict]]]:
    """Rows of a sorted partition, group by group."""
    rows = (row for batch in batches for row in batch.to_pylist())
    return groupby(rows, key=lambda row: tuple(row[name] for name in names))


def _counted(runs: DataFrame) -> DataFrame:
    """(pair, links): counts of the pairs in each radix and salt."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in _grouped(batches, "radix", "salt"):
            found = np.array(list(merged_counts([row["records"] for row in rows])), np.int64).reshape(-1, 2)
            yield pa.record_batch([pa.array(found[:, 0]), pa.array(found[:, 1])], ["pair", "links"])

    return (runs.select("radix", "salt", "records").repartition("radix", "salt").sortWithinPartitions("radix", "salt")
            .mapInArrow(count, "pair bigint, links bigint"))


def _tables(counts: DataFrame) -> DataFrame:
    """(radix, pairs, links, best): the counts of each radix in order, and whether each is its side's highest."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = pa.Table.from_batches(batches, pa.schema([("radix", pa.int32()), ("pair", pa.int64()), ("links", pa.int64())]))
        radix, pairs, links = (whole[name].to_numpy() for name in ("radix", "pair", "links"))
        if not len(pairs):
            return
        starts = np.flatnonzero(np.append(True, np.diff(pairs >> OTHER_BITS) != 0))
        best = links == np.repeat(np.maximum.reduceat(links, starts), np.diff(starts, append=len(pairs)))
        edges = [*np.flatnonzero(np.append(True, np.diff(radix) != 0)), len(radix)]
        for a, b in zip(edges, edges[1:]):
            yield pa.record_batch([pa.array([int(radix[a])], pa.int32()), *(pa.array([column[a:b].tobytes()], pa.binary())
                                                                           for column in (pairs, links, best))], ["radix", "pairs", "links", "best"])

    radix = F.shiftright("pair", SIDE_BITS + OTHER_BITS - RADIX_BITS).cast("int")
    return (counts.select(radix.alias("radix"), "pair", "links").repartition("radix").sortWithinPartitions("pair")
            .mapInArrow(collect, "radix int, pairs binary, links binary, best binary"))


def _returned(runs: DataFrame, tables: DataFrame, salts: int) -> DataFrame:
    """(run, place, n_best, count_sum): what the records of each radix give back to their documents."""

    def give(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in _grouped(batches, "radix", "salt"):
            table = next(rows)
            pairs, links, best = (np.frombuffer(table[name], kind) for name, kind in (("pairs", np.int64), ("links", np.int64), ("best", bool)))
            for row in rows:
                records = unpacked(row["records"])
                at = np.searchsorted(pairs, (records >> np.uint64(PLACE_BITS)).astype(np.int64))
                place = (records & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
                present = np.bincount(place)
                shares = [np.zeros(len(present), np.int64) for _ in range(2)]
                for share, value in zip(shares, (best, links)):
                    np.add.at(share, place, value[at].astype(np.int64))
                documents = np.flatnonzero(present)
                yield pa.record_batch([pa.array(np.full(len(documents), row["run"])), pa.array(documents),
                                       *(pa.array(share[documents]) for share in shares)], ["run", "place", "n_best", "count_sum"])

    # The counts of a radix precede its runs in every task that has some of them.
    spread = tables.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    both = spread.withColumn("run", F.lit(-1).cast("long")).unionByName(runs.select("radix", "salt", "run", "records"), allowMissingColumns=True)
    return (both.repartition("radix", "salt").sortWithinPartitions("radix", "salt", "run")
            .mapInArrow(give, "run bigint, place bigint, n_best bigint, count_sum bigint"))


def align_tokenizers(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: how its tokens under two vocabularies fit together.

    ``byte_tokenizer`` is a byte-level tokenizers file (A), ``piece_tokenizer`` a
    sentencepiece model (B). Columns: ``key``; ``n_a``, ``n_b``: tokens;
    ``n_groups``: groups between common ends, each with one link; ``n_best``:
    links that are the corpus-wide most frequent of their B id, ties included;
    ``count_sum``: the corpus-wide counts of the links, added up;
    ``groups_sha256``: digest of all groups, written ``a1,a2|b1;a3|b2``.

    Null and empty texts, and texts that either vocabulary cannot give back
    byte by byte, have no tokens: zeros and an empty digest. Repeated rows count
    and return as often as they occur. An empty table gives no rows.
    """
    table = stored(aligned(docs, byte_tokenizer, piece_tokenizer, key, text), "aligned-texts")
    runs = table.filter("radix is not null").select("run", "radix", "records")
    largest = runs.groupBy("radix").agg(F.sum(F.length("records")).alias("size")).agg(F.max("size")).first()[0] or 0
    salts = 1 + largest // MERGE_BYTES
    runs = runs.withColumn("salt", F.pmod(F.hash("run"), F.lit(salts)).cast("int"))
    counts = _counted(runs).groupBy("pair").agg(F.sum("links").alias("links"))
    shares = (_returned(runs, stored(_tables(counts), "pair-counts"), salts)
              .groupBy("run", "place").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))
    documents = table.filter("radix is null").select("run", "place", F.col("key").alias(key), "n_a", "n_b", "n_groups", "groups_sha256")
    return (documents.join(shares, ["run", "place"], "left").drop("run", "place")
            .fillna(0, ["n_best", "count_sum"]))
