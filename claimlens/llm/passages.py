"""Remove passages that an earlier document already holds.

A window is ``WINDOW`` consecutive words. A document loses every word in a
window whose word sequence also starts in a document with a smaller key.

Comparing all windows would shuffle a row for every word. Instead, each window
is named by an anchor, the smallest hash among its runs of ``GRAM`` words. Equal
windows have equal anchors, and neighbouring windows mostly share theirs, so a
text gives one row for about twenty windows. Three steps settle all windows:

1. Anchors that only one document has are dropped with their windows.
2. Stretches of windows that also occur as a whole in an earlier document are
   removed as a whole.
3. What is left are first copies of stretches that agree with others only in
   part, mostly where a passage meets other text. They are dealt by anchor into
   shards of about ``SHARD_WORDS`` words. Each shard builds a suffix automaton
   of its stretches in key order. Every stretch first runs through the automaton
   of the earlier keys, which tells at each word how long a sequence ending
   there is known, and then adds what was new.

An automaton takes some hundred bytes a word, so an anchor with more words than
that is dealt into several shards. Each settles what its own stretches repeat,
and only the windows that are new to their shard are compared between shards, by
their hashes. A passage found in a large share of all documents thus does not
gather in one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.texts import flat_bytes, range_hashes, text_slices, word_hashes, word_spans
from claimlens.session import stored

WINDOW = 50
GRAM = 10
SHARD_WORDS = 50_000
# Longer stretches are cut, so that those of one text can be dealt out too.
MAX_WINDOWS = 5_000

STRETCH = "array<struct<start: int, windows: int, anchor: bigint, stretch: bigint>>"
PIECE = "array<struct<start: int, shard: bigint, crowded: boolean, words: binary>>"


class SuffixAutomaton:
    """All runs of words of the sequences added to it.

    A state stands for runs that end at the same places. ``length`` is that of
    its longest run, and ``link`` leads to the state of the longest ending that
    occurs at more places.
    """

    def __init__(self):
        self.follow: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]

    def _new(self, follow: dict[int, int], link: int, length: int) -> int:
        self.follow.append(follow)
        self.link.append(link)
        self.length.append(length)
        return len(self.link) - 1

    def _reach(self, state: int, word: int) -> int:
        """The state of ``state``'s longest run and ``word``, split off from longer runs if need be."""
        follow, link = self.follow, self.link
        found = follow[state][word]
        length = self.length[state] + 1
        if self.length[found] == length:
            return found
        own = self._new(follow[found].copy(), link[found], length)
        link[found] = own
        while state >= 0 and follow[state].get(word) == found:
            follow[state][word] = own
            state = link[state]
        return own

    def add(self, words: list[int]) -> None:
        follow, link = self.follow, self.link
        last = 0
        for word in words:
            if word in follow[last]:
                last = self._reach(last, word)
                continue
            state, last = last, self._new({}, 0, self.length[last] + 1)
            while state >= 0 and word not in follow[state]:
                follow[state][word] = last
                state = link[state]
            if state >= 0:
                link[last] = self._reach(state, word)

    def matches(self, words: list[int]) -> list[int]:
        """For each word, the length of the longest known run that ends there."""
        follow, link, length = self.follow, self.link, self.length
        state = size = 0
        sizes = []
        for word in words:
            while state and word not in follow[state]:
                state = link[state]
                size = length[state]
            if word in follow[state]:
                state = follow[state][word]
                size += 1
            sizes.append(size)
        return sizes


def runs(marks: np.ndarray) -> list[tuple[int, int]]:
    """(start, end) of each run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], marks, [False]]).astype(np.int8)))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist()))


def known_windows(stretches: Iterable[tuple[object, np.ndarray]], window: int = WINDOW) -> Iterator[np.ndarray]:
    """For each stretch, which of its windows a stretch with a smaller key holds.

    ``stretches`` are pairs of a key and word hashes, in key order.
    """
    automaton = SuffixAutomaton()
    for _, same_key in groupby(stretches, key=lambda stretch: stretch[0]):
        fresh = []
        for _, hashes in same_key:
            words = hashes.tolist()
            known = np.array(automaton.matches(words)[window - 1 :]) >= window
            fresh += [words[start : end + window - 1] for start, end in runs(~known)]
            yield known
        for words in fresh:
            automaton.add(words)


def judged(shard: pa.Table, window: int = WINDOW) -> pa.Table:
    """Runs of known windows of a shard's stretches; if it is crowded, also the hash of each other window."""
    shard = shard.sort_by("key")
    words = [np.frombuffer(w, np.uint64) for w in shard["words"].to_pylist()]
    crowded = shard["crowded"][0].as_py()
    found, new = [], []
    for i, known in enumerate(known_windows(zip(shard["key"].to_pylist(), words), window)):
        found += [(i, start, end - start) for start, end in runs(known)]
        if crowded:
            new += [(i, start, 1) for start in np.flatnonzero(~known).tolist()]
    at, skipped, count = np.array(found + new, np.int64).reshape(-1, 3).T
    begin = (np.cumsum([0] + [len(w) for w in words])[at] + skipped)[len(found):]
    hashes = range_hashes(np.concatenate(words), begin, begin + window).view(np.int64)
    places = shard.select(["row", "key"]).take(pa.array(at))
    return (places.append_column("start", pa.array((shard["start"].to_numpy()[at] + skipped).astype(np.int32)))
            .append_column("windows", pa.array(count.astype(np.int32)))
            .append_column("hash", pa.concat_arrays([pa.nulls(len(found), pa.int64()), pa.array(hashes)])))


def sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """Smallest of every ``size`` neighbouring values."""
    blocks = -(-len(values) // size)
    padded = np.full(blocks * size, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    blocked = padded.reshape(blocks, size)
    from_left = np.minimum.accumulate(blocked, axis=1).ravel()
    to_right = np.minimum.accumulate(blocked[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - size + 1
    return np.minimum(to_right[:count], from_left[size - 1 : size - 1 + count])


def _hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, and the index of each text's first word (plus the end)."""
    data, offsets = flat_bytes(texts)
    starts, ends = word_spans(data)
    return word_hashes(data, starts, ends), np.searchsorted(starts, offsets)


def _lists(sizes: np.ndarray, columns: dict[str, np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns.values()], list(columns)))


def stretches_of(texts: pa.Array, window: int = WINDOW) -> pa.Array:
    """For each text, its stretches of neighbouring windows that share an anchor."""
    words, first = _hashed_words(texts)
    if len(words) < window:
        return _lists(np.zeros(len(texts), int), {"start": np.zeros(0, np.int32), "windows": np.zeros(0, np.int32),
                                                  "anchor": np.zeros(0, np.int64), "stretch": np.zeros(0, np.int64)})
    gram = min(GRAM, window)
    at = np.arange(len(words) - gram + 1)
    anchors = sliding_minimum(range_hashes(words, at, at + gram), window - gram + 1)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    windows = np.flatnonzero(text[: len(anchors)] == text[window - 1 :])
    anchors = anchors[windows]
    new = np.ones(len(windows), bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (text[windows[1:]] != text[windows[:-1]])
    begin = np.flatnonzero(new)
    count = np.diff(begin, append=len(windows))
    start = windows[begin]
    return _lists(np.bincount(text[start], minlength=len(texts)), {
        "start": (start - first[text[start]]).astype(np.int32), "windows": count.astype(np.int32),
        "anchor": anchors[begin].view(np.int64), "stretch": range_hashes(words, start, start + count + window - 1).view(np.int64)})


def pieces_of(texts: pa.Array, places: pa.Array, window: int = WINDOW) -> pa.Array:
    """For each text, the word hashes of its given stretches."""
    words, first = _hashed_words(texts)
    sizes = np.diff(places.offsets.to_numpy())
    start, windows, shard, crowded = places.flatten().flatten()
    count = windows.to_numpy().astype(np.int64) + window - 1
    ends = np.cumsum(count)
    begin = first[np.repeat(np.arange(len(places)), sizes)] + start.to_numpy()
    hashes = words[np.repeat(begin - ends + count, count) + np.arange(count.sum())]
    offsets = (8 * np.concatenate([[0], ends])).astype(np.int32)
    stretches = pa.Array.from_buffers(pa.binary(), len(count), [None, pa.py_buffer(offsets), pa.py_buffer(hashes)])
    return _lists(sizes, {"start": start, "shard": shard, "crowded": crowded, "words": stretches})


def cut(text: str, places: list[dict], window: int = WINDOW) -> tuple[int, int, str]:
    """(words, removed words, the others joined by single spaces) of one text."""
    words = text.encode().split()
    change = np.zeros(len(words) + 1, np.int64)
    for place in places:
        change[place["start"]] += 1
        change[place["start"] + place["windows"] + window - 1] -= 1
    left = np.cumsum(change[:-1]) == 0
    kept = b" ".join(words if left.all() else [words[i] for i in np.flatnonzero(left)])
    return len(words), int(len(words) - left.sum()), kept.decode()


def _by_slices(texts: pa.Array, places: pa.Array) -> Iterator[tuple[pa.Array, pa.Array]]:
    done = 0
    for part in text_slices(texts):
        yield part, places.slice(done, len(part))
        done += len(part)


def repeated_stretches(rows: DataFrame, window: int = WINDOW) -> DataFrame:
    """(row, start, windows) of all stretches of windows that start in a text with a smaller key.

    ``rows`` has the columns ``row``, ``key`` and ``text``.
    """

    @F.arrow_udf(STRETCH)
    def stretches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.concat_arrays([stretches_of(part, window) for part in text_slices(batch)])

    @F.arrow_udf(PIECE)
    def pieces(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, places in batches:
            yield pa.concat_arrays([pieces_of(part, own, window) for part, own in _by_slices(texts, places)])

    keyed = rows.filter("key is not null and text is not null")
    found = stored(keyed.select("row", "key", F.inline(stretches("text"))), "stretches")
    shared = stored(found.groupBy("anchor").agg(F.min("key").alias("low"), F.max("key").alias("high"),
                                                (F.min("stretch") != F.max("stretch")).alias("differs"))
                    .filter("low < high").select("anchor", "differs"), "shared-anchors")
    candidates = stored(found.join(shared, "anchor"), "shared-stretches")
    firsts = stored(candidates.groupBy("anchor", "stretch").agg(F.min("key").alias("first")), "first-stretches")
    settled = stored(candidates.join(firsts, ["anchor", "stretch"]).filter("key > first or differs")
                     .select("row", "key", "start", "windows", "anchor", (F.col("key") > F.col("first")).alias("repeats")), "settled-stretches")
    offset = F.explode(F.sequence(F.lit(0), F.col("windows") - 1, F.lit(MAX_WINDOWS)))
    opened = (settled.filter("not repeats").select("row", "anchor", "start", "windows", offset.alias("offset"))
              .select("row", "anchor", (F.col("start") + F.col("offset")).alias("start"),
                      F.least(F.lit(MAX_WINDOWS), F.col("windows") - F.col("offset")).alias("windows")))
    sizes = stored(opened.groupBy("anchor").agg(F.sum(F.col("windows") + F.lit(window - 1)).alias("words")), "anchor-words")
    large = F.col("words") > SHARD_WORDS
    shards = 1 + (sizes.filter(~large).agg(F.sum("words")).first()[0] or 0) // SHARD_WORDS
    part = F.pmod(F.xxhash64("row", "start"), F.ceil(F.col("words") / SHARD_WORDS))
    shard = F.when(F.col("words").isNull(), F.pmod(F.xxhash64("anchor"), F.lit(shards))).otherwise(F.xxhash64("anchor", part))
    open_places = (opened.join(sizes.filter(large), "anchor", "left").groupBy("row").agg(F.collect_list(F.struct(
        "start", "windows", shard.alias("shard"), F.col("words").isNotNull().alias("crowded"))).alias("places")))
    key_type = keyed.schema["key"].dataType.simpleString()
    matched = stored(keyed.join(open_places, "row").select("row", "key", F.inline(pieces("text", "places")))
                     .groupBy("shard", "crowded").applyInArrow(lambda stretches: judged(stretches, window),
                                                               f"row long, key {key_type}, start int, windows int, hash long"), "matched-windows")
    new = matched.filter("hash is not null")
    earlier = stored(new.groupBy("hash").agg(F.min("key").alias("first"), F.max("key").alias("last"))
                     .filter("first < last").select("hash", "first"), "repeated-windows")
    places = ["row", "start", "windows"]
    return (settled.filter("repeats").select(places).unionByName(matched.filter("hash is null").select(places))
            .unionByName(new.join(earlier, "hash").filter("key > first").select(places)))


def with_passages_removed(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """``docs`` with ``n_words``, ``n_removed`` and ``kept_text``, the words left, joined by single spaces.

    Words are separated by ASCII white space. Null texts have no words. Rows
    with the same key never remove each other's words; rows with a null key keep
    all words and remove none. Repeated rows get equal results.
    """

    @F.arrow_udf("struct<n_words: bigint, n_removed: bigint, kept_text: string>")
    def remove(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, places in batches:
            results = [cut(t, p or [], window) for part, own in _by_slices(texts, places)
                       for t, p in zip(part.to_pylist(), own.to_pylist())]
            columns = list(zip(*results)) or [(), (), ()]
            yield pa.StructArray.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                                              pa.array(columns[2], pa.string())], ["n_words", "n_removed", "kept_text"])

    row = F.xxhash64(F.col(key), F.col(text))
    places = (repeated_stretches(docs.select(row.alias("row"), F.col(key).alias("key"), F.col(text).alias("text")), window)
              .groupBy("row").agg(F.collect_list(F.struct("start", "windows")).alias("_places")).withColumnRenamed("row", "_row"))
    return (docs.withColumn("_row", row).join(places, "_row", "left").withColumn("_left", remove(F.col(text), F.col("_places")))
            .withColumns({name: F.col(f"_left.{name}") for name in ("n_words", "n_removed", "kept_text")})
            .drop("_row", "_places", "_left"))
