"""A small convolutional network over bytes that scores the quality of whole texts.

A text is cut into overlapping chunks. Learned filters slide over the bytes of
each chunk, and each filter's strongest response in the chunk is kept. The
chunks' responses are averaged over the whole text and combined into one
probability. Every byte also carries a flag that says whether its word repeats
the word before it, which filters of a few bytes could not see.

A filter is a table of weights by position and byte, so applying it is a
sequence of numpy look-ups; no text is shortened, whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.texts import distinct_sample, flat_bytes, sample_key, summed, word_hashes, word_spans

FILTERS = 12
WIDTH = 4
SYMBOLS = 512
CHUNK = 512
STRIDE = 256

# Training uses the whole texts of at most this many documents of each label.
DOCUMENTS_PER_LABEL = 400
STEPS = 120
RATE = 0.05


@dataclass
class Model:
    filters: np.ndarray  # (position, symbol, filter)
    bias: np.ndarray
    weights: np.ndarray
    offset: float


def symbols_of(data: np.ndarray) -> np.ndarray:
    """Bytes, plus 256 where the byte's word equals the word before it."""
    starts, ends = word_spans(data)
    symbols = data.astype(np.int32)
    if len(starts) > 1:
        hashes = word_hashes(data, starts, ends)
        again = np.flatnonzero(hashes[1:] == hashes[:-1]) + 1
        marks = np.zeros(len(data) + 1, np.int32)
        marks[starts[again]] = 256
        marks[ends[again]] -= 256
        symbols += np.cumsum(marks[:-1], dtype=np.int32)
    return symbols


def responses(model: Model, symbols: np.ndarray) -> np.ndarray:
    """(position, filter) filter outputs; ``symbols`` ends in WIDTH - 1 symbols of padding."""
    length = len(symbols) - WIDTH + 1
    out = model.filters[0][symbols[:length]]
    for k in range(1, WIDTH):
        out += model.filters[k][symbols[k : k + length]]
    return out


def chunk_starts(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, start, end) of the overlapping chunks that cover each text; every text has at least one."""
    sizes = np.diff(offsets)
    count = np.maximum(1, -(-(sizes - CHUNK) // STRIDE) + 1)
    text = np.repeat(np.arange(len(sizes)), count)
    place = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    start = offsets[text] + place * STRIDE
    return text, start, np.minimum(start + CHUNK, offsets[text + 1])


def response_sums(model: Model, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text, filter) sums of the chunks' strongest responses, and the number of chunks of each text."""
    data, offsets = flat_bytes(texts)
    symbols = np.append(symbols_of(data), [32] * (WIDTH - 1))
    outputs = responses(model, symbols)
    text, start, end = chunk_starts(offsets)
    # Each chunk is one or two half chunks: pool those once and join neighbours.
    halves = np.unique(np.concatenate([start, np.minimum(start + STRIDE, end - 1)]))
    pooled = np.maximum.reduceat(outputs, halves, axis=0)
    first = pooled[np.searchsorted(halves, start)]
    second = pooled[np.searchsorted(halves, np.minimum(start + STRIDE, end - 1))]
    chunks = np.maximum(np.maximum(first, second) + model.bias, 0)
    return (np.stack([np.bincount(text, chunks[:, f], len(texts)) for f in range(chunks.shape[1])], 1),
            np.bincount(text, minlength=len(texts)))


def text_scores(model: Model, texts: pa.Array) -> np.ndarray:
    """Probability of good quality for each text."""
    if not len(texts):
        return np.zeros(0)
    sums, counts = summed(texts, lambda part: response_sums(model, part))
    means = sums / counts[:, None]
    return 1 / (1 + np.exp(-np.clip(means @ model.weights + model.offset, -30, 30)))


def train(examples: list[tuple[int, str]], good_share: float, seed: int = 11) -> Model:
    """Fit the network to (label, text) examples, weighted so that ``good_share`` of them are good."""
    rng = np.random.default_rng(seed)
    model = Model(rng.normal(0, 0.3, (WIDTH, SYMBOLS, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32),
                  rng.normal(0, 0.3, FILTERS).astype(np.float32), 0.0)
    examples = sorted(examples)
    truth = np.array([label for label, _ in examples], np.float32)
    if not 0 < truth.sum() < len(truth):
        model.weights[:] = 0
        model.offset = 4.0 if truth.sum() else -4.0 if len(truth) else 0.0
        return model
    weight = np.where(truth == 1, good_share / truth.sum(), (1 - good_share) / (len(truth) - truth.sum())).astype(np.float32)
    data, offsets = flat_bytes(pa.array([text for _, text in examples]))
    symbols = symbols_of(data)
    text, start, end = chunk_starts(offsets)
    at = np.minimum(start[:, None] + np.arange(CHUNK + WIDTH - 1), end[:, None] - 1)
    windows = symbols[at]
    share = 1 / np.bincount(text, minlength=len(truth))[text]
    parameters = [model.filters, model.bias, model.weights, np.zeros(1, np.float32)]
    first = [np.zeros_like(p) for p in parameters]
    second = [np.zeros_like(p) for p in parameters]
    for step in range(1, STEPS + 1):
        # A random part of the documents for each step
        batch = np.flatnonzero(rng.random(len(truth))[text] < 0.25)
        own, part = windows[batch], text[batch]
        length = CHUNK
        outputs = model.filters[0][own[:, :length]]
        for k in range(1, WIDTH):
            outputs += model.filters[k][own[:, k : k + length]]
        best = outputs.argmax(axis=1)
        top = np.take_along_axis(outputs, best[:, None], 1)[:, 0] + model.bias
        active = np.maximum(top, 0)
        means = np.zeros((len(truth), FILTERS), np.float32)
        np.add.at(means, part, active * share[batch][:, None])
        present = np.zeros(len(truth), bool)
        present[part] = True
        score = 1 / (1 + np.exp(-np.clip(means @ model.weights + parameters[3][0], -30, 30)))
        error = np.where(present, (score - truth) * weight, 0).astype(np.float32)
        error /= max(float(weight[present].sum()), 1e-9)
        back = (error[part] * share[batch])[:, None] * model.weights * (top > 0)
        filters = np.zeros_like(model.filters)
        rows, columns = np.arange(len(batch))[:, None], np.arange(FILTERS)
        for k in range(WIDTH):
            np.add.at(filters[k], (own[rows, best + k], columns), back)
        gradients = [filters, back.sum(axis=0), means.T @ error + 1e-4 * model.weights, np.array([error.sum()], np.float32)]
        for p, g, m, v in zip(parameters, gradients, first, second):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= (RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    model.offset = float(parameters[3][0])
    return model


def learn(labelled: DataFrame, text: str = "text", label: str = "quality", documents_per_label: int = DOCUMENTS_PER_LABEL,
          key: str | None = None) -> Model:
    """Fit a model to a bounded sample: at most ``documents_per_label`` different texts of each label, learned as a whole.

    Where ``labelled`` comes from a join, compute ``texts.sample_key`` before
    it and name the column as ``key``: the join then carries no unused texts.
    """
    rows = labelled.select(F.col(label).cast("int").alias("label"), F.col(text).alias("text"),
                           (F.col(key) if key else sample_key(text)).alias("key")).filter("label in (0, 1)")
    good = rows.agg(F.avg("label")).first()[0] or 0.0
    sample = distinct_sample(rows, "label", documents_per_label, 2 * documents_per_label)
    return train([(label, text or "") for label, text in sample], min(max(good, 0.01), 0.99))


def with_quality(docs: DataFrame, model: Model, text: str = "text", out: str = "quality_score") -> DataFrame:
    """``docs`` with a double column ``out``: the probability (0 to 1) that the whole text is good. Null counts as empty."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(text_scores(model, batch))

    return docs.withColumn(out, score(F.col(text)))
