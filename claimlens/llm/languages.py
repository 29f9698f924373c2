"""Language identification with a linear-chain conditional random field over words.

Every word has features: its affixes and inner character n-grams (2 to 4 bytes,
with the space at either end) and the word itself as a lexicon entry. Together
with learned transitions between neighbouring words they give, by
forward-backward, the probability of each language for each word. Training
texts are spliced from passages of different languages, so the model follows
switches of language inside a text. A text's language is the one with the
highest mean probability over all its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.texts import distinct_sample, flat_bytes, sample_key, summed, word_hashes, word_spans

UNKNOWN = "und"
GRAMS = (2, 3, 4)
BUCKETS = 1 << 15

# Training uses the whole texts of at most this many documents per language, and in all.
DOCUMENTS_PER_LANGUAGE = 100
TRAINING_DOCUMENTS = 600
CHAIN_WORDS = 40
PASSAGE_WORDS = (5, 40)
STEPS = 60
RATE = 0.08

# Long texts are decoded in stretches that see this many words of context on either side.
STRETCH_WORDS = 112
CONTEXT_WORDS = 16


@dataclass
class Model:
    languages: list[str]
    grams: np.ndarray  # (n-gram size, bucket, language) weights
    lexicon: np.ndarray  # (bucket, language) weights
    transitions: np.ndarray  # (from, to) log weights


def _gram_buckets(data: np.ndarray) -> list[np.ndarray]:
    """For each n-gram size, the bucket of the n-gram that starts at each byte."""
    lower = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint32)
    value, out = lower, []
    for size in GRAMS:
        value = value[:-1] | lower[size - 1 :] << np.uint32(8 * (size - 1)) if size <= 4 else value
        out.append(((value * np.uint32(2654435761)) >> np.uint32(17)).astype(np.int32))
    return out


def _lexicon_buckets(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    lower = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    return (word_hashes(lower, starts, ends) % np.uint64(BUCKETS)).astype(np.int64)


def word_scores(model: Model, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """(word, language) scores: mean n-gram weight of each size plus the lexicon weight."""
    total = np.zeros((len(data) + 1, len(model.languages)), np.float32)
    for weights, buckets in zip(model.grams, _gram_buckets(data)):
        total[1 : len(buckets) + 1] += weights[buckets]
    # n-grams starting from the space before a word to its last byte
    sums = np.add.reduceat(total[1:], np.stack([starts - 1, ends], 1).ravel(), axis=0)[::2]
    return sums / (ends - starts + 1)[:, None].astype(np.float32) + model.lexicon[_lexicon_buckets(data, starts, ends)]


def forward_backward(scores: np.ndarray, transitions: np.ndarray, valid: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Word probabilities (chain, word, language) and expected transitions of equally long chains.

    Words that are not ``valid`` lie outside the text and pass on no information.
    """
    chains, length, count = scores.shape
    local = np.exp(scores - scores.max(axis=2, keepdims=True))
    move = np.exp(transitions)
    forward = np.empty_like(local)
    backward = np.ones_like(local)
    state = np.ones((chains, count), local.dtype)
    for t in range(length):
        state = (state @ move if t else state) * local[:, t]
        state /= state.sum(axis=1, keepdims=True)
        if valid is not None:
            state = np.where(valid[:, t, None], state, 1)
        forward[:, t] = state
    state = np.ones((chains, count), local.dtype)
    for t in range(length - 1, 0, -1):
        state = (state * local[:, t]) @ move.T
        state /= state.sum(axis=1, keepdims=True)
        if valid is not None:
            state = np.where(valid[:, t, None], state, 1)
        backward[:, t - 1] = state
    words = forward * backward
    words /= words.sum(axis=2, keepdims=True)
    pairs = np.zeros_like(move)
    if valid is None:
        joint = forward[:, :-1, :, None] * move * (local[:, 1:] * backward[:, 1:])[:, :, None, :]
        pairs = (joint / joint.sum(axis=(2, 3), keepdims=True)).sum(axis=(0, 1))
    return words, pairs


def _spliced(texts: list[list[str]], rng: np.random.Generator) -> tuple[str, np.ndarray]:
    """Chains of CHAIN_WORDS words and the language of each word.

    The words of every language are cut into short passages, which then follow
    one another in random order. Languages with fewer words are repeated until
    all have about the same weight.
    """
    most = max(map(len, texts))
    passages = []
    for language, words in enumerate(texts):
        for _ in range(max(1, round(most / len(words)))):
            start = 0
            while start < len(words):
                end = start + int(rng.integers(*PASSAGE_WORDS))
                passages.append((language, words[start:end]))
                start = end
    words, labels = [], []
    for i in rng.permutation(len(passages)):
        language, passage = passages[i]
        words += passage
        labels += [language] * len(passage)
    size = -(-len(words) // CHAIN_WORDS) * CHAIN_WORDS
    words, labels = (words * CHAIN_WORDS)[:size], (labels * CHAIN_WORDS)[:size]
    return " ".join(words), np.array(labels)


def train(examples: list[tuple[str, str]], seed: int = 7) -> Model:
    """Fit a model to (language, text) examples by gradient steps on the chain likelihood."""
    by_language: dict[str, list[str]] = {}
    rng = np.random.default_rng(seed)
    for language, text in sorted(examples):
        by_language.setdefault(language, []).extend(text.split())
    languages = [language for language, words in sorted(by_language.items()) if words]
    count = len(languages)
    model = Model(languages, np.zeros((len(GRAMS), BUCKETS, count), np.float32), np.zeros((BUCKETS, count), np.float32),
                  np.zeros((count, count), np.float32))
    if count < 2:
        return model
    text, labels = _spliced([by_language[language] for language in languages], rng)
    data, _ = flat_bytes(pa.array([text]))
    starts, ends = word_spans(data)
    labels = labels[: len(starts)]
    truth = np.eye(count, dtype=np.float32)[labels]
    sizes = ends - starts + 1
    word_of = np.repeat(np.arange(len(starts)), sizes)
    at = np.arange(len(word_of)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(starts - 1, sizes)
    padded = [np.append(b, [0] * (len(data) - len(b)))[at] for b in _gram_buckets(data)]
    lexicon = _lexicon_buckets(data, starts, ends)
    chains = (len(starts) // CHAIN_WORDS, CHAIN_WORDS)
    seen_pairs = np.zeros((count, count), np.float32)
    by_chain = labels.reshape(chains)
    np.add.at(seen_pairs, (by_chain[:, :-1].ravel(), by_chain[:, 1:].ravel()), 1)
    moments = [np.zeros_like(w) for w in (model.grams, model.lexicon, model.transitions)]
    for _ in range(STEPS):
        scores = word_scores(model, data, starts, ends)
        words, pairs = forward_backward(scores.reshape(*chains, count), model.transitions)
        error = truth - words.reshape(-1, count)
        spread = (error / sizes[:, None])[word_of]
        grams = np.stack([np.stack([np.bincount(b, spread[:, k], BUCKETS) for k in range(count)], 1) for b in padded])
        whole = np.stack([np.bincount(lexicon, error[:, k], BUCKETS) for k in range(count)], 1)
        for weights, gradient, moment in zip((model.grams, model.lexicon, model.transitions),
                                             (grams, whole, seen_pairs - pairs), moments):
            moment += gradient**2
            weights += (RATE * gradient / (np.sqrt(moment) + 1e-3)).astype(np.float32)
    return model


def language_sums(model: Model, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text, language) sums of the word probabilities, and the number of words of each text."""
    data, offsets = flat_bytes(texts)
    starts, ends = word_spans(data)
    count = len(model.languages)
    if not len(starts):
        return np.zeros((len(texts), count)), np.zeros(len(texts), np.int64)
    scores = word_scores(model, data, starts, ends)
    first = np.searchsorted(starts, offsets)
    sizes = np.diff(first)
    stretches = -(-sizes // STRETCH_WORDS)
    text = np.repeat(np.arange(len(texts)), stretches)
    place = np.arange(len(text)) - np.repeat(np.cumsum(stretches) - stretches, stretches)
    begin = first[text] + place * STRETCH_WORDS
    at = begin[:, None] + np.arange(-CONTEXT_WORDS, STRETCH_WORDS + CONTEXT_WORDS)
    valid = (at >= first[text][:, None]) & (at < first[text + 1][:, None])
    chosen = scores[np.clip(at, 0, len(starts) - 1)]
    words, _ = forward_backward(chosen, model.transitions, valid)
    own = valid & (at >= begin[:, None]) & (at < begin[:, None] + STRETCH_WORDS)
    by_stretch = np.where(own[:, :, None], words, 0).sum(axis=1)
    return np.stack([np.bincount(text, by_stretch[:, k], len(texts)) for k in range(count)], 1), sizes


def text_languages(model: Model, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(best language, its mean word probability) of each text; texts without a word get language 0 and 0."""
    if not len(texts):
        return np.zeros(0, np.int64), np.zeros(0)
    sums, sizes = summed(texts, lambda part: language_sums(model, part))
    means = sums / np.maximum(sizes, 1)[:, None]
    return means.argmax(axis=1), np.minimum(means.max(axis=1), 1)


def learn(labelled: DataFrame, text: str = "text", language: str = "lang",
          documents_per_language: int = DOCUMENTS_PER_LANGUAGE) -> Model:
    """Fit a model to a bounded sample: at most ``documents_per_language`` different texts of each language.

    With very many languages each gets fewer, ``TRAINING_DOCUMENTS`` in all. Texts are learned as a whole.
    """
    rows = (labelled.select(F.col(language).alias("language"), F.col(text).alias("text")).dropna().filter("trim(text) != ''")
            .withColumn("key", sample_key()))
    return train(distinct_sample(rows, "language", documents_per_language, TRAINING_DOCUMENTS))


def with_language(docs: DataFrame, model: Model, text: str = "text", out: str = "lang_pred", score: str = "lang_score") -> DataFrame:
    """``docs`` with the predicted language of each whole text and its score from 0 to 1.

    Null texts and texts without a letter get ``und`` and score 0, as do all
    texts if the model has learned no language.
    """
    if not model.languages:
        return docs.withColumns({out: F.lit(UNKNOWN), score: F.lit(0.0)})

    @F.arrow_udf("struct<language: string, score: double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            languages, scores = text_languages(model, batch)
            best = [model.languages[i] for i in languages]
            yield pa.StructArray.from_arrays([pa.array(best, pa.string()), pa.array(scores, pa.float64())], ["language", "score"])

    # A deterministic function would run once for every filter and column that uses its result.
    predict = predict.asNondeterministic()
    has_letter = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    return (docs.withColumn("_found", predict(F.col(text)))
            .withColumns({out: F.when(has_letter, F.col("_found.language")).otherwise(UNKNOWN),
                          score: F.when(has_letter, F.col("_found.score")).otherwise(0.0)}).drop("_found"))
