"""Encode texts with a word-end BPE vocabulary and decode them again.

Words that a task has not met before are encoded together by the batched merge
rounds of ``bpe.MergeTable``; known words come from a bounded cache.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from claimlens.llm.bpe import MergeTable
from claimlens.llm.texts import ChunkValues, joined, text_slices

# The pre-tokens of the vocabulary: contractions, runs of letters, single digits, runs of other signs.
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


@lru_cache(maxsize=2)
def _encoder(tokenizer_json: str) -> ChunkValues:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    merges = MergeTable(tokenizer_json)
    special = {t.content: np.array([i], "<i4").tobytes() for i, t in tokenizer.get_added_tokens_decoder().items()}
    return ChunkValues(tokenizer, PRE_TOKENS, lambda words: merges.encode([w.encode() for w in words]),
                       b"".join, special, spaces=False)


@lru_cache(maxsize=2)
def _strings(tokenizer_json: str) -> np.ndarray:
    """The string of each token id."""
    vocab = Tokenizer.from_str(tokenizer_json).get_vocab(with_added_tokens=True)
    strings = np.full(max(vocab.values()) + 1, "", object)
    strings[list(vocab.values())] = list(vocab)
    return strings


def encoded(texts: pa.Array, encoder: ChunkValues) -> pa.Array:
    """The token ids of each text."""
    return joined((pa.array(map(b"".join, encoder(part.to_pylist())), pa.binary()) for part in text_slices(texts)), pa.binary())


def decoded(ids: pa.Array, strings: np.ndarray) -> pa.Array:
    """The strings of each text's token ids, joined by single spaces."""
    return joined((pa.array((" ".join(strings[np.frombuffer(v.as_buffer(), "<i4")]) for v in part), pa.string())
                   for part in text_slices(ids)), pa.string())


def with_token_ids(docs: DataFrame, tokenizer_path: str, text: str = "text", out: str = "token_ids") -> DataFrame:
    """``docs`` with a binary column ``out``: the text's token ids as little-endian 32-bit integers.

    Null and empty texts, and texts of white space only, give empty binaries.
    An existing column ``out`` is replaced; all rows and other columns stay.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(tokenizer_json)
        for batch in batches:
            yield encoded(batch, encoder)

    return docs.withColumn(out, encode(F.col(text)))


def with_decoded_text(docs: DataFrame, tokenizer_path: str, ids: str = "token_ids", out: str = "decoded") -> DataFrame:
    """``docs`` with a text column ``out``: the strings of the token ids, joined by single spaces.

    Special tokens are kept. Null and empty ids give an empty text.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        strings = _strings(tokenizer_json)
        for batch in batches:
            yield decoded(batch, strings)

    return docs.withColumn(out, decode(F.col(ids)))
