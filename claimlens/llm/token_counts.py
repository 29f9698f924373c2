"""Exact token counts of texts under a byte-level BPE vocabulary.

Most pre-tokens of a text are vocabulary entries. Once, before the job starts,
every vocabulary string is encoded on its own, and those that give exactly one
token are kept. Inside the tasks a pre-token from this set counts as one
without any merging; only the others go through the merge rules.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from claimlens.llm.bpe import MergeTable, byte_symbols
from claimlens.llm.texts import ChunkValues, text_slices

# The pre-tokens of byte-level vocabularies: English contractions, then letters,
# digits or other signs with one leading space, then white space.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def whole_tokens(tokenizer: Tokenizer) -> frozenset[str]:
    """Vocabulary strings that encode, alone, as exactly one token."""
    byte_of = {ord(s): b for b, s in enumerate(byte_symbols())}
    texts = []
    for entry in tokenizer.get_vocab(with_added_tokens=False):
        raw = entry.translate(byte_of)
        try:
            texts.append(raw.encode("latin-1").decode("utf-8"))
        except UnicodeError:  # part of a character, which no text can hold alone
            continue
    encoded = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    return frozenset(text for text, e in zip(texts, encoded) if len(e.ids) == 1)


@lru_cache(maxsize=2)
def _counter(tokenizer_json: str, whole: frozenset[str]) -> ChunkValues:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    merges = MergeTable(tokenizer_json)

    def lengths(words: list[str]) -> list[int]:
        rest = [w for w in words if w not in whole]
        merged = dict(zip(rest, merges.encode([w.encode() for w in rest])))
        return [len(merged[w]) // 4 if w in merged else 1 for w in words]

    special = {t.content: 1 for t in tokenizer.get_added_tokens_decoder().values()}
    return ChunkValues(tokenizer, PRE_TOKENS, lengths, sum, special, spaces=True)


def with_token_counts(docs: DataFrame, tokenizer_path: str, text: str = "text", out: str = "n_tokens") -> DataFrame:
    """``docs`` with a long column ``out``: the number of tokens in each whole text.

    No begin or end tokens are counted; a special string inside a text is one
    token. Null and empty texts have 0 tokens. An existing column ``out`` is
    replaced; all other columns and all rows stay as they are.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    whole = whole_tokens(Tokenizer.from_str(tokenizer_json))

    @F.arrow_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _counter(tokenizer_json, whole)
        for batch in batches:
            yield pa.array([sum(values) for part in text_slices(batch) for values in counter(part.to_pylist())],
                           pa.int64())

    return docs.withColumn(out, count(F.col(text)))
