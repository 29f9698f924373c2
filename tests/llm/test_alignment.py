"""Tokenizer alignment against a plain computation with both tokenizer libraries."""

import hashlib
import os
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
import sentencepiece
from tokenizers import Tokenizer

from claimlens.llm import alignment
from claimlens.llm.bpe import byte_symbols

# Made up for the test: control strings, white space, other scripts, signs that stand for spaces.
ODD = [None, "", " ", "  a  b ", "x<|endoftext|> y</s> <s>", "é\x00 \x1c \r\n\n t\t", "中文 字 😀😀", " a " * 200, "▁ a▁b", "word " * 300,
       "ﬁ ﷺ Å", "a" * 3000, "word " * 300]


def plain_alignment(texts, byte_path, piece_path):
    """(n_a, n_b, n_groups, groups_sha256, n_best, count_sum) of each text."""
    a_side, b_side = Tokenizer.from_file(byte_path), sentencepiece.SentencePieceProcessor(model_file=piece_path)
    a_side.encode_special_tokens = True
    byte_of = {symbol: byte for byte, symbol in enumerate(byte_symbols())}

    def piece_bytes(i):
        piece = b_side.id_to_piece(i)
        return bytes([int(piece[3:-1], 16)]) if b_side.is_byte(i) else piece.replace("▁", " ").encode()

    measures, links = [], []
    for text in texts:
        a = a_side.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = b_side.encode(text) if text else []
        a_bytes = [bytes(byte_of[c] for c in a_side.id_to_token(i)) for i in a]
        b_bytes = [piece_bytes(i) for i in b]
        own, groups = [], []
        if text and b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
            a_ends, b_ends = (list(accumulate(map(len, pieces))) for pieces in (a_bytes, b_bytes))
            i = j = 0
            for end in sorted(set(a_ends) & set(b_ends)):
                k, m = a_ends.index(end) + 1, b_ends.index(end) + 1
                groups.append(",".join(map(str, a[i:k])) + "|" + ",".join(map(str, b[j:m])))
                own.append((a[k - 1], b[m - 1]))
                i, j = k, m
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        measures.append((len(a), len(b), len(groups), digest) if groups else (0, 0, 0, ""))
        links.append(own)
    counts = Counter(link for own in links for link in own)
    best = defaultdict(int)
    for (_, b), count in counts.items():
        best[b] = max(best[b], count)
    return [(*row, sum(counts[link] == best[link[1]] for link in own), sum(counts[link] for link in own)) for row, own in zip(measures, links)]


@pytest.mark.parametrize("small", [False, True])
def test_alignment_equals_plain_computation(spark, monkeypatch, small):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    if small:  # several runs, several tasks for each radix, texts cut between words
        for name, value in {"MERGE_BYTES": 500, "RUN_RECORDS": 300, "STRETCH_CHARS": 40}.items():
            monkeypatch.setattr(alignment, name, value)
    paths = [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(ODD)], "doc_id long, text string, run string")
    found = {r["doc_id"]: r for r in alignment.align_tokenizers(docs, *paths).collect()}
    columns = ("n_a", "n_b", "n_groups", "groups_sha256", "n_best", "count_sum")
    assert [tuple(found[i][c] for c in columns) for i in range(len(ODD))] == plain_alignment(ODD, *paths)
    assert alignment.align_tokenizers(docs.limit(0), *paths).count() == 0
