"""Vector codes against plain loops over all vectors, parts and entries."""

import math
from collections import defaultdict

import numpy as np
import pytest

from claimlens.llm import vector_codes


def plain_codes(vectors, parts, entries, rounds):
    """(code, error) of each vector in key order, and the codebooks."""
    whole = [[math.floor(256 * x) for x in vector] for vector in vectors]
    size = len(whole[0]) // parts
    cut = [[v[i * size : (i + 1) * size] for v in whole] for i in range(parts)]
    books = [[list(part) for part in own[:entries]] for own in cut]

    def assign():
        distances = [[[sum((a - b) ** 2 for a, b in zip(part, entry)) for entry in book] for part in own] for own, book in zip(cut, books)]
        return [[(min(d), d.index(min(d))) for d in own] for own in distances]

    for _ in range(rounds):
        for own, book, chosen in zip(cut, books, assign()):
            members = defaultdict(list)
            for part, (_, entry) in zip(own, chosen):
                members[entry].append(part)
            for entry, held in members.items():
                book[entry] = [sum(column) // len(held) for column in zip(*held)]
    chosen = assign()
    return [("".join(f"{own[n][1]:02x}" for own in chosen), sum(own[n][0] for own in chosen)) for n in range(len(whole))], books


@pytest.mark.parametrize("owner", [1 << 18, 20])
def test_codes_equal_plain_loops(spark, monkeypatch, owner):
    monkeypatch.setattr(vector_codes, "MEMBERS_PER_OWNER", owner)
    rng = np.random.default_rng(4)
    usable = [[float(x) for x in rng.normal(0, 2, 8)] for _ in range(80)] + [[0.5] * 8] * 40  # many equal vectors
    odd = [None, [], [1.0] * 7 + [None], [1.0] * 7 + [math.nan], [math.inf] * 8, [1.0] * 4]
    rows = [(i * 3, v, i % 2 or None, "x") for i, v in enumerate(usable)] + [(10_000 + i, v, 1, "x") for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, error string").repartition(5)
    coded, books = vector_codes.with_codes(table.drop("error"), parts=4, entries=8)
    expected, expected_books = plain_codes([np.float32(v).tolist() for v in usable], 4, 8, 2)
    assert books.tolist() == expected_books
    summed = vector_codes.with_group_sums(coded, "label", "error", "label_error").collect()
    assert {r["vec_id"]: (r["code"], r["error"]) for r in summed} == {i * 3: found for i, found in enumerate(expected)}
    for label in (1, None):
        assert {r["label_error"] for r in summed if r["label"] == label} == {sum(r["error"] for r in summed if r["label"] == label)}


def test_tables_without_usable_vectors(spark):
    table = spark.createDataFrame([(1, None), (2, [math.nan])], "vec_id long, embedding array<float>")
    coded, books = vector_codes.with_codes(table)
    assert coded.count() == 0 and coded.columns == ["vec_id", "embedding", "code", "error"] and not books.size
