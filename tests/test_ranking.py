"""Places of numbers within their group, counted without sorting a whole group."""

from __future__ import annotations

import random

from claimlens.functions.ranking import counted_values


def test_counted_values_agree_with_a_sorted_list(spark):
    rng = random.Random(5)
    groups = {"ties": [3.0] * 50 + [1.0, 7.5], "one": [0.0], "close": [100 + i / 1000 for i in range(40)],
              "wide": [rng.choice((-1, 1)) * 10 ** rng.uniform(-4, 9) for _ in range(200)] + [0.0, 0.0]}
    rows = spark.createDataFrame([(k, v) for k, values in groups.items() for v in values], "k string, v double")
    got = {(r["k"], r["v"]): (r["count"], r["before"], r["total"]) for r in counted_values(rows, ["k"], "v").collect()}
    assert got == {(k, v): (values.count(v), sum(o < v for o in values), len(values))
                   for k, values in groups.items() for v in values}
    assert counted_values(rows.limit(0), ["k"], "v").count() == 0
