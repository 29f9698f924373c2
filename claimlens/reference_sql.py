"""Index of the reference SQL statements kept beside each query's code.

Each statement is plain DuckDB SQL over the six input tables registered as
views under their own names, and states what the job of the same name in
``claimlens.jobs`` returns with its default arguments. The tests run both and
compare the rows.
"""

from __future__ import annotations

from claimlens.operators import (
    analytics,
    benchmarks,
    directory,
    exclusions,
    maps,
    name_matches,
    periods,
    quality,
    rankings,
    reappearing,
    risk,
    rollups,
    search,
    timeseries,
    views,
)
from claimlens.plans import marts
from claimlens.streaming import alerts
from claimlens.streaming import rollups as streaming
from claimlens.streaming import screening


def statements() -> dict[str, str]:
    modules = (rollups, directory, exclusions, rankings, benchmarks, risk, timeseries, search, quality, analytics,
               maps, name_matches, periods, reappearing, views, marts, streaming, screening, alerts)
    out: dict[str, str] = {}
    for module in modules:
        for attr, value in vars(module).items():
            if attr.endswith("_SQL") and isinstance(value, str) and value.lstrip().startswith("WITH"):
                out[attr[: -len("_SQL")].lower()] = value
    return out
