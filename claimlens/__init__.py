"""claimlens: provider-spending analytics on Apache Spark.

From monthly payment lines (billing provider, servicing provider, procedure
code, month, beneficiaries, claims, paid) the library builds national, state,
provider and procedure rollups, a geocoded provider directory, a procedure
catalog, exclusion-list matches, rate benchmarks, rankings, searches, time
series and a three-signal billing-risk ranking.

Every operator is a function from DataFrames to a DataFrame, so Catalyst sees
one declarative plan. ``claimlens.jobs`` wires the operators to a folder of
Parquet inputs; ``claimlens.plans`` holds the batch builds that write marts.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
