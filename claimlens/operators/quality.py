"""Data-quality checks on the raw inputs and reconciliation of the rollups.

Every check is a rule expressed as a column predicate, so the whole file is
checked in one scan, and reports are aggregations over those predicates.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens.functions.columns import MEASURES, strip_space, sum_long, sum_money, yyyymmdd_date, zip5
from claimlens.sources.readers import NO_NPI
from claimlens.sources.sql_inputs import with_inputs

# Validation rules for payment lines, checked in this order; a bad line is
# tagged with the first rule it breaks.
VALIDATION_RULES = ("null_key", "bad_npi", "bad_month", "bad_code", "bad_count")


def spending_as_given(raw: DataFrame) -> DataFrame:
    """Payment lines renamed to snake case with every value as given (empty text kept)."""
    return raw.select(
        F.col("billing_provider_npi_num").alias("npi"),
        F.col("servicing_provider_npi_num").alias("servicing_npi"),
        "hcpcs_code",
        F.col("claim_from_month").alias("month"),
        F.col("total_unique_beneficiaries").alias("total_beneficiaries"),
        "total_claims", "total_paid",
    )


def validation_reason() -> F.Column:
    """The first broken rule of a payment line (as given), or null for a good line."""
    npi, code, month = F.col("npi"), F.col("hcpcs_code"), F.col("month")
    claims, benes = F.col("total_claims"), F.col("total_beneficiaries")
    return (F.when(npi.isNull() | code.isNull() | month.isNull(), F.lit("null_key"))
            .when(~npi.rlike(r"\A[0-9]{10}\z"), F.lit("bad_npi"))
            .when(~month.rlike(r"\A[0-9]{4}-(0[1-9]|1[0-2])\z"), F.lit("bad_month"))
            .when((code == "") | code.rlike(r"(?U)\A\s|\s\z"), F.lit("bad_code"))
            .when(claims.isNull() | benes.isNull() | (claims < 0) | (benes < 0), F.lit("bad_count")))


def with_validation(lines_as_given: DataFrame) -> DataFrame:
    return lines_as_given.withColumn("reason", validation_reason())


def quarantined(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("reason").isNotNull())


def passed(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("reason").isNull()).drop("reason")


def spending_quality_report(lines_as_given: DataFrame) -> DataFrame:
    """Per month: lines, exact repeats, shared keys, blank servicing, negative paid, zero claims.

    Lines are first folded into one row per distinct seven-column value with
    its multiplicity, then per (month, billing, servicing with null and empty
    alike, code) key; both steps aggregate map-side before shuffling, and the
    monthly counts are weighted sums over the folded rows.
    """
    cols = ["npi", "servicing_npi", "hcpcs_code", "month", "total_beneficiaries", "total_claims", "total_paid"]
    exact = lines_as_given.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    blank = F.col("servicing_npi").isNull() | (F.col("servicing_npi") == "")
    per_key = (exact.withColumn("_serv", F.coalesce(F.col("servicing_npi"), F.lit("")))
               .groupBy("month", "npi", "_serv", "hcpcs_code")
               .agg(F.sum("_n").alias("_k"),
                    F.sum(F.col("_n") - 1).alias("_rep"),
                    F.sum(F.when(blank, F.col("_n")).otherwise(0)).alias("_blank"),
                    F.sum(F.when(F.col("total_paid") < 0, F.col("_n")).otherwise(0)).alias("_neg"),
                    F.sum(F.when(F.col("total_claims") == 0, F.col("_n")).otherwise(0)).alias("_zero")))
    return per_key.groupBy("month").agg(
        sum_long("_k").alias("rows"),
        sum_long("_rep").alias("repeated_rows"),
        sum_long(F.col("_k") - 1).alias("shared_key_rows"),
        sum_long("_blank").alias("blank_servicing_rows"),
        sum_long("_neg").alias("negative_paid_rows"),
        sum_long("_zero").alias("zero_claim_rows"),
    )


def registry_quality_report(registry: DataFrame, centroids: DataFrame) -> DataFrame:
    """One row per (npi, problem) for registry rows with identifier, name, state or ZIP problems."""
    reg = registry.withColumn("_dups", F.count(F.lit(1)).over(Window.partitionBy("npi")))
    # Five-digit ZIPs are unique keys, so the centroid side is at most 100,000 rows.
    zips = centroids.select(F.col("zip").alias("_z")).distinct()
    p = zips.select(F.col("_z").alias("_pz"), F.lit(True).alias("_p_hit"))
    m = zips.select(F.col("_z").alias("_mz"), F.lit(True).alias("_m_hit"))
    reg = (reg.withColumn("_pz5", zip5("practice_zip")).withColumn("_mz5", zip5("mailing_zip"))
           .join(p, F.col("_pz5") == F.col("_pz"), "left")
           .join(m, F.col("_mz5") == F.col("_mz"), "left"))
    checks = [
        ("duplicate_npi", F.col("_dups") > 1),
        ("no_name", F.col("org_name").isNull() & F.col("first_name").isNull() & F.col("last_name").isNull()),
        ("no_state", F.col("practice_state").isNull()),
        ("no_zip", F.col("practice_zip").isNull() & F.col("mailing_zip").isNull()),
        ("unlocated", F.col("_p_hit").isNull() & F.col("_m_hit").isNull()),
        ("bad_zip", F.col("practice_zip").isNotNull() & ~F.col("practice_zip").rlike(r"\A([0-9]{5}|[0-9]{9})\z")),
    ]
    problems = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    return (reg.select("npi", F.explode(F.filter(problems, lambda x: x.isNotNull())).alias("problem"))
            .distinct())


def exclusion_list_quality(raw_exclusions: DataFrame, types: DataFrame) -> DataFrame:
    """Counts of raw exclusion entries by why they cannot be used or may mislead (categories overlap)."""
    e = raw_exclusions.select(*[strip_space(c).alias(c) for c in ("npi", "excltype", "excldate", "reindate")])
    usable = F.col("npi").isNotNull() & (F.col("npi") != "") & (F.col("npi") != NO_NPI)
    t = types.select(F.col("excltype").alias("_code"), F.lit(True).alias("_known")).distinct()
    listed = (e.filter(usable).groupBy("npi").agg(F.count(F.lit(1)).alias("_times")))
    rows = (e.join(t, F.col("excltype") == F.col("_code"), "left")
            .join(listed, "npi", "left"))
    counts = rows.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~usable | F.col("npi").isNull()).alias("no_npi"),
        F.count_if(usable).alias("usable_npi"),
        F.count_if(usable & (F.col("_times") > 1)).alias("repeated_npi"),
        F.count_if(usable & F.col("_known").isNull()).alias("unknown_type"),
        F.count_if(usable & yyyymmdd_date("excldate").isNull()).alias("bad_excldate"),
        F.count_if(usable & yyyymmdd_date("reindate").isNotNull()).alias("reinstated"),
    )
    names = ["rows", "no_npi", "usable_npi", "repeated_npi", "unknown_type", "bad_excldate", "reinstated"]
    return counts.unpivot([], names, "category", "entries").select("category",
                                                                   F.col("entries").cast("bigint"))


def measure_totals(frame: DataFrame, table_name: str) -> DataFrame:
    return frame.agg(F.lit(table_name).alias("table_name"), sum_long("total_beneficiaries").alias("total_beneficiaries"),
                     sum_long("total_claims").alias("total_claims"), sum_money("total_paid").alias("total_paid"))


def rollup_reconciliation(frames: dict[str, DataFrame]) -> DataFrame:
    """Measure totals of each table beside those of the lines, and whether all three agree.

    ``frames`` maps table names to frames carrying the three measures, and
    must include ``lines``.
    """
    totals = reduce(lambda a, b: a.unionByName(b), [measure_totals(df, n) for n, df in frames.items()])
    # One row per table, so a single group holds them all.
    lines = F.max(F.when(F.col("table_name") == "lines", F.struct(*MEASURES))).over(Window.partitionBy(F.lit(0)))
    agree = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col("_lines")[c]) for c in MEASURES])
    return totals.withColumn("_lines", lines).select("table_name", *MEASURES, agree.alias("matches_lines"))


# Reference SQL (DuckDB) stating what each report returns, used by the tests.
_AS_GIVEN = """
given AS (SELECT billing_provider_npi_num AS npi, servicing_provider_npi_num AS servicing_npi, hcpcs_code,
                 claim_from_month AS month, total_unique_beneficiaries AS total_beneficiaries, total_claims,
                 total_paid FROM provider_spending)"""

VALIDATE_SPENDING_FILE_SQL = with_inputs([], _AS_GIVEN, """
SELECT * FROM (
  SELECT npi, servicing_npi, hcpcs_code, month, total_beneficiaries, total_claims, total_paid,
         CASE
           WHEN npi IS NULL OR hcpcs_code IS NULL OR month IS NULL THEN 'null_key'
           WHEN NOT regexp_full_match(npi, '[0-9]{10}') THEN 'bad_npi'
           WHEN NOT regexp_full_match(month, '[0-9]{4}-(0[1-9]|1[0-2])') THEN 'bad_month'
           WHEN hcpcs_code = '' OR regexp_matches(hcpcs_code, '^\\s|\\s$') THEN 'bad_code'
           WHEN total_claims IS NULL OR total_beneficiaries IS NULL OR total_claims < 0 OR total_beneficiaries < 0
             THEN 'bad_count'
         END AS reason
  FROM given) t
WHERE reason IS NOT NULL""")
SPENDING_QUALITY_REPORT_SQL = with_inputs([], _AS_GIVEN + """,
exact AS (SELECT npi, servicing_npi, hcpcs_code, month, total_beneficiaries, total_claims, total_paid, count(*) AS n
          FROM given GROUP BY ALL),
keyed AS (SELECT month, npi, coalesce(servicing_npi, '') AS serv, hcpcs_code, sum(n) AS k, sum(n - 1) AS rep,
                 sum(CASE WHEN servicing_npi IS NULL OR servicing_npi = '' THEN n ELSE 0 END) AS blank,
                 sum(CASE WHEN total_paid < 0 THEN n ELSE 0 END) AS neg,
                 sum(CASE WHEN total_claims = 0 THEN n ELSE 0 END) AS zero
          FROM exact GROUP BY month, npi, coalesce(servicing_npi, ''), hcpcs_code)""", """
SELECT month, CAST(sum(k) AS BIGINT) AS rows, CAST(sum(rep) AS BIGINT) AS repeated_rows,
       CAST(sum(k - 1) AS BIGINT) AS shared_key_rows, CAST(sum(blank) AS BIGINT) AS blank_servicing_rows,
       CAST(sum(neg) AS BIGINT) AS negative_paid_rows, CAST(sum(zero) AS BIGINT) AS zero_claim_rows
FROM keyed GROUP BY month""")
REGISTRY_QUALITY_REPORT_SQL = with_inputs(["registry", "centroids"], """
flags AS (
  SELECT r.npi,
         count(*) OVER (PARTITION BY r.npi) > 1 AS duplicate_npi,
         r.org_name IS NULL AND r.first_name IS NULL AND r.last_name IS NULL AS no_name,
         r.practice_state IS NULL AS no_state,
         r.practice_zip IS NULL AND r.mailing_zip IS NULL AS no_zip,
         NOT EXISTS (SELECT 1 FROM centroids c WHERE c.zip = substr(r.practice_zip, 1, 5))
           AND NOT EXISTS (SELECT 1 FROM centroids c WHERE c.zip = substr(r.mailing_zip, 1, 5)) AS unlocated,
         r.practice_zip IS NOT NULL AND NOT regexp_full_match(r.practice_zip, '[0-9]{5}|[0-9]{9}') AS bad_zip
  FROM registry r)""", """
SELECT DISTINCT npi, problem FROM (
  SELECT npi, 'duplicate_npi' AS problem FROM flags WHERE duplicate_npi
  UNION ALL SELECT npi, 'no_name' FROM flags WHERE no_name
  UNION ALL SELECT npi, 'no_state' FROM flags WHERE no_state
  UNION ALL SELECT npi, 'no_zip' FROM flags WHERE no_zip
  UNION ALL SELECT npi, 'unlocated' FROM flags WHERE unlocated
  UNION ALL SELECT npi, 'bad_zip' FROM flags WHERE bad_zip) t""")
EXCLUSION_LIST_QUALITY_SQL = with_inputs([], """
e AS (SELECT regexp_replace(npi, '^\\s+|\\s+$', '', 'g') AS npi,
             regexp_replace(excltype, '^\\s+|\\s+$', '', 'g') AS excltype,
             regexp_replace(excldate, '^\\s+|\\s+$', '', 'g') AS excldate,
             regexp_replace(reindate, '^\\s+|\\s+$', '', 'g') AS reindate
      FROM exclusion_list),
u AS (SELECT *, npi IS NOT NULL AND npi <> '' AND npi <> '0000000000' AS usable FROM e),
times AS (SELECT npi, count(*) AS n FROM u WHERE usable GROUP BY npi),
f AS (SELECT u.*, t.n, u.excltype IN (SELECT excltype FROM exclusion_types) AS known,
             CASE WHEN regexp_full_match(u.excldate, '[0-9]{8}') THEN try_strptime(u.excldate, '%Y%m%d') END AS xd,
             CASE WHEN regexp_full_match(u.reindate, '[0-9]{8}') THEN try_strptime(u.reindate, '%Y%m%d') END AS rd
      FROM u LEFT JOIN times t ON t.npi = u.npi)""", """
SELECT category, CAST(entries AS BIGINT) AS entries FROM (
  SELECT 'rows' AS category, count(*) AS entries FROM f
  UNION ALL SELECT 'no_npi', count(*) FILTER (WHERE NOT usable OR npi IS NULL) FROM f
  UNION ALL SELECT 'usable_npi', count(*) FILTER (WHERE usable) FROM f
  UNION ALL SELECT 'repeated_npi', count(*) FILTER (WHERE usable AND n > 1) FROM f
  UNION ALL SELECT 'unknown_type', count(*) FILTER (WHERE usable AND NOT coalesce(known, false)) FROM f
  UNION ALL SELECT 'bad_excldate', count(*) FILTER (WHERE usable AND xd IS NULL) FROM f
  UNION ALL SELECT 'reinstated', count(*) FILTER (WHERE usable AND rd IS NOT NULL) FROM f) t""")
ROLLUP_RECONCILIATION_SQL = with_inputs(["lines", "registry", "summary", "pm", "pp", "psum"], """
nm AS (SELECT month, sum(total_beneficiaries) AS total_beneficiaries, sum(total_claims) AS total_claims,
              sum(total_paid) AS total_paid FROM lines GROUP BY month),
sm AS (SELECT l.* FROM lines l JOIN registry r ON r.npi = l.npi),
totals AS (
  SELECT 'lines' AS table_name, sum(total_beneficiaries) AS b, sum(total_claims) AS c, sum(total_paid) AS p FROM lines
  UNION ALL SELECT 'national_monthly', sum(total_beneficiaries), sum(total_claims), sum(total_paid) FROM nm
  UNION ALL SELECT 'provider_summary', sum(total_beneficiaries), sum(total_claims), sum(total_paid) FROM summary
  UNION ALL SELECT 'provider_monthly', sum(total_beneficiaries), sum(total_claims), sum(total_paid) FROM pm
  UNION ALL SELECT 'provider_procedure', sum(total_beneficiaries), sum(total_claims), sum(total_paid) FROM pp
  UNION ALL SELECT 'state_monthly', sum(total_beneficiaries), sum(total_claims), sum(total_paid) FROM sm
  UNION ALL SELECT 'procedure_summary', sum(total_beneficiaries), sum(total_claims), sum(total_paid) FROM psum
  UNION ALL SELECT 'procedure_monthly', sum(total_beneficiaries), sum(total_claims), sum(total_paid) FROM lines
  UNION ALL SELECT 'provider_procedure_monthly', sum(total_beneficiaries), sum(total_claims), sum(total_paid)
            FROM lines)""", """
SELECT t.table_name, CAST(t.b AS BIGINT) AS total_beneficiaries, CAST(t.c AS BIGINT) AS total_claims,
       CAST(t.p AS DECIMAL(18,2)) AS total_paid,
       t.b IS NOT DISTINCT FROM l.b AND t.c IS NOT DISTINCT FROM l.c AND t.p IS NOT DISTINCT FROM l.p AS matches_lines
FROM totals t, (SELECT * FROM totals WHERE table_name = 'lines') l""")
