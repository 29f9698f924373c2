"""Exclusion-list matching, flags, decoding and totals.

"Excluded" means listed at all: payment months are compared with exclusion
dates only in ``paid_during_exclusion``. An NPI listed twice gives two match
rows (and counts twice in per-entry totals), while the flag is taken against
the distinct listed NPIs so it never multiplies directory rows.

The list has about 82,000 entries in full (9,000 with a usable NPI) but is
not bounded by construction, so joins against it are left to adaptive
execution, which broadcasts it after measuring it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens.functions.columns import sum_money, yyyymmdd_date
from claimlens.functions.frames import attach_total, merge_single_rows
from claimlens.functions.ranking import desc, top_page
from claimlens.sources.sql_inputs import with_inputs

NO_REINSTATEMENT = "00000000"

MATCH_COLUMNS = ("npi", "name", "state", "city", "total_paid", "total_claims", "excltype", "excldate", "reindate",
                 "busname", "specialty")


def exclusion_matches(exclusions: DataFrame, directory: DataFrame) -> DataFrame:
    """Each cleaned entry joined to the directory provider with the same NPI text.

    Name and state prefer the directory, else the entry's ('LAST, FIRST', null
    when either part is null).
    """
    d = directory.select("npi", F.col("name").alias("d_name"), F.col("state").alias("d_state"), "city",
                         "total_paid", "total_claims")
    e = exclusions.select("npi", "lastname", "firstname", F.col("state").alias("e_state"), "excltype",
                          "excldate", "reindate", "busname", "specialty")
    joined = e.join(d, "npi", "inner")
    return joined.select(
        "npi",
        F.coalesce(F.col("d_name"), F.concat(F.col("lastname"), F.lit(", "), F.col("firstname"))).alias("name"),
        F.coalesce(F.col("d_state"), F.col("e_state")).alias("state"),
        "city", "total_paid", "total_claims", "excltype", "excldate", "reindate", "busname", "specialty",
    )


def listed_npis(exclusions: DataFrame | None) -> DataFrame | None:
    """Distinct listed NPIs (one row per NPI however often listed)."""
    if exclusions is None:
        return None
    return exclusions.select("npi").distinct()


def with_exclusion_flag(frame: DataFrame, exclusions: DataFrame | None, excluded_only: bool = False) -> DataFrame:
    """Add ``is_excluded`` to a frame keyed by npi without multiplying its rows.

    With ``excluded_only`` the frame is semi-joined to the listed NPIs. Without
    a list every flag is false and ``excluded_only`` keeps every row.
    """
    listed = listed_npis(exclusions)
    if listed is None:
        return frame.withColumn("is_excluded", F.lit(False))
    if excluded_only:
        return frame.join(listed, "npi", "left_semi").withColumn("is_excluded", F.lit(True))
    flags = listed.withColumn("_listed", F.lit(True))
    return (frame.join(flags, "npi", "left")
            .withColumn("is_excluded", F.coalesce(F.col("_listed"), F.lit(False)))
            .drop("_listed"))


def flag_excluded(directory: DataFrame, exclusions: DataFrame | None, excluded_only: bool = False) -> DataFrame:
    """Directory providers with their listed flag; optionally only listed ones."""
    return with_exclusion_flag(directory.select("npi", "name", "state"), exclusions, excluded_only) \
        .select("npi", "name", "state", "is_excluded")


def chosen_entry(exclusions: DataFrame) -> DataFrame:
    """One entry per listed NPI: latest excldate text, then smallest excltype, reindate."""
    w = Window.partitionBy("npi").orderBy(F.col("excldate").desc_nulls_last(), F.col("excltype").asc_nulls_last(),
                                          F.col("reindate").asc_nulls_last())
    return (exclusions.select("npi", "excltype", "excldate", "reindate")
            .withColumn("_pos", F.row_number().over(w))
            .filter(F.col("_pos") == 1).drop("_pos"))


def provider_detail(directory: DataFrame, registry: DataFrame, exclusions: DataFrame | None,
                    npi: str | None = None) -> DataFrame:
    """Per directory provider: directory row, flag, one chosen entry, registry fields."""
    d = directory if npi is None else directory.filter(F.col("npi") == npi)
    reg = registry.select("npi", "org_name", "first_name", "last_name", "credentials", "taxonomy_1",
                          "practice_address_1", "practice_state", "practice_zip", "mailing_zip", "practice_phone",
                          "enumeration_date", "sex")
    if npi is not None:
        reg = reg.filter(F.col("npi") == npi)
    if exclusions is None:
        entry = None
    else:
        ex = exclusions if npi is None else exclusions.filter(F.col("npi") == npi)
        entry = chosen_entry(ex).select(
            "npi", F.lit(True).alias("_listed"),
            F.col("excltype").alias("exclusion_type"),
            F.col("excldate").alias("exclusion_date"),
            F.when(F.col("reindate") != NO_REINSTATEMENT, F.col("reindate")).alias("reinstatement_date"))
    out = d
    if entry is None:
        out = out.withColumn("_listed", F.lit(None).cast("boolean")) \
            .withColumn("exclusion_type", F.lit(None).cast("string")) \
            .withColumn("exclusion_date", F.lit(None).cast("string")) \
            .withColumn("reinstatement_date", F.lit(None).cast("string"))
    else:
        out = out.join(entry, "npi", "left")
    out = out.join(reg, "npi", "left")
    return out.select(
        "npi", "name", "state", "city", "zip", "lat", "lng", "total_paid", "total_claims", "total_beneficiaries",
        "unique_procedures", "first_month", "last_month",
        F.coalesce(F.col("_listed"), F.lit(False)).alias("is_excluded"),
        "exclusion_type", "exclusion_date", "reinstatement_date",
        "org_name", "first_name", "last_name", "credentials", "taxonomy_1", "practice_address_1", "practice_state",
        "practice_zip", "mailing_zip", "practice_phone", "enumeration_date", "sex",
    )


def decode_exclusions(matches: DataFrame, types: DataFrame) -> DataFrame:
    """Readable type label and real dates for each match, raw text kept beside them.

    A type code that matches a label exactly (case matters) becomes
    'label [citation]', or the label alone without a citation; an unknown code
    stays as it is. Dates are read only from eight digits forming a real date.
    """
    t = types.select(F.col("excltype").alias("_code"), "label", "citation")
    joined = matches.join(t, F.col("excltype") == F.col("_code"), "left")
    label = F.when(F.col("citation").isNotNull(),
                   F.concat(F.col("label"), F.lit(" ["), F.col("citation"), F.lit("]"))).otherwise(F.col("label"))
    return joined.select(
        "npi", "name", "excltype",
        F.when(F.col("_code").isNotNull(), label).otherwise(F.col("excltype")).alias("exclusion_label"),
        "excldate", yyyymmdd_date("excldate").alias("exclusion_date"),
        "reindate", yyyymmdd_date("reindate").alias("reinstatement_date"),
    )


def barred_periods(exclusions: DataFrame) -> DataFrame:
    """(npi, periods): the months in which each listed NPI is barred.

    A period runs from the exclusion month to before ``until``, the
    reinstatement month, or without end when that is null. Entries without a real
    exclusion date are left out. Of entries with the same first month only the
    longest counts, so an NPI has at most one period per calendar month however
    often it is listed.
    """
    dated = exclusions.select(
        "npi", F.date_format(yyyymmdd_date("excldate"), "yyyy-MM").alias("since"),
        F.date_format(yyyymmdd_date("reindate"), "yyyy-MM").alias("until")).filter(F.col("since").isNotNull())
    longest = dated.groupBy("npi", "since").agg(F.max("until").alias("until"),
                                                F.max(F.col("until").isNull()).alias("_open"))
    period = F.struct("since", F.when(~F.col("_open"), F.col("until")).alias("until"))
    return longest.groupBy("npi").agg(F.collect_list(period).alias("periods"))


def with_barred_flags(lines: DataFrame, periods: DataFrame) -> DataFrame:
    """Payment lines with ``billing_excluded`` and ``servicing_excluded`` for the line's own month."""
    def barred(column: str):
        inside = F.exists(column, lambda p: (p["since"] <= F.col("month"))
                          & (p["until"].isNull() | (p["until"] > F.col("month"))))
        return F.coalesce(inside, F.lit(False))

    billing = periods.select("npi", F.col("periods").alias("_billing"))
    servicing = periods.select(F.col("npi").alias("servicing_npi"), F.col("periods").alias("_servicing"))
    return (lines.join(billing, "npi", "left").join(servicing, "servicing_npi", "left")
            .select(*lines.columns, barred("_billing").alias("billing_excluded"),
                    barred("_servicing").alias("servicing_excluded")))


def excluded_providers(matches: DataFrame | None, limit: int = 50, offset: int = 0) -> DataFrame | None:
    """Matches ranked by the provider's total paid, with the count of all matches."""
    if matches is None:
        return None
    order = [desc("total_paid"), "npi", "excltype", "excldate", "reindate", "busname", "specialty"]
    page = top_page(matches, order, limit, offset)
    total = matches.agg(F.count(F.lit(1)).alias("total"))
    shaped = page.select(
        "rank", "npi", "name", "state", "city", "total_paid", "total_claims",
        F.col("excltype").alias("exclusion_type"),
        F.col("excldate").alias("exclusion_date"),
        F.nullif(F.col("reindate"), F.lit("")).alias("reinstatement_date"),
        F.nullif(F.col("busname"), F.lit("")).alias("business_name"),
        F.nullif(F.col("specialty"), F.lit("")).alias("specialty"),
    )
    return attach_total(shaped, total, "total")


def exclusion_totals(exclusions: DataFrame, matches: DataFrame) -> DataFrame:
    """Valid entries, matched entries and providers, and paid per entry and per provider."""
    valid = exclusions.agg(F.count(F.lit(1)).alias("valid_entries"))
    per_entry = matches.agg(F.count(F.lit(1)).alias("matched_entries"),
                            sum_money("total_paid").alias("matched_total_paid"))
    per_provider = (matches.select("npi", "total_paid").dropDuplicates(["npi"])
                    .agg(F.count("npi").alias("matched_providers"),
                         sum_money("total_paid").alias("matched_provider_total_paid")))
    row = merge_single_rows(valid, per_entry, per_provider)
    return row.select("valid_entries", "matched_entries", "matched_providers", "matched_total_paid",
                      "matched_provider_total_paid")


def paid_during_exclusion(decoded: DataFrame, provider_monthly: DataFrame) -> DataFrame:
    """Per distinct matched entry: months and amount paid while excluded.

    The window runs from the month of the exclusion date on, and before the
    month of the reinstatement date when there is one. Entries are joined to
    the provider's monthly rows on npi and the range is a filter, so each
    entry meets only its own provider's months.
    """
    entries = (decoded.filter(F.col("exclusion_date").isNotNull())
               .select("npi", "excltype", "exclusion_date", "reinstatement_date")
               .dropDuplicates(["npi", "excltype", "exclusion_date", "reinstatement_date"])
               .withColumn("_from", F.date_format("exclusion_date", "yyyy-MM"))
               .withColumn("_until", F.date_format("reinstatement_date", "yyyy-MM")))
    pm = provider_monthly.select("npi", "month", "total_paid")
    inside = (F.col("month") >= F.col("_from")) & (F.col("_until").isNull() | (F.col("month") < F.col("_until")))
    joined = entries.join(pm, "npi", "left").withColumn("_in", F.col("month").isNotNull() & inside)
    return (joined.groupBy("npi", "excltype", "exclusion_date", "reinstatement_date")
            .agg(F.count_if(F.col("_in")).alias("months_paid"),
                 F.coalesce(sum_money(F.when(F.col("_in"), F.col("total_paid"))),
                            F.lit(0).cast("decimal(18,2)")).alias("paid_in_window"))
            .select("npi", "excltype", "exclusion_date", "reinstatement_date", "months_paid", "paid_in_window"))


# Reference SQL (DuckDB) stating what each query returns, used by the tests.
_REAL_DATE = ("CASE WHEN regexp_full_match({c}, '[0-9]{{8}}') "
              "THEN CAST(try_strptime({c}, '%Y%m%d') AS DATE) END")

READ_EXCLUSIONS_SQL = with_inputs(["excl"], "", "SELECT * FROM excl")
EXCLUSION_MATCHES_SQL = with_inputs(["matches"], "", "SELECT * FROM matches")
FLAG_EXCLUDED_SQL = with_inputs(["directory", "excl"], "", """
SELECT d.npi, d.name, d.state, d.npi IN (SELECT npi FROM excl) AS is_excluded FROM directory d""")
PROVIDER_DETAIL_SQL = with_inputs(["directory", "registry", "excl"], """
chosen AS (
  SELECT npi, excltype, excldate, reindate FROM (
    SELECT *, row_number() OVER (PARTITION BY npi ORDER BY excldate DESC NULLS LAST, excltype ASC NULLS LAST,
                                 reindate ASC NULLS LAST) AS pos
    FROM excl) t WHERE pos = 1)""", """
SELECT d.*, c.npi IS NOT NULL AS is_excluded, c.excltype AS exclusion_type, c.excldate AS exclusion_date,
       CASE WHEN c.reindate <> '00000000' THEN c.reindate END AS reinstatement_date,
       r.org_name, r.first_name, r.last_name, r.credentials, r.taxonomy_1, r.practice_address_1,
       r.practice_state, r.practice_zip, r.mailing_zip, r.practice_phone, r.enumeration_date, r.sex
FROM directory d LEFT JOIN chosen c ON c.npi = d.npi LEFT JOIN registry r ON r.npi = d.npi""")
DECODE_EXCLUSIONS_SQL = with_inputs(["matches"], "", f"""
SELECT m.npi, m.name, m.excltype,
       CASE WHEN t.excltype IS NULL THEN m.excltype
            WHEN t.citation IS NOT NULL THEN t.label || ' [' || t.citation || ']'
            ELSE t.label END AS exclusion_label,
       m.excldate, {_REAL_DATE.format(c='m.excldate')} AS exclusion_date,
       m.reindate, {_REAL_DATE.format(c='m.reindate')} AS reinstatement_date
FROM matches m LEFT JOIN exclusion_types t ON t.excltype = m.excltype""")
EXCLUDED_PROVIDERS_SQL = with_inputs(["matches"], "", """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY total_paid DESC NULLS LAST, npi, excltype, excldate, reindate,
                                 busname NULLS LAST, specialty NULLS LAST) AS INTEGER) AS rank,
         npi, name, state, city, total_paid, total_claims, excltype AS exclusion_type, excldate AS exclusion_date,
         nullif(reindate, '') AS reinstatement_date, nullif(busname, '') AS business_name,
         nullif(specialty, '') AS specialty, (SELECT count(*) FROM matches) AS total
  FROM matches) t WHERE rank <= 50""")
EXCLUSION_TOTALS_SQL = with_inputs(["excl", "matches"], "", """
SELECT (SELECT count(*) FROM excl) AS valid_entries, (SELECT count(*) FROM matches) AS matched_entries,
       (SELECT count(DISTINCT npi) FROM matches) AS matched_providers,
       (SELECT CAST(sum(total_paid) AS DECIMAL(18,2)) FROM matches) AS matched_total_paid,
       (SELECT CAST(sum(total_paid) AS DECIMAL(18,2)) FROM (SELECT DISTINCT npi, total_paid FROM matches) u)
         AS matched_provider_total_paid""")
PAID_DURING_EXCLUSION_SQL = with_inputs(["matches", "pm"], f"""
entries AS (
  SELECT DISTINCT npi, excltype, {_REAL_DATE.format(c='excldate')} AS exclusion_date,
         {_REAL_DATE.format(c='reindate')} AS reinstatement_date
  FROM matches),
windows AS (
  SELECT *, strftime(exclusion_date, '%Y-%m') AS m_from, strftime(reinstatement_date, '%Y-%m') AS m_until
  FROM entries WHERE exclusion_date IS NOT NULL)""", """
SELECT w.npi, w.excltype, w.exclusion_date, w.reinstatement_date,
       count(p.month) AS months_paid, CAST(coalesce(sum(p.total_paid), 0) AS DECIMAL(18,2)) AS paid_in_window
FROM windows w LEFT JOIN pm p ON p.npi = w.npi AND p.month >= w.m_from
                            AND (w.m_until IS NULL OR p.month < w.m_until)
GROUP BY w.npi, w.excltype, w.exclusion_date, w.reinstatement_date""")
