"""Hand-worked cases: no-break spaces, trailing line breaks, other month forms, silent providers."""

from decimal import Decimal

import pytest

from claimlens.functions.columns import strip_space
from claimlens.operators import models, rollups
from claimlens.operators.quality import validation_reason
from claimlens.sources import arrow_ipc


def test_no_break_space_is_trimmed(spark):
    row = spark.createDataFrame([("  123 ",), (" ",)], "a string").select(strip_space("a")).collect()
    assert [r[0] for r in row] == ["123", ""]


def test_lines_with_a_trailing_break_are_bad(spark):
    rows = [("1234567890\n", "A", "2020-01"), ("1234567890", "A", "2020-01\n"), ("1234567890", " A", "2020-01"), ("1234567890", "A", "2020-01")]
    lines = spark.createDataFrame([(*r, 1, 1) for r in rows], "npi string, hcpcs_code string, month string, total_claims long, total_beneficiaries long")
    assert [r[0] for r in lines.select(validation_reason()).collect()] == ["bad_npi", "bad_month", "bad_code", None]


@pytest.mark.parametrize("months", [["2020-01", "202001", "2019-12", "x", ""], ["2020-01-15", "2020-01-16T00:00", "2020-01-2"]])
def test_first_and_last_months_are_the_texts_given(spark, months):
    lines = spark.createDataFrame([("1", None, "A", m, 1, 1, Decimal(1)) for m in months],
                                  "npi string, servicing_npi string, hcpcs_code string, month string, total_beneficiaries long, "
                                  "total_claims long, total_paid decimal(18,2)")
    span = (min(months), max(months))
    summary = rollups.provider_summary(lines)
    assert tuple(summary.select("first_month", "last_month").first()) == span
    assert tuple(rollups.overview(summary).select("earliest_month", "latest_month").first()) == span
    profile = rollups.spending_profile(lines).first()
    assert (profile["first_month"], profile["last_month"], profile["month_count"]) == (*span, len(months))


def test_every_provider_is_forecast_after_the_data_ends(spark):
    months = [("old", "2015-03", 50), ("new", "2020-01", 100), ("new", "2020-02", 110), ("new", "2020-03", 120)]
    monthly = spark.createDataFrame([(n, m, 1, 1, Decimal(p)) for n, m, p in months],
                                    "npi string, month string, total_beneficiaries long, total_claims long, total_paid decimal(18,2)")
    rows = models.provider_spend_forecast(monthly, horizon=2).collect()
    assert {(r["npi"], r["month"]) for r in rows} == {(n, m) for n in ("old", "new") for m in ("2020-04", "2020-05")}
    assert all(r["forecast_paid"] < 1 for r in rows if r["npi"] == "old")
    tested = models.forecast_backtest(monthly, "2019-12").first()
    assert (tested["held_out_months"], tested["new_provider_months"]) == (3, 3)


def test_empty_export_reads_back(spark, scratch):
    assert arrow_ipc.read(spark, f"{scratch}/none", "a long").count() == 0
