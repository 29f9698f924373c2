"""Delimited-text inputs read with fixed schemas and cleaned like Parquet ones."""

from __future__ import annotations

import os

from claimlens.session import stored
from claimlens.sources import readers, sinks


def test_spending_csv_keeps_every_row(spark, scratch):
    # Made-up payment lines with the source file's header names.
    text = ("BILLING_PROVIDER_NPI_NUM,SERVICING_PROVIDER_NPI_NUM,HCPCS_CODE,CLAIM_FROM_MONTH,"
            "TOTAL_UNIQUE_BENEFICIARIES,TOTAL_CLAIMS,TOTAL_PAID\n"
            "1000000001,,99213,2020-01,3,5,100.25\n"
            "1000000001,2000000001,99213,2020-01,3,5,-12.50\n"
            "1000000001,2000000001,99213,2020-01,3,5,-12.50\n")
    with open(os.path.join(scratch, "provider_spending.csv"), "w") as f:
        f.write(text)
    lines = readers.clean_spending(readers.read_raw(spark, scratch, "provider_spending", "csv")).collect()
    assert len(lines) == 3
    assert lines[0]["servicing_npi"] is None and str(lines[0]["total_paid"]) == "100.25"
    assert str(lines[1]["total_paid"]) == "-12.50"


def test_tasks_share_the_published_payment_file(spark, scratch):
    # Made-up payment lines.
    with open(os.path.join(scratch, "provider_spending.csv"), "w") as f:
        f.write("a,b,c,d,e,f,g\n" + "1000000001,,99213,2020-01,3,5,100.25\n" * 200_000)
    lines = readers.read_raw(spark, scratch, "provider_spending", readers.PUBLISHED_FORMATS["provider_spending"])
    assert lines.rdd.getNumPartitions() > 1 and lines.count() == 200_000


def test_gazetteer_tsv_with_padded_header(spark, scratch):
    # Made-up ZIP areas; the last header cell carries trailing blanks as in the published file.
    text = ("GEOID\tALAND\tAWATER\tALAND_SQMI\tAWATER_SQMI\tINTPTLAT\tINTPTLONG      \n"
            "00601\t166847909\t799292\t64.42\t0.309\t18.180555\t-66.749961\n"
            "12345\t1000\t0\t0.1\t0\t42.8\t-73.9  \n")
    with open(os.path.join(scratch, "zip_gazetteer.txt"), "w") as f:
        f.write(text)
    rows = readers.clean_zip_centroids(readers.read_raw(spark, scratch, "zip_gazetteer", "tsv")).orderBy(
        "zip").collect()
    assert [(r["zip"], r["latitude"], r["longitude"]) for r in rows] == [
        ("00601", 18.180555, -66.749961), ("12345", 42.8, -73.9)]


def test_exclusion_csv_with_quotes_and_blanks(spark, scratch):
    # Made-up list entries: a quoted business name with a doubled quote, a padded NPI, a ten-zero NPI.
    header = ("LASTNAME,FIRSTNAME,MIDNAME,BUSNAME,GENERAL,SPECIALTY,UPIN,NPI,DOB,ADDRESS,CITY,STATE,ZIP,"
              "EXCLTYPE,EXCLDATE,REINDATE,WAIVERDATE,WVRSTATE\n")
    rows = (' , , ,"ACME ""BEST"" CARE, INC",BUSINESS,CLINIC,, 1234567890 ,,1 MAIN,TOWN,CA,90001,'
            '1128a1,20200115,00000000,00000000, \n'
            'DOE ,JANE , , ,IND,NURSE,,0000000000,19700101,2 MAIN,TOWN,CA,90001,1128b4,20190101,'
            '00000000,00000000, \n')
    with open(os.path.join(scratch, "exclusion_list.csv"), "w") as f:
        f.write(header + rows)
    cleaned = readers.clean_exclusions(readers.read_raw(spark, scratch, "exclusion_list", "csv")).collect()
    assert len(cleaned) == 1
    assert cleaned[0]["npi"] == "1234567890" and cleaned[0]["busname"] == 'ACME "BEST" CARE, INC'
    assert cleaned[0]["lastname"] == ""


def test_stored_tables_are_compressed_densely(spark, scratch):
    path, _ = sinks.write_version(spark.range(3).toDF("id"), scratch, "ids", "1")
    files = spark.read.parquet(path).inputFiles() + stored(spark.range(3).toDF("id"), "ids").inputFiles()
    assert files and all(name.endswith(".zstd.parquet") for name in files)
