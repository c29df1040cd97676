"""Delivered CSV lines: grammar, quoting, typing, limits and quarantine, on made-up lines."""

import datetime as dt
from decimal import Decimal

from strata.sources.csv_lines import CUSTOMER_EXTRACT, LOCATION_EXTRACT, PRODUCT_EXTRACT, parse_extract, quarantine

F_CUST = "source_crm/cust_info_001.csv"
F_PRD = "source_crm/prd_info_001.csv"
F_LOC = "source_erp/LOC_A101_001.csv"
DAY = dt.date(2025, 1, 1)

# Made-up delivery: a header with a byte-order mark, then good and broken lines.
LINES = [
    (F_CUST, 1, "﻿CST_ID,CST_KEY,A,B,C,D,E"),
    (F_CUST, 2, '1,CK1,"Smith, Jr",Lee,S,M,2020-01-31\r'),
    (F_CUST, 3, '2,CK2,"say ""hi""",,"",F,'),
    (F_CUST, 4, "3,CK3,Ann,Bo,S"),
    (F_CUST, 5, "4,CK4,Ann,Bo,S,M,2020-01-01,extra"),
    (F_CUST, 6, "5x,CK5,Ann,Bo,S,M,2020-01-01"),
    (F_CUST, 7, "6,CK6,Ann,Bo,S,M,31/01/2020"),
    (F_CUST, 8, "7,CK7," + "x" * 51 + ",Bo,S,M,"),
    (F_CUST, 9, ""),
    (F_CUST, 10, "\r"),
    (F_CUST, 11, ' 8,CK8,Ann,Bo,S,M,'),
    (F_CUST, 12, '9,CK9,Ann"x,Bo,S,M,'),
    (F_CUST, 13, "10,CK10,Ann,Bo,S,M,2023-02-30"),
    (F_CUST, 2, '1,CK1,"Smith, Jr",Lee,S,M,2020-01-31\r'),
    (F_PRD, 1, "prd_id,prd_key,prd_nm,prd_cost,prd_line,prd_start_dt,prd_end_dt"),
    (F_PRD, 2, "5,AB-CD-X-1,Bike,10.5,R,2024-01-01,"),
    (F_PRD, 3, "6,AB-CD-X-2,Bike,n/a,R,2024-01-01,"),
    (F_PRD, 4, "7,AB-CD-X-3,Bike,-3.12345,R,2024-01-01,"),
    (F_LOC, 1, "CID,CNTRY"),
    (F_LOC, 2, "LOCID-1, usa "),
    (F_LOC, 3, "LOCID-2"),
    ("source_erp/OTHER.csv", 2, "whatever"),
]


def _lines(spark):
    return spark.createDataFrame([(f, n, t, DAY) for f, n, t in LINES],
                                 "file_name string, line_no bigint, line string, delivery_date date")


def test_customer_lines(spark):
    good, bad = parse_extract(_lines(spark), CUSTOMER_EXTRACT)
    rows = {r.line_no: r for r in good.collect()}
    assert sorted(rows) == [2, 3]
    assert rows[2].cst_firstname == "Smith, Jr" and rows[2].cst_create_date == dt.date(2020, 1, 31)
    assert rows[3].cst_firstname == 'say "hi"' and rows[3].cst_lastname is None
    assert rows[3].cst_marital_status == "" and rows[3].cst_create_date is None
    assert rows[2]._load_date == DAY
    reasons = {r.line_no: r.reason for r in bad.collect()}
    assert sorted(reasons) == [4, 5, 6, 7, 8, 11, 12, 13]
    assert "7 fields" in reasons[4] and "found 8" in reasons[5]
    assert reasons[6] == "type of cst_id" and reasons[11] == "type of cst_id"
    assert reasons[7] == "type of cst_create_date" and reasons[13] == "type of cst_create_date"
    assert reasons[8] == "length of cst_firstname"
    assert reasons[12] == "malformed quoting"


def test_product_and_location_lines(spark):
    good, bad = parse_extract(_lines(spark), PRODUCT_EXTRACT)
    assert [(r.line_no, r.prd_cost) for r in good.collect()] == [(2, Decimal("10.5"))]
    assert sorted(r.line_no for r in bad.collect()) == [3, 4]
    good, bad = parse_extract(_lines(spark), LOCATION_EXTRACT)
    assert [(r.cid, r.cntry) for r in good.collect()] == [("LOCID-1", " usa ")]
    assert [r.line_no for r in bad.collect()] == [3]


def test_every_line_lands_once(spark):
    lines = _lines(spark)
    total = 0
    for spec in (CUSTOMER_EXTRACT, PRODUCT_EXTRACT, LOCATION_EXTRACT):
        good, _ = parse_extract(lines, spec)
        total += good.count()
    total += quarantine(lines).count()
    # Distinct (file, line) pairs of the three file types, minus headers and empty lines.
    assert total == 13 - 1 - 2 + 3 + 2


def test_very_long_quoted_fields_are_quarantined(spark):
    long = "x, " * 33_000
    lines = [(F_CUST, 1, "cst_id,cst_key,a,b,c,d,e"), (F_CUST, 2, f'1,CK1,"{long}",Lee,S,M,'), (F_CUST, 3, f'2,CK2,"{long},Lee,S,M,'),
             (F_CUST, 4, "3,CK3,Ann,Lee,S,M,")]
    df = spark.createDataFrame([(*line, DAY) for line in lines], "file_name string, line_no long, line string, delivery_date date")
    assert [r.cst_id for r in parse_extract(df, CUSTOMER_EXTRACT)[0].collect()] == [3]
    assert sorted(r.line_no for r in quarantine(df).collect()) == [2, 3]
