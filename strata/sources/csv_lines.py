"""Delivered CSV text, one row per physical line, parsed into typed rows with Spark expressions.

Each line is checked against the CSV grammar (comma-separated, double-quoted fields
may hold commas, two double quotes inside stand for one), split on the commas outside
quotes, unquoted and typed against a declared schema. Lines that break the grammar,
the field count, a field's type or the length limit are set aside with the first rule
they break. Everything is a column expression, so parsing runs in parallel over
however many lines arrive, and no line is ever parsed on the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.schemas import TEXT_LIMIT

BOM = "﻿"
_FIELD = r'"(?:[^"]|"")*"|[^,"]*'
_LINE = f"^(?:{_FIELD})(?:,(?:{_FIELD}))*$"
# The same for Java's engine. It never steps back into a field, so long fields need no deep stack.
_WHOLE_FIELD = r'"(?:[^"]++|"")*+"|[^,"]*+'
LINE_GRAMMAR = rf"^(?:{_WHOLE_FIELD})(?:,(?:{_WHOLE_FIELD}))*+\z"
# A field with the comma after it; reading fields one after another takes one pass over the line.
FIELD_AND_COMMA = f"({_WHOLE_FIELD}),"

DIGITS = r"^[0-9]+\z"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DECIMAL_18_4 = r"^-?[0-9]+(\.[0-9]{1,4})?\z"


@dataclass(frozen=True)
class ExtractSpec:
    """Declared layout of one delivered file type: field names and types, in file order."""

    file_prefix: str
    fields: tuple[tuple[str, str], ...]  # (name, 'text' | 'bigint' | 'date' | 'decimal')

    @property
    def names(self) -> list[str]:
        return [n for n, _ in self.fields]


CUSTOMER_EXTRACT = ExtractSpec(
    "source_crm/cust_info",
    (("cst_id", "bigint"), ("cst_key", "text"), ("cst_firstname", "text"), ("cst_lastname", "text"),
     ("cst_marital_status", "text"), ("cst_gndr", "text"), ("cst_create_date", "date")),
)
PRODUCT_EXTRACT = ExtractSpec(
    "source_crm/prd_info",
    (("prd_id", "bigint"), ("prd_key", "text"), ("prd_nm", "text"), ("prd_cost", "decimal"),
     ("prd_line", "text"), ("prd_start_dt", "date"), ("prd_end_dt", "date")),
)
LOCATION_EXTRACT = ExtractSpec("source_erp/LOC_A101", (("cid", "text"), ("cntry", "text")))

EXTRACTS = (CUSTOMER_EXTRACT, PRODUCT_EXTRACT, LOCATION_EXTRACT)


def clean_line(line: Column, line_no: Column) -> Column:
    """The line without one trailing carriage return and, on line 1, a leading byte-order mark."""
    no_cr = F.regexp_replace(line, "\r\\z", "")
    return F.when(line_no == 1, F.regexp_replace(no_cr, f"^{BOM}", "")).otherwise(no_cr)


def unquote(field: Column) -> Column:
    """A raw field as text: quoted fields lose their quotes and undouble inner quotes; unquoted empty is NULL."""
    quoted = field.startswith('"')
    inner = F.regexp_replace(F.substr(field, F.lit(2), F.length(field) - 2), '""', '"')
    return F.when(quoted, inner).when(field == "", F.lit(None).cast("string")).otherwise(field)


def _typed(value: Column, kind: str) -> tuple[Column, Column]:
    """(typed value, ok) for one unquoted field; empty text counts as missing for typed fields."""
    empty = value.isNull() | (value == "")
    if kind == "bigint":
        typed = F.when(~empty, value.try_cast("bigint"))
        return typed, empty | (value.rlike(DIGITS) & typed.isNotNull())
    if kind == "date":
        typed = F.when(~empty & value.rlike(ISO_DATE), F.try_to_date(value, "yyyy-MM-dd"))
        return typed, empty | typed.isNotNull()
    if kind == "decimal":
        typed = F.when(~empty & value.rlike(DECIMAL_18_4), value.try_cast("decimal(18,4)"))
        return typed, empty | typed.isNotNull()
    return value, F.lit(True)


def parse_extract(lines: DataFrame, spec: ExtractSpec, text_limit: int = TEXT_LIMIT) -> tuple[DataFrame, DataFrame]:
    """Split delivered lines of one file type into (good typed rows, quarantined lines with a reason).

    Line 1 of each file is the header and empty lines are skipped; both appear in
    neither output. Copies of a line (same file and line number) count once.
    """
    src = lines.filter(F.col("file_name").startswith(spec.file_prefix)).dropDuplicates(["file_name", "line_no"])
    body = src.withColumn("_text", clean_line(F.col("line"), F.col("line_no"))).filter(
        (F.col("line_no") != 1) & (F.col("_text") != "")
    )
    parts = F.regexp_extract_all(F.concat("_text", F.lit(",")), F.lit(FIELD_AND_COMMA), 1)
    body = body.withColumn("_grammar", F.col("_text").rlike(LINE_GRAMMAR)).withColumn(
        "_vals", F.transform(parts, unquote)
    )
    n = len(spec.fields)
    # Type and check each field once, as its own column, so later expressions only refer to them.
    for i, (name, kind) in enumerate(spec.fields):
        v = F.get(F.col("_vals"), i)
        typed, ok = _typed(v, kind)
        body = body.withColumn(f"_v{i}", typed).withColumn(f"_ok{i}", ok).withColumn(
            f"_long{i}", F.coalesce(F.length(v) > text_limit, F.lit(False))
        )
    reason = F.when(~F.col("_grammar"), F.lit("malformed quoting")).when(
        F.size("_vals") != n, F.concat(F.lit(f"expected {n} fields, found "), F.size("_vals").cast("string"))
    )
    for i, (name, _) in enumerate(spec.fields):
        reason = reason.when(~F.col(f"_ok{i}"), F.lit(f"type of {name}")).when(F.col(f"_long{i}"), F.lit(f"length of {name}"))
    values = [F.col(f"_v{i}").alias(name) for i, (name, _) in enumerate(spec.fields)]
    judged = body.withColumn("reason", reason)
    good = judged.filter(F.col("reason").isNull()).select(
        "file_name", "line_no", *values, F.col("delivery_date").alias("_load_date")
    )
    bad = judged.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
    return good, bad


def quarantine(lines: DataFrame, specs=EXTRACTS) -> DataFrame:
    """Every delivered line any of the ingests would reject, with the first rule it breaks."""
    out = None
    for spec in specs:
        _, bad = parse_extract(lines, spec)
        out = bad if out is None else out.unionByName(bad)
    return out


# --- reference SQL (DuckDB) ----------------------------------------------------------------
# The same ingest rules over an ``extract_lines`` view, for tests. Fields are taken as
# the matches of "field followed by a comma" on the line with one comma appended.

def _ingest_sql(spec: ExtractSpec, want_good: bool) -> str:
    n = len(spec.fields)
    grammar = _LINE
    cols, checks = [], []
    for i, (name, kind) in enumerate(spec.fields, start=1):
        v = f"v[{i}]"
        if kind == "bigint":
            typed = f"CASE WHEN {v} <> '' THEN TRY_CAST({v} AS BIGINT) END"
            ok = f"({v} IS NULL OR {v} = '' OR (regexp_full_match({v}, '[0-9]+') AND TRY_CAST({v} AS BIGINT) IS NOT NULL))"
        elif kind == "date":
            typed = f"CASE WHEN {v} <> '' AND regexp_full_match({v}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({v} AS DATE) END"
            ok = f"({v} IS NULL OR {v} = '' OR ({typed}) IS NOT NULL)"
        elif kind == "decimal":
            typed = f"CASE WHEN {v} <> '' AND regexp_full_match({v}, '-?[0-9]+(\\.[0-9]{{1,4}})?') THEN TRY_CAST({v} AS DECIMAL(18,4)) END"
            ok = f"({v} IS NULL OR {v} = '' OR ({typed}) IS NOT NULL)"
        else:
            typed, ok = v, "TRUE"
        cols.append(f"{typed} AS {name}")
        checks.append(f"{ok} AND coalesce(length({v}) <= {TEXT_LIMIT}, TRUE)")
    good = f"regexp_full_match(txt, '{grammar}') AND len(v) = {n} AND " + " AND ".join(checks)
    base = f"""
WITH src AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY file_name, line_no) AS k FROM extract_lines
                            WHERE starts_with(file_name, '{spec.file_prefix}')) WHERE k = 1),
t AS (SELECT *, regexp_replace(CASE WHEN line_no = 1 THEN regexp_replace(line, '^' || chr(65279), '') ELSE line END,
                               chr(13) || '$', '') AS txt FROM src),
b AS (SELECT *, list_transform(regexp_extract_all(txt || ',', '({_FIELD}),', 1),
                               lambda f: CASE WHEN starts_with(f, '"') THEN replace(substr(f, 2, length(f) - 2), '""', '"')
                                              WHEN f = '' THEN NULL ELSE f END) AS v
      FROM t WHERE line_no <> 1 AND txt <> ''),
j AS (SELECT *, coalesce({good}, FALSE) AS good FROM b)"""
    if want_good:
        return base + f"\nSELECT file_name, line_no, {', '.join(cols)}, delivery_date AS _load_date FROM j WHERE good"
    return base + "\nSELECT file_name, line_no, line FROM j WHERE NOT good"


INGEST_CUSTOMER_EXTRACT_SQL = _ingest_sql(CUSTOMER_EXTRACT, True)
INGEST_PRODUCT_EXTRACT_SQL = _ingest_sql(PRODUCT_EXTRACT, True)
INGEST_LOCATION_EXTRACT_SQL = _ingest_sql(LOCATION_EXTRACT, True)
EXTRACT_QUARANTINE_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM ({_ingest_sql(spec, False)})" for spec in EXTRACTS
)
