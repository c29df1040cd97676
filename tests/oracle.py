"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb

SOURCE_VIEWS = ["crm_cust_info", "crm_prd_info", "crm_sales_details", "erp_cust_az12", "erp_loc_a101",
                "erp_px_cat_g1v2", "extract_lines"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, source_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SOURCE_VIEWS:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 4) if abs(v) < 10**14 else str(v.normalize())
    if isinstance(v, dt.datetime):
        return v.date() if v.time() == dt.time() else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def compare(spark_df, sql: str, source_dir: str, ignore: tuple[str, ...] = ()) -> None:
    """Assert that the Spark result and the SQL give the same multiset of rows on the SQL's columns."""
    want_cols, want_rows = duckdb_rows(sql, source_dir)
    cols = [c for c in want_cols if c not in ignore]
    missing = [c for c in cols if c not in spark_df.columns]
    assert not missing, f"Spark result lacks {missing}"
    got = Counter(tuple(_norm(r[c]) for c in cols) for r in spark_df.select(*cols).collect())
    pos = [want_cols.index(c) for c in cols]
    want = Counter(tuple(_norm(r[i]) for i in pos) for r in want_rows)
    if got != want:
        extra = list((got - want).items())[:5]
        lacking = list((want - got).items())[:5]
        raise AssertionError(
            f"rows differ on {cols}: {sum((got - want).values())} extra, {sum((want - got).values())} missing\n"
            f"extra: {extra}\nmissing: {lacking}"
        )
