"""Dates written as ``YYYYMMDD`` integers, and the order-date repair rule."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REPAIR_DAYS = 7


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_eight_digits(c) -> Column:
    """True when the integer, written in decimal, is exactly eight digits (NULL for NULL)."""
    return _col(c).between(10_000_000, 99_999_999)


def try_int_to_date(c) -> Column:
    """Read an integer as ``yyyyMMdd``; NULL for anything that is no real date, such as 20230230.

    The date is put together from numbers, which is faster than parsing text, and the expression is
    short and holds it once. Queries put several of them into one generated method, which the JVM only
    compiles up to a certain size and runs many times slower beyond it.
    """
    v, zero = _col(c), F.lit(0)
    midnight = F.try_make_timestamp_ntz((v / 10_000).cast("int"), (v / 100).cast("int") % 100, v % 100, zero, zero, zero)
    return F.when(is_eight_digits(v), midnight.cast("date"))


def int_to_date(c, name: str = "date") -> Column:
    """Read an integer as ``yyyyMMdd``. NULL stays NULL; anything that is no real date fails the job.

    The failure is part of the value, so it cannot be optimized away while the column is used,
    and it does not depend on the session's ANSI setting.
    """
    v = _col(c)
    failure = F.raise_error(F.concat(F.lit(f"invalid {name} "), v.cast("string"))).cast("date")
    return F.when(v.isNotNull(), F.coalesce(try_int_to_date(v), failure))


def bad_sales_date(order_int, ship_int, due_int) -> Column:
    """Whether a sales line has a date that neither stands for one nor gets repaired."""
    unreal = [_col(c).isNotNull() & try_int_to_date(c).isNull() for c in (ship_int, due_int)]
    return unreal[0] | unreal[1] | F.coalesce(is_eight_digits(order_int) & try_int_to_date(order_int).isNull(), F.lit(False))


def repair_order_date(order_int, ship_date, days: int = REPAIR_DAYS) -> Column:
    """An eight-digit order date is parsed (and must be real); anything else becomes ship date minus ``days``."""
    o = _col(order_int)
    return F.when(F.coalesce(is_eight_digits(o), F.lit(False)), int_to_date(o, "order date")).otherwise(
        F.date_sub(_col(ship_date), days)
    )
