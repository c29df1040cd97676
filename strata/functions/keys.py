"""Business keys: conforming ERP ids to CRM ids and splitting composite product keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Position where the numeric customer id starts in each ERP id format.
ERP_DETAIL_ID_START = 9  # 'ERPCUST-' + digits
ERP_LOCATION_ID_START = 7  # 'LOCID-' + digits
# Product keys: characters 1-5 are the category id, 7 onward the product sales key.
CATEGORY_LENGTH = 5
SALES_KEY_START = 7


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def digits_after(c, start: int) -> Column:
    """The characters from position ``start`` on (1-based), '' when the text is shorter."""
    return F.substr(_col(c), F.lit(start))


def parsed_id(c, start: int) -> Column:
    """The id from ``start`` on as a BIGINT, NULL when it is not one or more digits."""
    tail = digits_after(c, start)
    return F.when(tail.rlike(r"^[0-9]+\z"), tail.try_cast("bigint"))


def conform_id(c, start: int, what: str = "id") -> Column:
    """The id from ``start`` on as a BIGINT; NULL or anything but digits fails the job."""
    v = _col(c)
    parsed = parsed_id(v, start)
    return F.when(parsed.isNotNull(), parsed).otherwise(
        F.raise_error(F.concat(F.lit(f"cannot conform {what} "), F.coalesce(v, F.lit("NULL")))).cast("bigint")
    )


def split_key_category(c) -> Column:
    return F.substring(_col(c), 1, CATEGORY_LENGTH)


def split_key_sales(c) -> Column:
    return F.substr(_col(c), F.lit(SALES_KEY_START))
