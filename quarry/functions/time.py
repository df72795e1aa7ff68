"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLIS_PER_DAY = 86_400_000


def utc_day(ts: Column) -> Column:
    """UTC calendar day of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_millis(ts) / F.lit(MILLIS_PER_DAY)).cast("int"))
