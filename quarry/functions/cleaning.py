"""Column helpers for cleaning text fields as they arrive from shop extracts and feeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four sales channels a transaction can carry, in their canonical spelling.
CHANNELS = ["e-Shop", "MBR", "Flagship store", "TeleShop"]

# Leading and trailing spaces and tabs (``trim`` alone leaves tabs).
_OUTER_BLANKS = r"^[ \t]+|[ \t]+$"


def strip_blanks(c: Column) -> Column:
    """Remove leading and trailing spaces and tabs."""
    return F.regexp_replace(c, _OUTER_BLANKS, "")


def clean_label(c: Column, levels: list[str]) -> Column:
    """Map free text to one of ``levels`` ignoring case and outer blanks, else null."""
    low = F.lower(strip_blanks(c))
    return reduce(
        lambda acc, lvl: acc.when(low == F.lit(lvl.lower()), F.lit(lvl)),
        levels[1:],
        F.when(low == F.lit(levels[0].lower()), F.lit(levels[0])),
    )


def clean_channel(c: Column) -> Column:
    """Canonical sales channel of a raw ``store_type`` value, null when unknown."""
    return clean_label(c, CHANNELS)


# Date layouts seen in sale-day text: day first with dashes or slashes, or ISO.
DATE_LAYOUTS = [
    (r"^\d{2}-\d{2}-\d{4}$", "dd-MM-yyyy"),
    (r"^\d{2}/\d{2}/\d{4}$", "dd/MM/yyyy"),
    (r"^\d{4}-\d{2}-\d{2}$", "yyyy-MM-dd"),
]


def parse_mixed_date(c: Column, layouts=DATE_LAYOUTS) -> Column:
    """Read text dates in any of ``layouts``; other text and impossible days give null."""
    out = None
    for pattern, fmt in layouts:
        branch = F.try_to_date(c, fmt)
        out = (F.when(c.rlike(pattern), branch) if out is None
               else out.when(c.rlike(pattern), branch))
    return out


def parse_day_first_date(c: Column) -> Column:
    """Read ``dd-MM-yyyy`` text; anything else gives null."""
    return parse_mixed_date(c, DATE_LAYOUTS[:1])


def minutes_played(c: Column) -> Column:
    """Minutes from ``mm:ss`` or ``mm`` text; null, empty and non-numbers give 0."""
    t = F.trim(c)
    mm = F.split_part(t, F.lit(":"), F.lit(1)).try_cast("double")
    ss = F.split_part(t, F.lit(":"), F.lit(2)).try_cast("double")
    value = F.when(t.rlike(r"^\d+:\d{1,2}$"), mm + ss / 60.0).when(t.rlike(r"^\d+$"), mm)
    return F.coalesce(value, F.lit(0.0))


def null_if_blank(c: Column, sentinels: tuple[str, ...] = ("",)) -> Column:
    """Turn sentinel text (empty, ``NA`` ...) into null."""
    return F.when(c.isin(*sentinels), F.lit(None)).otherwise(c)
