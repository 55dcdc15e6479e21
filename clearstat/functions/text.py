"""Column expressions for the text quirks of delivered batches (stray case, white space, numbers as text)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Offense code of murder and nonnegligent manslaughter.
HOMICIDE_CODE = "09A"


def strip_ws(c: Column) -> Column:
    """Trim white space (spaces, tabs, carriage returns, newlines) at both ends."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def norm_code(c: Column) -> Column:
    """Offense codes compare after trimming and upper-casing (' 09a' is '09A')."""
    return F.upper(strip_ws(c))


def is_homicide(c: Column) -> Column:
    return norm_code(c) == F.lit(HOMICIDE_CODE)


def whole_number(c: Column, type_name: str = "int") -> Column:
    """Text that, trimmed, is a whole number ('01' -> 1, ' 2' -> 2); anything else is null."""
    t = strip_ws(c)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast(type_name))


def qualified_key(a: Column, b: Column, sep: str = "_") -> Column:
    """a, sep and b concatenated; null when either part is null."""
    return F.concat(a, F.lit(sep), b)


def display_name(cols: list[Column], sep: str = " | ") -> Column:
    """Non-null parts joined by ``sep``; null when every part is null."""
    present = [c.isNotNull() for c in cols]
    any_present = present[0]
    for flag in present[1:]:
        any_present = any_present | flag
    return F.when(any_present, F.concat_ws(sep, *cols))


def percent_text(p: Column, digits: int = 2) -> Column:
    """Probability as percent text: 0.55 -> '55.0%'."""
    return F.concat(F.round(p * 100, digits).cast("double").cast("string"), F.lit("%"))
