"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and run on the executors.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def quoted(name: str) -> str:
    """Back-quote a column name so dots and spaces are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def col_of(name: str) -> Column:
    """Reference a column by its exact name, dots and all."""
    return F.col(quoted(name))


def strip_space(c: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def iso_date(c: Column) -> Column:
    """Parse text written as YYYY-MM-DD, after trimming white space.

    Any other form, an impossible date, empty text or NULL gives NULL.
    """
    text = strip_space(c)
    return F.when(text.rlike(ISO_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def six_decimals(c: Column) -> Column:
    """Render a double as floor(x * 1e6 + 0.5) / 1e6 with exactly six decimals.

    The value is rounded through an integer so that no engine-specific
    double formatting (exponents, shortest repr) leaks into messages.
    """
    moved = c * F.lit(1000000.0) + F.lit(0.5)
    # From 2**53 up a double is whole already, and may not fit the integer that floor gives.
    scaled = F.when(F.abs(moved) >= F.lit(float(1 << 53)), (c * F.lit(1000000.0)).try_cast("decimal(38,0)")) \
        .otherwise(F.floor(moved).try_cast("decimal(38,0)"))
    magnitude = F.abs(scaled)
    whole = F.floor(magnitude / F.lit(1000000)).cast("decimal(38,0)")
    frac = (magnitude - whole * F.lit(1000000)).cast("decimal(38,0)")
    sign = F.when(scaled < 0, F.lit("-")).otherwise(F.lit(""))
    rendered = F.concat(sign, whole.cast("string"), F.lit("."),
                        F.lpad(frac.cast("string"), 6, "0"))
    return F.when(scaled.isNull(), c.cast("string")).otherwise(rendered)


def table_name_for(topic: str, suffix: str = "_aggregations") -> str:
    """Turn a topic into a valid table name: non-word characters become '_'."""
    return re.sub(r"[^A-Za-z0-9_]", "_", topic) + suffix
