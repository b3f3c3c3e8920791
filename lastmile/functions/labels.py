"""Ratios, percentage labels and the dashboard's two rounding rules.

All arithmetic is in double precision, in the order the dashboard uses:
divide first, then scale by 100.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio_or_null(num, den) -> Column:
    """num / den as double; NULL when den is 0 or either side is NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def safe_ratio(num, den) -> Column:
    """num / den as double; 0 when den is 0 or either side is NULL."""
    return F.coalesce(ratio_or_null(num, den), F.lit(0.0))


def percent_truncated(num, den) -> Column:
    """Whole-percent label, truncated: 2/3 -> '66%', 29/100 -> '28%', 0/0 -> '0%'."""
    pct = (ratio_or_null(num, den) * F.lit(100)).cast("long")
    return F.concat(F.coalesce(pct, F.lit(0)).cast("string"), F.lit("%"))


def percent_rounded(num, den) -> Column:
    """Percent rounded to two places, shortest text with one decimal at least.

    1/2 -> '50.0%', 1/3 -> '33.33%', 1/32 -> '3.12%' (half-even on the exact
    binary value); an undefined ratio gives '0.0%'.
    """
    pct = ratio_or_null(num, den) * F.lit(100)
    text = F.call_function("format_number", pct, F.lit("0.0#"))
    return F.concat(F.coalesce(text, F.lit("0.0")), F.lit("%"))


def round_two_places(num, den) -> Column:
    """num / den rounded to two decimals from the exact binary value; 0.0 when undefined."""
    text = F.call_function("format_number", ratio_or_null(num, den), F.lit("0.00"))
    return F.coalesce(text.cast("double"), F.lit(0.0))


def share_one_decimal(part, whole) -> Column:
    """Percentage share rounded to one decimal, halves to even; NULL when whole is 0."""
    return F.rint(ratio_or_null(part, whole) * F.lit(100) * F.lit(10)) / F.lit(10)


def row_total(*cols) -> Column:
    """Sum across a row; a NULL operand gives a NULL sum."""
    total = None
    for c in cols:
        total = _col(c) if total is None else total + _col(c)
    return total
