"""Column expressions shared by every job.

All of them are Spark built-ins composed into Column trees. Rounding is exact: percentages and means are
computed on integers (counts, cents) and rounded half away from zero, never
through a double or Spark's decimal ``avg`` (which rounds twice).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word starts after any character that is neither a letter nor a digit.
_WORD_BREAK = r"(?<=[^\p{L}\p{N}])"


def title_case(col: Column | str) -> Column:
    """Trim spaces, lower every letter and capitalise each word start.

    A word starts at the beginning of the value or after a character that is
    neither a letter nor a digit, so ``paid_search`` becomes ``Paid_Search`` and
    ``non-binary`` becomes ``Non-Binary``. NULL stays NULL, '' stays ''.
    """
    c = F.col(col) if isinstance(col, str) else col
    pieces = F.split(F.trim(c), _WORD_BREAK)
    return F.array_join(F.transform(pieces, lambda p: F.initcap(p)), "")


def floor_div(num: Column, den: Column | int) -> Column:
    """Exact ``floor(num / den)`` for integers or integral decimals and ``den`` > 0.

    ``num - pmod(num, den)`` is an exact multiple of ``den``, so the division
    below is exact; a plain decimal division would round at 6 places first.
    """
    den_c = den if isinstance(den, Column) else F.lit(den)
    num_d = num.cast("decimal(38,0)")
    den_d = den_c.cast("decimal(38,0)")
    return ((num_d - F.pmod(num_d, den_d)) / den_d).cast("decimal(38,0)")


def _div_half_up(num: Column, den: Column) -> Column:
    """Integer ``num / den`` rounded half away from zero; NULL when ``den`` is 0."""
    size = F.abs(den)
    q = floor_div(F.abs(num) * 2 + size, size * 2)
    return F.when(den != 0, F.when((num < 0) != (den < 0), -q).otherwise(q))


def pct(part: Column, whole: Column) -> Column:
    """100 * part / whole as decimal(5,2), exact and rounded half up; NULL if whole is 0."""
    part_d = part.cast("decimal(38,0)")
    whole_d = whole.cast("decimal(38,0)")
    hundredths = _div_half_up(part_d * 10000, whole_d)
    return (hundredths.cast("decimal(38,0)") / F.lit(100)).cast("decimal(5,2)")


def ratio(num: Column, den: Column, scale: int = 2, precision: int = 12, in_scale: int = 2) -> Column:
    """``num / den`` for decimals with ``in_scale`` places, exact, rounded half away from zero to ``scale`` places."""
    num_scaled = (num * F.lit(10**in_scale)).cast("decimal(38,0)")
    den_scaled = (den * F.lit(10**in_scale)).cast("decimal(38,0)")
    units = _div_half_up(num_scaled * F.lit(10 ** scale), den_scaled)
    return (units.cast("decimal(38,0)") / F.lit(10 ** scale)).cast(f"decimal({precision},{scale})")


def mean_money(total: Column, count: Column) -> Column:
    """Exact mean of a money sum (2 places) over ``count`` values, as decimal(22,2).

    ``total`` is the plain ``F.sum`` of a decimal column; the mean is taken in
    cents so it is rounded exactly once. NULL when ``count`` is 0.
    """
    cents = (total * 100).cast("decimal(38,0)")
    q = _div_half_up(cents, count.cast("decimal(38,0)"))
    return (q.cast("decimal(38,0)") / F.lit(100)).cast("decimal(22,2)")


def mean_whole(total: Column, count: Column) -> Column:
    """Exact mean of an integer sum rounded half away from zero to a whole number (bigint)."""
    return _div_half_up(total.cast("decimal(38,0)"), count.cast("decimal(38,0)")).cast("bigint")


def mean_2dp(total: Column, count: Column, precision: int = 12) -> Column:
    """Exact mean of an integer sum rounded half away from zero to 2 places."""
    q = _div_half_up(total.cast("decimal(38,0)") * 100, count.cast("decimal(38,0)"))
    return (q.cast("decimal(38,0)") / F.lit(100)).cast(f"decimal({precision},2)")


def round_whole(value: Column, precision: int = 22) -> Column:
    """Round a decimal half away from zero to 0 places (Spark's ``round`` is HALF_UP)."""
    return F.round(value, 0).cast(f"decimal({precision},0)")


def month_offset(later: Column, earlier: Column) -> Column:
    """Calendar-month difference: 31 January then 1 February is 1."""
    return (F.year(later) - F.year(earlier)) * 12 + (F.month(later) - F.month(earlier))


def count_true(cond: Column) -> Column:
    """Number of rows where ``cond`` is true, 0 on an empty group."""
    return F.coalesce(F.count_if(cond), F.lit(0)).cast("bigint")
