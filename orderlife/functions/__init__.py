"""Reusable Column expressions: title case, exact percentages and means."""

from orderlife.functions.expressions import (
    count_true,
    mean_2dp,
    mean_money,
    mean_whole,
    month_offset,
    pct,
    ratio,
    round_whole,
    title_case,
)

__all__ = [
    "count_true",
    "mean_2dp",
    "mean_money",
    "mean_whole",
    "month_offset",
    "pct",
    "ratio",
    "round_whole",
    "title_case",
]
