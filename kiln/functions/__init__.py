"""Column expressions shared by the operators. All are built-in Spark
expressions, so they run inside whole-stage code generation."""

from kiln.functions.grading import bucket_ranges, bucket_thresholds, label_flag, level_sort_key
from kiln.functions.keys import increment_key, key_number, key_prefix, next_key
from kiln.functions.metrics import (
    fractional_part,
    minutes_between,
    no_nan,
    percent,
    round_metric,
    safe_ratio,
    truncate_day,
)
from kiln.functions.text import render_text

__all__ = [
    "bucket_ranges",
    "bucket_thresholds",
    "label_flag",
    "level_sort_key",
    "increment_key",
    "key_number",
    "key_prefix",
    "next_key",
    "fractional_part",
    "minutes_between",
    "no_nan",
    "percent",
    "round_metric",
    "safe_ratio",
    "truncate_day",
    "render_text",
]
