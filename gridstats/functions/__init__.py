"""Column expressions shared by the jobs; all are built-in Spark expressions."""

from gridstats.functions.timeparse import (
    READING_TIME_PATTERN,
    hour_of_day,
    hours_in_month,
    month_start,
    parse_reading_time,
    year_of,
    year_month_label,
    year_start,
)
from gridstats.functions.measures import (
    exact_mean,
    mean_from_parts,
    mean_parts,
    mean_sql,
    rounded_mean,
    rounded_mean_sql,
)

__all__ = [
    "READING_TIME_PATTERN",
    "exact_mean",
    "mean_from_parts",
    "mean_parts",
    "mean_sql",
    "hour_of_day",
    "hours_in_month",
    "month_start",
    "parse_reading_time",
    "rounded_mean",
    "rounded_mean_sql",
    "year_month_label",
    "year_of",
    "year_start",
]
