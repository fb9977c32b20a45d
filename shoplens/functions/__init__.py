"""Column expressions shared by the jobs; all are built-in Spark functions."""

from shoplens.functions.dates import (
    DATE_FORMATS,
    TIMESTAMP_FORMATS,
    first_matching_format,
    parse_date,
    parse_timestamp,
    to_order_time_text,
)
from shoplens.functions.text import lower_text, title_words, trim_spaces
from shoplens.functions.money import line_amount, year_month

__all__ = [
    "DATE_FORMATS",
    "TIMESTAMP_FORMATS",
    "first_matching_format",
    "parse_date",
    "parse_timestamp",
    "to_order_time_text",
    "lower_text",
    "title_words",
    "trim_spaces",
    "line_amount",
    "year_month",
]
