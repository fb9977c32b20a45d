"""Strict parsing of the date and time texts found in the exports.

A format reads a text only when it matches the whole text, with two-digit
day, month, hour, minute and second fields and a real calendar date. The
first format that reads a text decides its value, so the separator settles
an ambiguous date: 03/04/2024 is 3 April and 03-04-2024 is 4 March.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Registration-date layouts, in the order they are tried.
DATE_FORMATS = ("yyyy-MM-dd", "dd/MM/yyyy", "MM-dd-yyyy", "yyyy/MM/dd", "dd.MM.yyyy")

# Order-time layouts, in the order they are tried, after capital T becomes a space.
TIMESTAMP_FORMATS = ("yyyy-MM-dd HH:mm:ss", "MM-dd-yyyy HH:mm:ss", "dd/MM/yyyy HH:mm", "yyyy/MM/dd HH:mm:ss")

_FIELD_WIDTH = {"yyyy": 4, "MM": 2, "dd": 2, "HH": 2, "mm": 2, "ss": 2}


def format_regex(fmt: str) -> str:
    """Anchored regular expression for the exact shape of a format."""
    out, i = [], 0
    while i < len(fmt):
        for field, width in _FIELD_WIDTH.items():
            if fmt.startswith(field, i):
                out.append(r"[0-9]{%d}" % width)
                i += len(field)
                break
        else:
            out.append(re.escape(fmt[i]))
            i += 1
    return "^" + "".join(out) + "$"


def _read(col: Column, fmt: str) -> Column:
    return F.when(col.rlike(format_regex(fmt)), F.try_to_timestamp(col, F.lit(fmt)))


def parse_date(col, formats=DATE_FORMATS) -> Column:
    """First format that reads the text, as a date; null when none does."""
    col = F.col(col) if isinstance(col, str) else col
    return F.coalesce(*[_read(col, f) for f in formats]).cast("date")


def to_order_time_text(col) -> Column:
    """Replace every capital T by a space, as order times are written with either."""
    col = F.col(col) if isinstance(col, str) else col
    return F.translate(col, "T", " ")


def parse_timestamp(col, formats=TIMESTAMP_FORMATS) -> Column:
    """First format that reads the text, as a timestamp; null when none does."""
    col = F.col(col) if isinstance(col, str) else col
    return F.coalesce(*[_read(col, f) for f in formats])


def first_matching_format(col, formats) -> Column:
    """Name of the first format that reads the text, 'unparsed' if none, 'null' for null."""
    col = F.col(col) if isinstance(col, str) else col
    expr = F.when(col.isNull(), F.lit("null"))
    for fmt in formats:
        expr = expr.when(_read(col, fmt).isNotNull(), F.lit(fmt))
    return expr.otherwise(F.lit("unparsed"))
