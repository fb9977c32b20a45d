"""Text normalisation."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_spaces(col) -> Column:
    """Strip leading and trailing U+0020 spaces only; tabs stay and a blank becomes ''."""
    return F.trim(col)


def title_words(col) -> Column:
    """Upper-case the first character of each space-separated word and lower-case the rest."""
    return F.initcap(col)


def lower_text(col) -> Column:
    return F.lower(col)
