"""Line amounts and calendar keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplens.schemas import AMOUNT


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_amount(quantity="quantity", unit_price="unit_price") -> Column:
    """quantity x unit_price exactly: no rounding, tax or discount."""
    return (_col(quantity) * _col(unit_price)).cast(AMOUNT)


def year_month(ts="order_date") -> list[Column]:
    """Calendar year and month of a timestamp, in the session (UTC) time zone."""
    return [F.year(_col(ts)).alias("year"), F.month(_col(ts)).alias("month")]
