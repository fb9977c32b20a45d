"""Declared schemas of the raw exports and of the stored datasets."""

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(12, 2)
AMOUNT = DecimalType(38, 2)


def _schema(*fields) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


RAW_CUSTOMERS = _schema(
    ("customer_id", LongType()),
    ("first_name", StringType()),
    ("last_name", StringType()),
    ("email", StringType()),
    ("country", StringType()),
    ("registration_date", StringType()),
)

RAW_ORDERS = _schema(
    ("order_id", LongType()),
    ("customer_id", LongType()),
    ("order_date", StringType()),
    ("status", StringType()),
    ("total_amount", MONEY),
)

RAW_ORDER_ITEMS = _schema(
    ("order_id", LongType()),
    ("product_id", LongType()),
    ("quantity", LongType()),
    ("unit_price", MONEY),
)

RAW_PRODUCTS = _schema(
    ("product_id", LongType()),
    ("product_name", StringType()),
    ("price", MONEY),
)

EDGES = _schema(("customer_id", LongType()), ("product_id", LongType()))

RAW_TABLES = {
    "raw_customers": RAW_CUSTOMERS,
    "raw_orders": RAW_ORDERS,
    "raw_order_items": RAW_ORDER_ITEMS,
    "raw_products": RAW_PRODUCTS,
    "loaded_edges": EDGES,
}

CLEAN_CUSTOMERS = _schema(
    ("customer_id", LongType()),
    ("first_name", StringType()),
    ("last_name", StringType()),
    ("email", StringType()),
    ("country", StringType()),
    ("registration_date", DateType()),
)

CLEAN_ORDERS = _schema(
    ("order_id", LongType()),
    ("customer_id", LongType()),
    ("status", StringType()),
    ("total_amount", MONEY),
    ("order_date", TimestampType()),
)

ITEM = _schema(
    ("product_id", LongType()),
    ("product_name", StringType()),
    ("quantity", LongType()),
    ("unit_price", MONEY),
    ("revenue", AMOUNT),
)

DOCUMENT_CUSTOMER = _schema(
    ("customer_id", LongType()),
    ("first_name", StringType()),
    ("last_name", StringType()),
    ("email", StringType()),
    ("country", StringType()),
)

ORDER_DOCUMENT = _schema(
    ("order_id", LongType()),
    ("order_date", TimestampType()),
    ("status", StringType()),
    ("items", ArrayType(ITEM, True)),
    ("total_revenue", AMOUNT),
    ("customer", DOCUMENT_CUSTOMER),
)
