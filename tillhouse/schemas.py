"""Order line schemas and table names for each layer, and column definitions for the star schema."""

from collections.abc import Iterable

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

BRONZE_TABLE = "bronze.sales_lines"
SILVER_TABLE = "silver.sales_lines"

# Source columns in file order, mapped to their data types after cleaning.
SOURCE_TYPES = {
    "row_id": LongType(),
    "order_id": StringType(),
    "order_date": DateType(),
    "ship_date": DateType(),
    "ship_mode": StringType(),
    "customer_id": StringType(),
    "customer_name": StringType(),
    "segment": StringType(),
    "country": StringType(),
    "city": StringType(),
    "state": StringType(),
    "postal_code": StringType(),
    "region": StringType(),
    "product_id": StringType(),
    "category": StringType(),
    "sub_category": StringType(),
    "product_name": StringType(),
    "sales": DoubleType(),
    "quantity": IntegerType(),
    "discount": DoubleType(),
    "profit": DoubleType(),
}
DERIVED_TYPES = {
    "order_year": IntegerType(),
    "order_month": IntegerType(),
    "order_ym": StringType(),
    "ship_days": IntegerType(),
}

SOURCE_COLUMNS = tuple(SOURCE_TYPES)
LINE_VALUE_COLUMNS = tuple(name for name in SOURCE_COLUMNS if name != "row_id")
SILVER_COLUMNS = (*SOURCE_TYPES, *DERIVED_TYPES)

ORDER_COLUMNS = ("order_id", "order_date", "ship_date", "ship_mode")
CUSTOMER_COLUMNS = ("customer_id", "customer_name", "segment")
PRODUCT_COLUMNS = ("product_id", "category", "sub_category", "product_name")
GEOGRAPHY_COLUMNS = ("country", "region", "state", "city", "postal_code")
FOREIGN_KEYS = ("order_sk", "customer_sk", "product_sk", "region_sk")
FACT_LINE_COLUMNS = (
    "row_id",
    "order_id",
    "order_date",
    "order_year",
    "order_month",
    "order_ym",
    "ship_date",
    "ship_days",
    "sales",
    "quantity",
    "discount",
    "profit",
)


def build_schema(columns: Iterable[str]) -> StructType:
    """Build a schema from the names of order line columns and surrogate keys (``*_sk``)."""
    types = SOURCE_TYPES | DERIVED_TYPES
    return StructType(
        [
            StructField(name, LongType() if name.endswith("_sk") else types[name])
            for name in columns
        ]
    )


SOURCE_SCHEMA = build_schema(SOURCE_COLUMNS)
EXTRACT_SCHEMA = StructType([*SOURCE_SCHEMA, StructField("remarks", StringType())])
SILVER_SCHEMA = build_schema(SILVER_COLUMNS)
BRONZE_SCHEMA = StructType(
    [
        StructField("row_id", LongType()),
        *(StructField(name, StringType()) for name in LINE_VALUE_COLUMNS),
        StructField("load_date", DateType()),
    ]
)
