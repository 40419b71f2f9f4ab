"""Read tables from a data directory, where each is a Parquet file or directory named ``<table>.parquet``."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse import schemas

# Explicit schemas avoid a schema inference job on every read.
DECLARED_SCHEMAS = {
    "bronze_lines": schemas.BRONZE_SCHEMA,
    "silver_lines": schemas.SILVER_SCHEMA,
    "star_fact": schemas.build_schema(
        ["fact_sk", *schemas.FOREIGN_KEYS, *schemas.FACT_LINE_COLUMNS]
    ),
    "star_order": schemas.build_schema(["order_sk", *schemas.ORDER_COLUMNS]),
    "star_customer": schemas.build_schema(["customer_sk", *schemas.CUSTOMER_COLUMNS]),
    "star_product": schemas.build_schema(["product_sk", *schemas.PRODUCT_COLUMNS]),
    "star_region": schemas.build_schema(["region_sk", *schemas.GEOGRAPHY_COLUMNS]),
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory, using its declared schema if it has one."""
    return spark.read.load(
        get_table_path(data_dir, name), "parquet", DECLARED_SCHEMAS.get(name)
    )


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, such as model weights.

    The result has size statistics and can be read without a Python worker.
    """
    pa_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(pa_schema.names, row)) for row in rows], pa_schema
        )
    )
