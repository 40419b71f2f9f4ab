"""Tests for dashboard tables on a small synthetic star schema, and for sketch estimates against exact values."""

from datetime import date

import pytest

from tests.support import make_silver_df
from tillhouse.operators import sketches
from tillhouse.operators.star import CUSTOMER, PRODUCT, REGION, StarSchema
from tillhouse.sources.tables import create_local_dataframe

CUSTOMERS_SCHEMA = (
    "customer_sk bigint, customer_id string, customer_name string, segment string"
)
FACT_SCHEMA = "customer_sk bigint, product_sk bigint, region_sk bigint, order_date date, sales double, profit double"


def make_star_schema(spark, *fact_rows):
    customers = [
        (1, "a", "Zed", "Home"),
        (2, "a", "Abe", "Trade"),
        (3, "b", None, "Office"),
        (4, None, "X", None),
    ]
    dimensions = {
        CUSTOMER: create_local_dataframe(spark, customers, CUSTOMERS_SCHEMA),
        PRODUCT: create_local_dataframe(
            spark, [(1, "Tools"), (2, "Toys")], "product_sk bigint, category string"
        ),
        REGION: create_local_dataframe(
            spark, [(1, "West"), (2, "west ")], "region_sk bigint, region string"
        ),
    }
    return StarSchema(create_local_dataframe(spark, fact_rows, FACT_SCHEMA), dimensions)


def test_sketches_count_empty_ids_and_ignore_nulls(spark):
    lines_df = make_silver_df(
        spark, {"region": "West", "order_id": ""}, {"order_id": ""}
    )
    kpis_df = sketches.estimate_distinct_kpis(
        sketches.build_month_region_sketches(lines_df)
    )
    assert kpis_df.filter("level = 'all'").collect() == [("all", None, None, 2, 1, 0)]
