"""Tests for the star schema, marts and audits, using small synthetic datasets."""

import json
from datetime import date

import pytest

from tests.support import (
    NO_BROADCAST,
    assert_same_rows,
    make_df,
    reopen_warehouse,
    make_silver_df,
    stopping_at,
)
from tillhouse.operators import audits, marts, star
from tillhouse.operators.validation import (
    ColumnTests,
    run_column_tests,
    summarize_tables,
)
from tillhouse.plans.gold import GoldBuilder, gold, gold_inventory, read_gold_star
from tillhouse.plans.quality import FINDINGS_TABLE, audit_gold
from tillhouse.queries.gold import dim_customer
from tillhouse.queries.inputs import WAREHOUSE_SETTING
from tillhouse.session import session_settings
from tillhouse.sources.tables import create_local_dataframe

DEFAULT_LOCATION = {"country": "N", "region": "West", "state": "S", "city": "C"}


@pytest.fixture
def ambiguous_lines(spark):
    """Silver rows covering a product with two names, a location with null and empty postal codes, and an unmatched row."""
    common_fields = DEFAULT_LOCATION | {"order_id": "o", "product_id": "p"}
    return make_silver_df(
        spark,
        common_fields | {"row_id": 1, "product_name": "a", "sales": 0.1},
        common_fields
        | {"row_id": 2, "product_name": "b", "postal_code": "", "discount": 2.0},
        {"row_id": None},
    )


@pytest.mark.parametrize(
    "join_settings", [{}, NO_BROADCAST], ids=["broadcast", "shuffle"]
)
def test_duplicate_natural_keys_fan_out_unless_one_per_line(
    spark, warehouse, ambiguous_lines, join_settings
):
    with session_settings(spark, join_settings):
        star_schema = GoldBuilder(warehouse, ambiguous_lines).star()
        one_per_line_df = star.fact_sales(
            ambiguous_lines, star_schema.dimensions, one_per_line=True
        )
        keys = ("row_id", "product_sk", "region_sk")
        combinations = [
            (row_id, product, region)
            for row_id in (1, 2)
            for product in (1, 2)
            for region in (1, 2)
        ]
        assert_same_rows(
            star_schema.fact.select(*keys), [*combinations, (None, None, None)]
        )
        assert_same_rows(
            one_per_line_df.select(*keys), [(1, 1, 1), (2, 1, 1), (None, None, None)]
        )
        assert_same_rows(
            star.add_fact_row_counts(ambiguous_lines).select("row_id", "copies"),
            [(1, 4), (2, 4), (None, 1)],
        )


def test_surrogate_keys_break_fingerprint_ties_with_nulls_first(spark):
    silver_df = make_silver_df(
        spark, {"product_id": "x"}, {"category": "x"}, {"product_name": "x"}
    )
    expected = [
        (1, None, None, None, "x"),
        (2, None, "x", None, None),
        (3, "x", None, None, None),
    ]
    assert_same_rows(star.build_dimension(silver_df, star.PRODUCT), expected)


def test_dim_date_spans_order_dates_and_ignores_ship_dates(spark):
    shipped_late = {"order_date": date(2024, 2, 28), "ship_date": date(2030, 1, 1)}
    silver_df = make_silver_df(spark, shipped_late, {"order_date": date(2024, 3, 1)})
    assert sorted(row.date.day for row in star.dim_date(silver_df).collect()) == [
        1,
        28,
        29,
    ]


def test_rebuild_from_empty_input_overwrites_all_tables(
    spark, warehouse, ambiguous_lines
):
    GoldBuilder(warehouse, ambiguous_lines).everything()
    assert warehouse.read(gold("v_fact_sales")).count() == 9
    GoldBuilder(warehouse, make_silver_df(spark)).everything()
    stats = {
        row.object_name: (row.row_count, row.max_key)
        for row in gold_inventory(warehouse).collect()
    }
    assert stats.pop("dim_date") == stats.pop("v_dim_date") == (2191, 2191)
    assert list(stats.values()) == [(0, None)] * 12


def test_build_interrupted_before_fact_write_preserves_previous_star_schema(
    spark, warehouse
):
    rows = [{"row_id": row_id, "customer_id": str(row_id)} for row_id in range(30)]
    GoldBuilder(warehouse, make_silver_df(spark, *rows[:10])).everything()
    with stopping_at(gold("fact_sales")):
        GoldBuilder(warehouse, make_silver_df(spark, *rows)).everything()
    current_star = read_gold_star(reopen_warehouse(warehouse))
    fact_dim_pairs = [(current_star.fact, current_star.dimensions[star.CUSTOMER])]
    for prefix in ("", "v_"):
        identifiers = (
            warehouse.identifier(gold(prefix + name))
            for name in ("fact_sales", "dim_customer")
        )
        fact_dim_pairs.append(tuple(map(spark.table, identifiers)))
    for fact_df, customers_df in fact_dim_pairs:
        joined_df = fact_df.join(customers_df, "customer_sk").select(
            "row_id", "customer_id"
        )
        assert_same_rows(joined_df, [(row_id, str(row_id)) for row_id in range(10)])


def test_named_job_overwrites_table_in_configured_warehouse(spark, data_dir, tmp_path):
    with session_settings(spark, {WAREHOUSE_SETTING: str(tmp_path)}):
        first_df = dim_customer(spark, data_dir)
        second_df = dim_customer(spark, data_dir)
    assert_same_rows(spark.table("gold.dim_customer"), first_df)
    assert (
        spark.table("gold.dim_customer").inputFiles()
        == second_df.inputFiles()
        != first_df.inputFiles()
    )


def test_audit_returns_counts_and_stores_failing_rows(warehouse, ambiguous_lines):
    GoldBuilder(warehouse, ambiguous_lines).star()
    counts = {
        audit: count
        for audit, count in audit_gold(warehouse, ambiguous_lines).collect()
        if count
    }
    assert counts == {
        "line_count_mismatch": 1,
        "duplicate_product": 1,
        "bad_discounts": 4,
    }
    findings = {
        audit: json.loads(row_json)
        for audit, row_json in warehouse.read(FINDINGS_TABLE).collect()
    }
    assert findings["line_count_mismatch"] == {"order_id": "o", "cnt_s": 2, "cnt_f": 8}
    assert findings["bad_discounts"]["row_id"] == 2


def test_reconciliation_detects_missing_orders_only_with_full_outer_join(spark):
    silver_df = make_silver_df(
        spark, {"order_id": "lost"}, {"order_id": "doubled"}, {"order_id": "fine"}, {}
    )
    fact_df = make_silver_df(
        spark, {"order_id": "doubled"}, {"order_id": "doubled"}, {"order_id": "fine"}
    )
    assert audits.reconcile_line_counts(silver_df, fact_df).collect() == [
        ("doubled", 1, 2)
    ]
    assert audits.reconcile_line_counts(silver_df, fact_df, how="full").collect() == [
        ("doubled", 1, 2),
        ("lost", 1, 0),
    ]


def test_customer_lifetime_rounds_half_away_from_zero(spark):
    silver_df = make_silver_df(
        spark,
        {"customer_id": "cents", "sales": 1.0, "profit": -1.005},
        {"customer_id": "cents", "sales": 0.005},
        {"customer_id": "margin", "sales": 14.0, "profit": 0.0035},
        {"customer_id": "free", "sales": 0.0, "profit": 1.0},
    )
    assert_same_rows(
        marts.agg_customer_lifetime(silver_df).select(
            "customer_id", "orders", "units", "sales", "profit", "margin_pct"
        ),
        [
            ("cents", 0, None, 1.01, -1.01, -1.0),
            ("margin", 0, None, 14.0, 0.0, 0.0003),
            ("free", 0, None, 0.0, 1.0, None),
        ],
    )


def test_monthly_sales_profit_limits_to_earliest_months(spark):
    silver_df = make_silver_df(
        spark, {"order_ym": "2024-02"}, {"order_ym": "2024-01"}, {}
    )
    assert [
        row.order_ym
        for row in marts.monthly_sales_profit(silver_df, months=2).collect()
    ] == [None, "2024-01"]


def test_value_rules_accept_boundary_values_and_nulls(spark):
    schema = "discount double, quantity int, sales double"
    valid_df = create_local_dataframe(
        spark, [(0.0, 1, 0.0), (1.0, 100, 1.0), (None, None, None)], schema
    )
    invalid_df = create_local_dataframe(
        spark, [(-0.1, 0, None), (1.1, 101, 1.0)], schema
    )
    assert (
        audits.count_rule_violations(valid_df).first()
        == audits.count_rule_violations(valid_df.limit(0)).first()
        == (0, 0, 0)
    )
    assert audits.count_rule_violations(invalid_df).first() == (2, 2, 1)


def test_column_tests_count_null_rows_and_duplicate_values(spark):
    df = create_local_dataframe(
        spark, [(None,), (None,), ("",), ("a",), ("a",), ("a",), ("A",)], "code string"
    )
    results_df = run_column_tests(
        {"t": df}, {"t": ColumnTests(not_null=["code"], unique=["code"])}
    )
    assert_same_rows(
        results_df,
        [("t", "code", "not_null", 2, False), ("t", "code", "unique", 1, False)],
    )


def test_summarize_tables_returns_row_counts_and_previews_with_nulls(spark):
    tables = {
        "long": spark.range(25),
        "blank": make_df(spark, "a int", [{}]),
        "empty": spark.range(0),
    }
    summaries = {
        name: (row_count, preview)
        for name, row_count, preview in summarize_tables(tables).collect()
    }
    assert (summaries["blank"], summaries["empty"]) == ((1, ['{"a":null}']), (0, []))
    assert (
        summaries["long"][0] == 25
        and len({json.loads(row)["id"] for row in summaries["long"][1]}) == 10
    )
