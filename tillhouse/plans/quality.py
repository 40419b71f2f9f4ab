"""Test and audit the gold tables. Findings are stored and logged, but never fail the pipeline or modify the data."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import row_as_json
from tillhouse.operators.audits import (
    reconcile_line_counts,
    find_duplicate_dimension_keys,
    find_rule_violations,
    value_rules,
)
from tillhouse.operators.joins import union_all
from tillhouse.operators.star import CUSTOMER, ORDER, PRODUCT, REGION
from tillhouse.operators.validation import ColumnTests, run_column_tests
from tillhouse.plans.gold import read_gold, read_gold_star
from tillhouse.sources.warehouse import Warehouse

TEST_RESULTS_TABLE = "quality.schema_tests"
FINDINGS_TABLE = "quality.audit_findings"

GOLD_TESTS = {
    "dim_date": ColumnTests(not_null=["date_sk", "date"], unique=["date_sk", "date"]),
    "dim_customer": ColumnTests(
        not_null=["customer_sk", "customer_id"], unique=["customer_sk"]
    ),
    "dim_product": ColumnTests(
        not_null=["product_sk", "product_id"], unique=["product_sk"]
    ),
    "dim_region": ColumnTests(not_null=["region_sk"], unique=["region_sk"]),
    "dim_order": ColumnTests(
        not_null=["order_sk", "order_id"], unique=["order_sk", "order_id"]
    ),
    "fact_sales": ColumnTests(
        not_null=[
            "fact_sk",
            "order_sk",
            "customer_sk",
            "product_sk",
            "region_sk",
            "order_date",
        ],
        unique=["fact_sk"],
    ),
}

log = logging.getLogger(__name__)


def run_gold_tests(warehouse: Warehouse, label: str | None = None) -> DataFrame:
    """Run ``GOLD_TESTS``, store the results and log a warning for each failing test."""
    tables = read_gold(warehouse, *GOLD_TESTS)
    results = warehouse.replace(
        TEST_RESULTS_TABLE, run_column_tests(tables, GOLD_TESTS), label
    )
    result_rows = results.collect()
    log.info(
        "%d of %d schema tests passed",
        sum(row.passed for row in result_rows),
        len(result_rows),
    )
    for table, column, test, failures, passed in result_rows:
        if not passed:
            log.warning("%s.%s fails %s %d times", table, column, test, failures)
    return results


def audit_gold(warehouse: Warehouse, silver: DataFrame) -> DataFrame:
    """Write each audit's failing rows or keys to ``FINDINGS_TABLE`` as JSON, and return the count per audit."""
    star = read_gold_star(warehouse)
    invalid_keys = {
        "line_count_mismatch": reconcile_line_counts(
            silver, star.fact, k=None, how="full"
        ),
        "duplicate_product": find_duplicate_dimension_keys(star, PRODUCT),
        "duplicate_customer": find_duplicate_dimension_keys(star, CUSTOMER),
        "duplicate_order": find_duplicate_dimension_keys(star, ORDER),
        "duplicate_geography": find_duplicate_dimension_keys(star, REGION),
    }
    violations = [
        keys.select(F.lit(audit), row_as_json()) for audit, keys in invalid_keys.items()
    ]
    violations.append(find_rule_violations(star.fact))
    findings = warehouse.replace(
        FINDINGS_TABLE, union_all(df.toDF("audit", "offender") for df in violations)
    )

    audits = [*invalid_keys, *value_rules()]
    counts = findings.select(
        [F.count_if(F.col("audit") == audit).alias(audit) for audit in audits]
    )
    return counts.unpivot([], audits, "audit", "findings")
