"""Data quality tests and audits for a star schema built from ``silver_lines`` and the published ``star_*`` tables."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import audits, validation
from tillhouse.operators.star import CUSTOMER, ORDER, PRODUCT, REGION
from tillhouse.plans.quality import audit_gold, run_gold_tests
from tillhouse.queries.inputs import (
    create_gold_builder,
    read_published_fact,
    read_published_star,
    read_silver_lines,
)
from tillhouse.sources.tables import DECLARED_SCHEMAS, read_table


def gold_schema_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema and run its declared not-null and uniqueness tests."""
    builder = create_gold_builder(spark, data_dir)
    builder.star_and_calendar()
    return run_gold_tests(builder.warehouse)


def gold_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema, write each audit's findings, and return the number of findings per audit."""
    builder = create_gold_builder(spark, data_dir)
    builder.star()
    return audit_gold(builder.warehouse, builder.silver)


def reconcile_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 orders affected by join fan-out, ranked by fact row count."""
    return audits.reconcile_line_counts(read_silver_lines(spark, data_dir))


def reconcile_mart_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly mart and fact totals to show how much join fan-out inflates the fact table."""
    return audits.reconcile_mart_totals(read_silver_lines(spark, data_dir))


def dimension_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return natural keys with conflicting attributes in silver, with the affected columns and extra fact row count."""
    return audits.find_dimension_conflicts(read_silver_lines(spark, data_dir))


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a row count and a ten-row preview for each layer's table."""
    return validation.summarize_tables(
        {name: read_table(spark, data_dir, name) for name in DECLARED_SCHEMAS}
    )


def duplicate_natural_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product, customer and order IDs that appear more than once in their dimension."""
    return audits.find_duplicate_natural_keys(
        read_published_star(spark, data_dir, PRODUCT, CUSTOMER, ORDER)
    )


def duplicate_geographies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most frequently duplicated geographies in the region dimension."""
    return audits.find_duplicate_geographies(
        read_published_star(spark, data_dir, REGION)
    )


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return foreign keys in the fact table that have no matching dimension row."""
    return audits.find_orphaned_foreign_keys(read_published_star(spark, data_dir))


def invalid_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all fact rows with a discount below 0 or above 1."""
    return audits.find_invalid_discounts(read_published_fact(spark, data_dir))


def suspicious_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 fact rows with the largest out-of-range quantities."""
    return audits.find_suspicious_quantities(read_published_fact(spark, data_dir))


def missing_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all fact rows with a quantity but no sales amount."""
    return audits.find_missing_sales(read_published_fact(spark, data_dir))


def violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fact rows that violate each of the discount, quantity and sales validation rules."""
    return audits.count_rule_violations(read_published_fact(spark, data_dir))
