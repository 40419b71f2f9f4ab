"""Data quality audits for the star schema. Each returns the offending rows or keys, and no rows for valid data."""

from functools import reduce
from operator import or_
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_start, year_month
from tillhouse.functions.money import multiply_amount, total
from tillhouse.functions.text import row_as_json
from tillhouse.operators.joins import union_all
from tillhouse.operators.ranking import top_k_rows
from tillhouse.operators.star import (
    CUSTOMER,
    ORDER,
    PRODUCT,
    REGION,
    Dimension,
    StarSchema,
    add_fact_row_counts,
)

MAX_REPORT_ROWS = 50


def value_rules() -> dict[str, Column]:
    """Return violation predicates for a line's measures, by rule name. A null discount or quantity violates no rule."""
    return {
        "bad_discounts": ~F.col("discount").between(0, 1),
        "bad_qty": ~F.col("quantity").between(1, 100),
        "sales_null_with_qty": F.isnull("sales") & F.isnotnull("quantity"),
    }


def violation_count_exprs() -> list[Column]:
    """Return aggregate expressions that count the rows violating each value rule."""
    return [
        F.count_if(condition).alias(rule) for rule, condition in value_rules().items()
    ]


def count_rule_violations(fact: DataFrame) -> DataFrame:
    """Return one row with the violation count for each value rule, using a single scan."""
    return fact.agg(*violation_count_exprs())


def find_rule_violations(fact: DataFrame) -> DataFrame:
    """Return ``(rule, offender)`` for each rule that a row violates, with the row as JSON, using a single scan."""
    violated_rules = F.array_compact(
        F.array([F.when(condition, rule) for rule, condition in value_rules().items()])
    )
    invalid_df = fact.filter(reduce(or_, value_rules().values()))
    return invalid_df.select(
        F.explode(violated_rules).alias("rule"), row_as_json().alias("offender")
    )


def find_invalid_discounts(fact: DataFrame) -> DataFrame:
    """Return the rows whose discount is outside 0..1."""
    return fact.filter(value_rules()["bad_discounts"])


def find_suspicious_quantities(
    fact: DataFrame, k: int | None = MAX_REPORT_ROWS
) -> DataFrame:
    """Return the ``k`` rows with the largest quantities among those outside 1..100."""
    return top_k_rows(
        fact.filter(value_rules()["bad_qty"]), [F.desc("quantity"), "fact_sk"], k
    )


def find_missing_sales(fact: DataFrame) -> DataFrame:
    """Return the rows that have a quantity but no sales amount."""
    return fact.filter(value_rules()["sales_null_with_qty"])


def find_duplicate_dimension_keys(star: StarSchema, dimension: Dimension) -> DataFrame:
    """Return a dimension's duplicate natural keys with their ``row_count``. Null counts as a key value."""
    counts_df = (
        star.dimensions[dimension]
        .groupBy(*dimension.natural_key)
        .agg(F.count("*").alias("row_count"))
    )
    return counts_df.filter(F.col("row_count") > 1)


def find_duplicate_natural_keys(star: StarSchema) -> DataFrame:
    """Return all duplicate product, customer and order ids. Each one causes join fan-out in the fact table."""
    return union_all(
        find_duplicate_dimension_keys(star, dimension)
        .toDF("natural_key", "row_count")
        .select(F.lit(dimension.entity).alias("dim"), "*")
        for dimension in (PRODUCT, CUSTOMER, ORDER)
    )


def find_dimension_conflicts(silver: DataFrame) -> DataFrame:
    """Return ids that would get multiple dimension rows, with their conflicting attributes and extra fact row counts.

    Use this report to repair silver. Each id's ``extra_rows`` are counted as if no other id conflicted.
    """

    def find_conflicts(dimension: Dimension) -> DataFrame:
        key_col, *attribute_cols = dimension.attributes
        variants_df = (
            silver.filter(F.isnotnull(key_col))
            .groupBy(*dimension.attributes)
            .agg(F.count("*").alias("lines"))
        )
        # Wrap each attribute in a struct so that null is compared like any other value.
        conflicting_cols = [
            F.when(F.min(F.struct(name)) != F.max(F.struct(name)), name)
            for name in attribute_cols
        ]
        summary_df = variants_df.groupBy(
            F.lit(dimension.entity).alias("dim"), F.col(key_col).alias("natural_key")
        ).agg(
            F.count("*").alias("variants"),
            F.concat_ws(",", *conflicting_cols).alias("conflicting_columns"),
            (F.sum("lines") * (F.count("*") - 1)).alias("extra_rows"),
        )
        return summary_df.filter(F.col("variants") > 1)

    return union_all(map(find_conflicts, (PRODUCT, CUSTOMER, ORDER)))


def find_duplicate_geographies(
    star: StarSchema, k: int | None = MAX_REPORT_ROWS
) -> DataFrame:
    """Return the ``k`` most duplicated locations in the region dimension."""
    return top_k_rows(
        find_duplicate_dimension_keys(star, REGION),
        [F.desc("row_count"), *REGION.natural_key],
        k,
    )


def find_orphaned_foreign_keys(star: StarSchema) -> DataFrame:
    """Return the non-null foreign keys that have no dimension row, with the number of fact rows referencing each."""
    foreign_keys_df = (
        star.fact.unpivot(
            [],
            [dimension.key for dimension in star.dimensions],
            "foreign_key",
            "missing_sk",
        )
        .filter(F.isnotnull("missing_sk"))
        .groupBy("foreign_key", "missing_sk")
        .agg(F.count("*").alias("fact_rows"))
    )
    dimension_keys_df = union_all(
        table.select(
            F.lit(dimension.key).alias("foreign_key"),
            F.col(dimension.key).alias("missing_sk"),
        )
        for dimension, table in star.dimensions.items()
    )
    return foreign_keys_df.join(
        dimension_keys_df, ["foreign_key", "missing_sk"], "left_anti"
    )


def _select_line_counts(
    df: DataFrame, silver_count: Column, fact_count: Column
) -> DataFrame:
    return df.select("order_id", silver_count.alias("cnt_s"), fact_count.alias("cnt_f"))


def reconcile_line_counts(
    silver: DataFrame,
    fact: DataFrame | None = None,
    k: int | None = MAX_REPORT_ROWS,
    how: Literal["inner", "full"] = "inner",
) -> DataFrame:
    """Return the ``k`` largest orders whose row counts differ between silver (``cnt_s``) and the fact (``cnt_f``).

    If ``fact`` is omitted, use the counts that a fact table built from ``silver`` would have. With ``how="full"``,
    orders missing entirely from one side are also reported.
    """
    if fact is None:
        counts_df = _select_line_counts(
            add_fact_row_counts(silver), F.lit(1), F.col("copies")
        )
    else:
        counts_df = _select_line_counts(silver, F.lit(1), F.lit(0)).unionByName(
            _select_line_counts(fact, F.lit(0), F.lit(1))
        )
    mismatches_df = (
        counts_df.filter(F.isnotnull("order_id"))
        .groupBy("order_id")
        .agg(F.sum("cnt_s").alias("cnt_s"), F.sum("cnt_f").alias("cnt_f"))
        .filter(F.col("cnt_s") != F.col("cnt_f"))
    )
    if how == "inner":
        mismatches_df = mismatches_df.filter(F.least("cnt_s", "cnt_f") > 0)
    return top_k_rows(mismatches_df, [F.desc("cnt_f"), "order_id"], k)


def reconcile_mart_totals(silver: DataFrame) -> DataFrame:
    """Compare monthly totals of the mart, which counts each line once, and the fact table, which may duplicate it."""
    amounts = {
        "mart_sales": F.col("sales"),
        "mart_profit": F.col("profit"),
        "fact_sales": multiply_amount("sales", "copies"),
        "fact_profit": multiply_amount("profit", "copies"),
    }
    by_month = (
        add_fact_row_counts(silver)
        .withColumns(amounts)
        .groupBy(month_start("order_date").alias("year_month"))
    )
    totals_df = by_month.agg(
        F.count("*").alias("silver_rows"),
        F.sum("copies").alias("fact_rows"),
        *(total(name).alias(name) for name in amounts),
    )
    return totals_df.withColumn("year_month", year_month("year_month"))
