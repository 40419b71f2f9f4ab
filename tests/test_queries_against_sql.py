"""Compare every job expressible in plain SQL with its reference query, on sample and edge-case tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.awkward_tables import write_edge_case_tables
from tests.support import assert_same_rows, run_sql
from tillhouse.queries import (
    classifiers,
    classifiers_sql,
    forecasts,
    forecasts_sql,
    gold,
    gold_sql,
    quality,
    quality_sql,
    silver,
    silver_sql,
    streams,
    streams_sql,
)

REFERENCE_SQL_BY_JOB = {
    silver.clean_sales_lines: silver_sql.CLEAN_LINES,
    silver.latest_per_order_product: silver_sql.LATEST_PER_ORDER_PRODUCT,
    silver.parse_loss_report: silver_sql.UNPARSEABLE_VALUES,
    silver.merge_change_report: silver_sql.MERGE_CHANGES,
    silver.silver_upsert: silver_sql.MERGED_LINES,
    silver.customer_lifetime_refresh: silver_sql.MERGED_LIFETIME_MART,
    silver.monthly_sales_profit: silver_sql.MONTHLY_TOTALS,
    gold.dim_customer: gold_sql.DIM_CUSTOMER,
    gold.dim_product: gold_sql.DIM_PRODUCT,
    gold.dim_region: gold_sql.DIM_REGION,
    gold.dim_order: gold_sql.DIM_ORDER,
    gold.dim_date: gold_sql.DIM_DATE,
    gold.fact_sales: gold_sql.FACT,
    gold.fact_sales_one_per_line: gold_sql.FACT_ONE_PER_LINE,
    gold.agg_monthly_region_product: gold_sql.MONTHLY_MART,
    gold.agg_customer_lifetime: gold_sql.LIFETIME_MART,
    gold.gold_build: gold_sql.INVENTORY,
    quality.gold_schema_tests: quality_sql.SCHEMA_TEST_RESULTS,
    quality.gold_audit: quality_sql.AUDIT_COUNTS,
    quality.reconcile_line_counts: quality_sql.LARGEST_FANOUT_ORDERS,
    quality.reconcile_mart_totals: quality_sql.MART_AND_FACT_TOTALS,
    quality.dimension_conflicts: quality_sql.CONFLICTING_IDS,
    quality.duplicate_natural_keys: quality_sql.DUPLICATE_NATURAL_KEYS,
    quality.duplicate_geographies: quality_sql.TOP_DUPLICATE_GEOGRAPHIES,
    quality.check_relationships: quality_sql.ORPHANED_KEYS,
    quality.invalid_discounts: quality_sql.ROWS_WITH_INVALID_DISCOUNT,
    quality.suspicious_quantities: quality_sql.LARGEST_SUSPICIOUS_QUANTITIES,
    quality.missing_sales: quality_sql.ROWS_WITHOUT_SALES,
    quality.violation_counts: quality_sql.VIOLATION_COUNTS,
    forecasts.forecast_training_frame: forecasts_sql.TRAINING_MONTHS,
    forecasts.regression_metrics: forecasts_sql.NAIVE_BASELINE_METRICS,
    classifiers.clean_for_training: classifiers_sql.CLEAN_EXTRACT,
    classifiers.profit_feature_frame: classifiers_sql.PROFIT_FEATURES,
    classifiers.classification_report: classifiers_sql.DISCOUNT_RULE_REPORT,
    streams.stream_silver_upsert: silver_sql.MERGED_LINES,
    streams.stream_monthly_mart: streams_sql.DEDUPLICATED_MONTHLY_MART,
    streams.stream_load_quality: streams_sql.COUNTS_PER_LOAD,
}


@pytest.fixture(scope="module", params=["sample", "awkward"])
def tables(request, data_dir, tmp_path_factory):
    return (
        data_dir
        if request.param == "sample"
        else write_edge_case_tables(tmp_path_factory.mktemp("awkward"))
    )


@pytest.fixture(scope="module")
def running(spark, tables):
    """Yield a future for each job. Jobs run concurrently because a single job leaves most cores idle."""

    def run_job(job):
        result_df = job(spark.newSession(), tables)
        return result_df.columns, result_df.collect()

    pool = ThreadPoolExecutor(max_workers=4)
    yield {job: pool.submit(run_job, job) for job in REFERENCE_SQL_BY_JOB}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(running, tables, job):
    columns, rows = running[job].result()
    assert rows
    assert_same_rows(rows, run_sql(tables, REFERENCE_SQL_BY_JOB[job], columns))
