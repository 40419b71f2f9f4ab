"""Restartable end-to-end warehouse refresh: landing files, bronze, silver, gold and data quality tests."""

from tillhouse.plans.gold import GoldBuilder
from tillhouse.plans.quality import TEST_RESULTS_TABLE, run_gold_tests
from tillhouse.plans.silver import silver_state, upsert_silver
from tillhouse.schemas import SILVER_TABLE
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.ingest import ingest_landing_folder


def refresh_warehouse(warehouse: Warehouse, landing_folder: str) -> None:
    """Refresh every layer from the CSV files in ``landing_folder``.

    Each table is labelled with the state of its input and is rebuilt only if that state has changed.
    An interrupted run therefore resumes at the first unfinished table, and a run with no new files rewrites nothing.
    """
    # Bronze is append-only, so its row count identifies its state.
    bronze_state = f"bronze-{ingest_landing_folder(warehouse, landing_folder).count()}"
    if warehouse.label(SILVER_TABLE) != bronze_state:
        # Every run reprocesses all of bronze, so the row with a null ID must replace the one from the previous run.
        upsert_silver(warehouse, bronze_state, nulls_match=True)

    label = silver_state(warehouse)
    GoldBuilder(warehouse, warehouse.read(SILVER_TABLE), label).everything()
    if warehouse.label(TEST_RESULTS_TABLE) != label:
        run_gold_tests(warehouse, label)
