"""Upsert new bronze rows into silver and incrementally refresh the customer lifetime mart."""

from pyspark.sql import DataFrame

from tillhouse.operators.marts import refresh_customer_lifetime
from tillhouse.operators.merge import split_by_keys
from tillhouse.plans.gold import LIFETIME_MART, GoldBuilder, gold
from tillhouse.plans.silver import STAGED_TABLE, silver_state, upsert_silver
from tillhouse.schemas import SILVER_SCHEMA, SILVER_TABLE
from tillhouse.sources.warehouse import Warehouse


def merge_and_refresh_lifetime(warehouse: Warehouse) -> DataFrame:
    """Run the silver upsert, recompute only the affected customers and return the stored mart.

    If the mart is missing, or stale because an earlier run was interrupted, it is fully rebuilt first.
    """
    silver_before = warehouse.create_if_absent(SILVER_TABLE, SILVER_SCHEMA)
    mart = GoldBuilder(
        warehouse, silver_before, silver_state(warehouse)
    ).lifetime_mart()

    silver_after = upsert_silver(warehouse)
    incoming = warehouse.read(STAGED_TABLE)
    match_candidates, _ = split_by_keys(silver_before, incoming, ["row_id"])
    changed_lines = incoming.unionByName(
        match_candidates.join(incoming, "row_id", "left_semi")
    )
    refreshed = refresh_customer_lifetime(mart, silver_after, changed_lines)
    return warehouse.replace(gold(LIFETIME_MART), refreshed, silver_state(warehouse))
