"""The gold job: rebuild the star schema, the marts and the serving views from silver.

Every build reassigns surrogate keys, so a dimension is only consistent with the fact table from the same build. All
tables in a build therefore share a label, and the fact table is written last: its label identifies the current build,
and readers use it to resolve the matching versions of the other tables.
"""

import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import partial
from operator import call

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators import marts, star
from tillhouse.operators.joins import union_all
from tillhouse.operators.star import DIMENSIONS, Dimension, StarSchema
from tillhouse.sources.warehouse import Warehouse
from tillhouse.threads import map_concurrently

# The surrogate key column of each star schema table. Each table is also served as a view called ``v_<table>``.
STAR_KEYS = {dimension.table: dimension.key for dimension in DIMENSIONS} | {
    "dim_date": "date_sk",
    "fact_sales": "fact_sk",
}
MONTHLY_MART = "agg_monthly_region_product"
LIFETIME_MART = "agg_customer_lifetime"
GOLD_TABLES = (*STAR_KEYS, MONTHLY_MART, LIFETIME_MART)


def gold(name: str) -> str:
    """Return the qualified name of a gold table or view."""
    return f"gold.{name}"


@dataclass(frozen=True)
class GoldBuilder:
    """Builds gold tables from one silver snapshot. Each method fully overwrites a table and returns the stored result.

    If a ``label`` identifies the snapshot, tables that already have it are skipped, so an interrupted build resumes.
    """

    warehouse: Warehouse
    silver: DataFrame
    label: str = field(default_factory=lambda: f"build-{uuid.uuid4().hex}")

    def dimension(self, dimension: Dimension) -> DataFrame:
        """Build a single entity dimension. The current star schema and its views keep their existing version."""
        return self._store(
            dimension.table, lambda: star.build_dimension(self.silver, dimension)
        )

    def calendar(self) -> DataFrame:
        """Build the date dimension."""
        return self._store("dim_date", lambda: star.dim_date(self.silver))

    def star(self, one_per_line: bool = False) -> StarSchema:
        """Build the four entity dimensions, then the fact table from their stored surrogate keys."""
        return self._commit_star([], one_per_line)

    def monthly_mart(self) -> DataFrame:
        """Build the mart aggregated by month, region and product line."""
        return self._store(
            MONTHLY_MART, lambda: marts.agg_monthly_region_product(self.silver)
        )

    def lifetime_mart(self) -> DataFrame:
        """Build the customer lifetime mart."""
        return self._store(
            LIFETIME_MART, lambda: marts.agg_customer_lifetime(self.silver)
        )

    def star_and_calendar(self) -> None:
        """Build the four entity dimensions, the date dimension and the fact table."""
        self._commit_star([self.calendar])

    def everything(self) -> None:
        """Build all eight tables, then publish the six views."""
        self._commit_star([self.calendar, self.monthly_mart, self.lifetime_mart])
        map_concurrently(self.warehouse.spark, self._serve, STAR_KEYS)

    def _commit_star(
        self, extra_steps: list[Callable[[], DataFrame]], one_per_line: bool = False
    ) -> StarSchema:
        """Stage the dimensions concurrently with ``extra_steps``, then the fact table, and only then publish them."""
        builders = {
            dim.table: partial(star.build_dimension, self.silver, dim)
            for dim in DIMENSIONS
        }
        steps = [
            partial(self._stage, table, build) for table, build in builders.items()
        ]
        dimensions = dict(
            zip(
                DIMENSIONS,
                map_concurrently(self.warehouse.spark, call, steps + extra_steps),
            )
        )
        fact = self._stage(
            "fact_sales", lambda: star.fact_sales(self.silver, dimensions, one_per_line)
        )
        for table in [*(dimension.table for dimension in DIMENSIONS), "fact_sales"]:
            self.warehouse.publish(
                gold(table), self.warehouse.version(gold(table), self.label)
            )
        return StarSchema(fact, dimensions)

    def _serve(self, table: str) -> None:
        escaped_path = self.warehouse.version(gold(table), self.label).path.replace(
            "`", "``"
        )
        self.warehouse.publish_view(
            gold(f"v_{table}"), f"SELECT * FROM parquet.`{escaped_path}`"
        )

    def _stage(self, table: str, build: Callable[[], DataFrame]) -> DataFrame:
        version = self.warehouse.version(gold(table), self.label)
        return self.warehouse.read_version(
            version or self.warehouse.stage(gold(table), build(), self.label)
        )

    def _store(self, table: str, build: Callable[[], DataFrame]) -> DataFrame:
        if self.warehouse.label(gold(table)) == self.label:
            return self.warehouse.read(gold(table))
        return self.warehouse.replace(gold(table), build(), self.label)


def get_current_build_label(warehouse: Warehouse) -> str | None:
    """Return the label of the latest build that committed its fact table."""
    return warehouse.label(gold("fact_sales"))


def read_gold(warehouse: Warehouse, *tables: str) -> dict[str, DataFrame]:
    """Read tables from the last committed build, even if a newer build is in progress or was interrupted."""
    label = get_current_build_label(warehouse)
    versions = {table: warehouse.version(gold(table), label) for table in tables}
    if missing := [table for table, version in versions.items() if not version]:
        raise LookupError(
            f"{warehouse.root} has no finished gold build with {', '.join(missing)}."
        )
    return {
        table: warehouse.read_version(version) for table, version in versions.items()
    }


def to_star_schema(tables: dict[str, DataFrame]) -> StarSchema:
    """Assemble a star schema from the tables of one build."""
    return StarSchema(
        tables["fact_sales"],
        {dimension: tables[dimension.table] for dimension in DIMENSIONS},
    )


def read_gold_star(warehouse: Warehouse) -> StarSchema:
    """Read the star schema from the last committed build."""
    return to_star_schema(
        read_gold(
            warehouse, "fact_sales", *(dimension.table for dimension in DIMENSIONS)
        )
    )


def gold_inventory(warehouse: Warehouse) -> DataFrame:
    """Return the row count and maximum key of each stored gold table and view. They are equal if keys have no gaps."""
    objects = [
        *((table, "table", F.col(key)) for table, key in STAR_KEYS.items()),
        *(
            (mart, "table", F.lit(None).cast("long"))
            for mart in (MONTHLY_MART, LIFETIME_MART)
        ),
        *((f"v_{table}", "view", F.col(key)) for table, key in STAR_KEYS.items()),
    ]
    tables = read_gold(warehouse, *GOLD_TABLES)
    return union_all(
        (tables[name] if object_type == "table" else warehouse.read(gold(name))).agg(
            F.lit(name).alias("object_name"),
            F.lit(object_type).alias("kind"),
            F.count("*").alias("row_count"),
            F.max(key).alias("max_key"),
        )
        for name, object_type, key in objects
    )
