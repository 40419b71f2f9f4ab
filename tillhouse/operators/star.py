"""The gold star schema: four entity dimensions, a date dimension and the sales fact table.

Each dimension has one row per distinct attribute combination. Surrogate keys are ranks, so adding a row can change
other rows' keys. The dimensions and the fact table must therefore always be rebuilt together.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from math import prod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import (
    calendar_attributes,
    month_start,
    ship_speed_bucket,
)
from tillhouse.functions.text import row_fingerprint
from tillhouse.operators.joins import Lookup, join_lookups
from tillhouse.operators.numbering import add_surrogate_keys
from tillhouse.schemas import (
    CUSTOMER_COLUMNS,
    FACT_LINE_COLUMNS,
    FOREIGN_KEYS,
    GEOGRAPHY_COLUMNS,
    ORDER_COLUMNS,
    PRODUCT_COLUMNS,
)
from tillhouse.sources.scratch import materialize
from tillhouse.threads import map_concurrently


@dataclass(frozen=True)
class Dimension:
    """Defines how an entity dimension is derived from the order lines and joined back to them.

    Nulls in the ``blank_if_null`` columns are treated as empty strings in both the fingerprint and the join.
    """

    entity: str
    attributes: tuple[str, ...]
    natural_key: tuple[str, ...]
    blank_if_null: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        """The name of the surrogate key column."""
        return f"{self.entity}_sk"

    @property
    def table(self) -> str:
        """The name of the gold table."""
        return f"dim_{self.entity}"


ORDER = Dimension(
    "order",
    (*ORDER_COLUMNS, "ship_days"),
    natural_key=("order_id",),
    blank_if_null=("ship_mode", "ship_days"),
)
CUSTOMER = Dimension(
    "customer",
    CUSTOMER_COLUMNS,
    natural_key=("customer_id",),
    blank_if_null=("segment",),
)
PRODUCT = Dimension("product", PRODUCT_COLUMNS, natural_key=("product_id",))
REGION = Dimension(
    "region",
    GEOGRAPHY_COLUMNS,
    natural_key=GEOGRAPHY_COLUMNS,
    blank_if_null=("postal_code",),
)
DIMENSIONS = (ORDER, CUSTOMER, PRODUCT, REGION)

FACT_FINGERPRINT_COLUMNS = ("row_id", "order_id", "product_id", "order_date")

# Fallback range for the date dimension when no row has an order date.
DEFAULT_FIRST_DAY = date(2013, 1, 1)
DEFAULT_LAST_DAY = date(2018, 12, 31)


@dataclass(frozen=True)
class StarSchema:
    """A fact table with its four entity dimensions."""

    fact: DataFrame
    dimensions: Mapping[Dimension, DataFrame]

    def lookup(self, dimension: Dimension, *attributes: str) -> Lookup:
        """Return a lookup of the given dimension attributes, with the surrogate key as the join key."""
        return Lookup(
            self.dimensions[dimension].select(dimension.key, *attributes),
            [dimension.key],
        )


def build_dimension(silver: DataFrame, dimension: Dimension) -> DataFrame:
    """Deduplicate the dimension's attributes and assign surrogate keys 1..N in fingerprint order."""
    members = silver.select(*dimension.attributes).distinct()
    dim_df = add_surrogate_keys(
        members,
        row_fingerprint(dimension.attributes, dimension.blank_if_null),
        dimension.key,
    )
    if dimension is ORDER:
        return dim_df.withColumn(
            "ship_speed_bucket", ship_speed_bucket(F.col("ship_days"))
        )
    return dim_df


def order_date_bounds(silver: DataFrame) -> DataFrame:
    """Return one row with the ``first_day`` and ``last_day`` that the date dimension must cover."""
    return silver.agg(
        F.coalesce(F.min("order_date"), F.lit(DEFAULT_FIRST_DAY)).alias("first_day"),
        F.coalesce(F.max("order_date"), F.lit(DEFAULT_LAST_DAY)).alias("last_day"),
    )


def month_spine(bounds: DataFrame) -> DataFrame:
    """Explode the bounds into one row per ``month_start``, from the month of ``first_day`` to that of ``last_day``."""
    months = F.sequence(
        month_start("first_day"),
        month_start("last_day"),
        F.make_ym_interval(months=F.lit(1)),
    )
    return bounds.withColumn("month_start", F.explode(months))


def date_spine(bounds: DataFrame) -> DataFrame:
    """Generate one ``date`` row per day from ``first_day`` to ``last_day``, month by month to keep arrays small."""
    days = F.sequence(
        F.greatest("month_start", "first_day"),
        F.least(F.last_day("month_start"), "last_day"),
    )
    return month_spine(bounds).select(F.explode(days).alias("date"))


def dim_date(silver: DataFrame) -> DataFrame:
    """Build the date dimension over the order date range. Keys are in fingerprint order, not chronological order."""
    days = add_surrogate_keys(
        date_spine(order_date_bounds(silver)), row_fingerprint(["date"]), "date_sk"
    )
    return days.withColumns(calendar_attributes(F.col("date")))


def _normalize_join_keys(df: DataFrame, *dimensions: Dimension) -> DataFrame:
    """Replace nulls with empty strings in the natural key columns listed in ``blank_if_null``."""
    fill_cols = [
        name
        for dimension in dimensions
        for name in dimension.natural_key
        if name in dimension.blank_if_null
    ]
    return df.fillna("", fill_cols) if fill_cols else df


def lookup_dimension_keys(
    silver: DataFrame,
    dimensions: Mapping[Dimension, DataFrame],
    one_per_line: bool = False,
) -> DataFrame:
    """Add each dimension's surrogate key to the order lines, or null where there is no match.

    Duplicate natural keys in a dimension fan out the join, unless ``one_per_line`` selects the lowest surrogate key.
    """
    lookups = []
    # Join on the widest natural keys first, so their columns are pruned before a larger dimension needs a shuffle.
    for dimension in (REGION, CUSTOMER, PRODUCT, ORDER):
        keys = _normalize_join_keys(dimensions[dimension], dimension).select(
            *dimension.natural_key, dimension.key
        )
        if one_per_line:
            keys = keys.groupBy(*dimension.natural_key).agg(
                F.min(dimension.key).alias(dimension.key)
            )
        lookups.append(
            Lookup(keys, dimension.natural_key, spread_by=FACT_FINGERPRINT_COLUMNS)
        )
    return join_lookups(_normalize_join_keys(silver, *dimensions), lookups)


def fact_sales(
    silver: DataFrame,
    dimensions: Mapping[Dimension, DataFrame],
    one_per_line: bool = False,
) -> DataFrame:
    """Build the sales fact table: order lines with four foreign keys and a consecutive surrogate key."""
    joined = lookup_dimension_keys(silver, dimensions, one_per_line)
    fact_df = joined.select(*FOREIGN_KEYS, *FACT_LINE_COLUMNS, "product_id")
    return add_surrogate_keys(
        fact_df, row_fingerprint(FACT_FINGERPRINT_COLUMNS), "fact_sk"
    ).drop("product_id")


def add_fact_row_counts(silver: DataFrame) -> DataFrame:
    """Add ``copies``, the number of rows each order line produces in :func:`fact_sales`, without building that table.

    Only duplicate natural keys cause fan-out, and there are few of them, so the order lines rarely need a shuffle.
    """

    def build_fanout_lookup(dimension: Dimension) -> Lookup:
        members = _normalize_join_keys(
            silver.select(*dimension.attributes).distinct(), dimension
        )
        counts = (
            members.groupBy(*dimension.natural_key).count().filter(F.col("count") > 1)
        )
        return Lookup(
            materialize(counts.withColumnRenamed("count", dimension.table)),
            dimension.natural_key,
        )

    lookups = map_concurrently(silver.sparkSession, build_fanout_lookup, DIMENSIONS)
    fanout = prod(F.coalesce(dimension.table, F.lit(1)) for dimension in DIMENSIONS)
    return join_lookups(_normalize_join_keys(silver, *DIMENSIONS), lookups).select(
        *silver.columns, fanout.alias("copies")
    )
