"""Feature engineering and labels for the profit classifiers."""

import json
from collections.abc import Sequence
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillhouse.operators.joins import Lookup, join_lookups
from tillhouse.operators.numbering import add_row_numbers
from tillhouse.operators.tidying import UNKNOWN
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import create_local_dataframe

NUMERIC_FEATURES = ("sales", "quantity", "discount")
CATEGORICAL_FEATURES = ("category", "sub_category", "region", "segment", "ship_mode")
FEATURES = NUMERIC_FEATURES + CATEGORICAL_FEATURES

UNSEEN_CODE = 2**31 - 1
# Inline up to this many codes in the query plan; larger mappings, e.g. from free-text columns, use a lookup join.
MAX_INLINE_CODES = 300


def code_column(feature: str) -> str:
    """Return the name of a categorical feature's encoded column."""
    return f"{feature}_code"


def profit_label() -> Column:
    """Return 1 for a profitable order line, or 0 if its profit is zero, negative or null."""
    return F.when(F.col("profit") > 0, 1).otherwise(0)


def filter_trainable_lines(silver: DataFrame) -> DataFrame:
    """Return the order lines with non-null ``row_id``, ``order_date`` and ``ship_date``."""
    return silver.filter(
        F.isnotnull("row_id") & F.isnotnull("order_date") & F.isnotnull("ship_date")
    )


def _category_or_unknown(feature: str) -> Column:
    return F.coalesce(F.col(feature).cast("string"), F.lit(UNKNOWN))


def _collect_if_small(df: DataFrame) -> list[Row] | None:
    rows = df.limit(MAX_INLINE_CODES + 1).collect()
    return rows if len(rows) <= MAX_INLINE_CODES else None


def build_category_codes(
    lines: DataFrame, features: Sequence[str] = CATEGORICAL_FEATURES
) -> DataFrame:
    """Build ``(feature, value, code)`` with zero-based codes per feature in code point order. Nulls become ``Unknown``."""
    categories = lines.select(
        [_category_or_unknown(name).alias(name) for name in features]
    )
    values = categories.unpivot([], features, "feature", "value").distinct()
    if (local_values := _collect_if_small(values)) is None:
        numbered = add_row_numbers(
            materialize(values), ["value"], "code", within=["feature"]
        )
        return materialize(numbered.withColumn("code", (F.col("code") - 1).cast("int")))
    codes = [
        (*row, code)
        for _, rows in groupby(sorted(local_values), itemgetter(0))
        for code, row in enumerate(rows)
    ]
    return create_local_dataframe(
        lines.sparkSession, codes, "feature string, value string, code int"
    )


def encode_categories(
    lines: DataFrame, codes: DataFrame, features: Sequence[str] = CATEGORICAL_FEATURES
) -> DataFrame:
    """Add ``<feature>_code`` for each feature. Values missing from ``codes`` are encoded as ``UNSEEN_CODE``."""
    code_rows = _collect_if_small(codes)
    encoded = (
        _encode_with_join(lines, codes, features)
        if code_rows is None
        else _encode_inline(lines, code_rows, features)
    )
    code_columns = [code_column(name) for name in features]
    return encoded.select(*lines.columns, *code_columns).fillna(
        UNSEEN_CODE, code_columns
    )


def _encode_inline(
    lines: DataFrame, codes: Sequence[Row], features: Sequence[str]
) -> DataFrame:
    def look_up_code(feature: str) -> Column:
        mapping = {row.value: row.code for row in codes if row.feature == feature}
        return F.try_element_at(
            F.from_json(F.lit(json.dumps(mapping)), "map<string, int>"),
            _category_or_unknown(feature),
        )

    return lines.withColumns(
        {code_column(name): look_up_code(name) for name in features}
    )


def _encode_with_join(
    lines: DataFrame, codes: DataFrame, features: Sequence[str]
) -> DataFrame:
    lookups = []
    for name in features:
        feature_codes = codes.filter(F.col("feature") == name).select("value", "code")
        lookups.append(
            Lookup(feature_codes.toDF(f"_{name}", code_column(name)), [f"_{name}"])
        )
    return join_lookups(
        lines.withColumns(
            {f"_{name}": _category_or_unknown(name) for name in features}
        ),
        lookups,
    )


def add_profit_features(lines: DataFrame, codes: DataFrame) -> DataFrame:
    """Fill missing numeric feature values with 0, and add the category codes and ``label``."""
    return encode_categories(lines.fillna(0, NUMERIC_FEATURES), codes).withColumn(
        "label", profit_label()
    )


def build_profit_features(silver: DataFrame) -> DataFrame:
    """Return the id, eight numeric features and label for each trainable order line."""
    lines = filter_trainable_lines(silver)
    return add_profit_features(lines, build_category_codes(lines)).select(
        "row_id",
        *NUMERIC_FEATURES,
        *map(code_column, CATEGORICAL_FEATURES),
        F.col("label").alias("profit_label"),
    )
