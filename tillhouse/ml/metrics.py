"""Regression and classification metrics, returned as small DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CLASSES = (0, 1)
_METRIC_NAMES = ("precision", "recall", "f1")


def mean_squared_error(
    actual_col: str = "actual", predicted_col: str = "predicted"
) -> Column:
    """Return an aggregate expression for the mean squared error between two columns."""
    return F.avg((F.col(actual_col) - F.col(predicted_col)) ** 2)


def regression_metrics(scored_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the row count, R-squared and RMSE of ``predicted`` per group. R-squared is null if ``actual`` is constant."""
    return scored_df.groupBy(*keys).agg(
        F.count("*").alias("test_rows"),
        (1 - F.try_divide(mean_squared_error(), F.var_pop("actual"))).alias("r2"),
        F.sqrt(mean_squared_error()).alias("rmse"),
    )


def _divide_or_zero(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def _per_class_metrics(label: int) -> dict[str, Column]:
    is_actual = F.col("label") == label
    is_predicted = F.col("prediction") == label
    true_positives = F.count_if(is_actual & is_predicted)
    support = F.count_if(is_actual)
    num_predicted = F.count_if(is_predicted)
    return {
        "precision": _divide_or_zero(true_positives, num_predicted),
        "recall": _divide_or_zero(true_positives, support),
        "f1": _divide_or_zero(2 * true_positives, num_predicted + support),
        "support": support,
    }


def classification_accuracy() -> Column:
    """Return an aggregate expression for the accuracy of ``prediction`` against ``label``, to three decimal places."""
    return F.round(
        _divide_or_zero(
            F.count_if(F.col("label") == F.col("prediction")), F.count("*")
        ),
        3,
    )


def classification_report(scored_df: DataFrame) -> DataFrame:
    """Return per-class precision, recall, F1 and support, with macro and weighted averages and overall accuracy.

    Takes a single pass over ``label`` and ``prediction``. A metric with a zero denominator is 0.
    """
    class_metrics = {str(label): _per_class_metrics(label) for label in CLASSES}
    num_rows = F.count("*")
    macro_avg = {
        name: sum(metrics[name] for metrics in class_metrics.values())
        / len(class_metrics)
        for name in _METRIC_NAMES
    }
    weighted_avg = {
        name: _divide_or_zero(
            sum(
                metrics[name] * metrics["support"] for metrics in class_metrics.values()
            ),
            num_rows,
        )
        for name in _METRIC_NAMES
    }
    entries = class_metrics | {
        "macro": macro_avg | {"support": num_rows},
        "weighted": weighted_avg | {"support": num_rows},
    }
    entries_array = F.array(
        [
            F.struct(
                F.lit(entry).alias("entry"),
                *(value.alias(name) for name, value in metrics.items())
            )
            for entry, metrics in entries.items()
        ]
    )
    summary_df = scored_df.agg(
        entries_array.alias("entries"), classification_accuracy().alias("accuracy")
    )
    return summary_df.select(F.inline("entries"), "accuracy")
