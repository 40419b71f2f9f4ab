"""Score incoming bronze order lines to flag those likely to be unprofitable."""

from pyspark.sql import DataFrame

from tillhouse.ml.profit_classifier import ProfitModel
from tillhouse.operators.cleaning import clean_fields, with_load_date
from tillhouse.operators.sizing import repartition_for_parallelism
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runner import append_each_batch

SCORED_ARRIVALS_TABLE = "ml.scored_arrivals"


def stream_profit_scoring(
    bronze_stream: DataFrame, warehouse: Warehouse, model_dir: str
) -> DataFrame:
    """Score each incoming row once with a saved model, including duplicates, and return all scores so far."""
    model = ProfitModel.load(warehouse.spark, model_dir)

    def score_batch(batch_df: DataFrame) -> DataFrame:
        scored_df = model.score(
            clean_fields(repartition_for_parallelism(with_load_date(batch_df)))
        )
        return scored_df.select(
            "row_id", "load_date", "label", "probability", "prediction"
        )

    return append_each_batch(
        bronze_stream, warehouse, SCORED_ARRIVALS_TABLE, score_batch
    )
