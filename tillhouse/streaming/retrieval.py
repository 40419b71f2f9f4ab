"""Incrementally update the search index as fact rows arrive."""

from dataclasses import replace

from pyspark.sql import DataFrame

from tillhouse.operators.star import StarSchema
from tillhouse.plans.assistant import RETRIEVAL_TABLE
from tillhouse.retrieval.encoders import Encoder
from tillhouse.retrieval.indexing import embed_sales
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runner import append_each_batch


def stream_retrieval_refresh(
    star: StarSchema, warehouse: Warehouse, encoder: Encoder
) -> DataFrame:
    """Embed each micro-batch of the ``star.fact`` stream, append it to the search index, and return the index."""
    return append_each_batch(
        star.fact,
        warehouse,
        RETRIEVAL_TABLE,
        lambda batch_df: embed_sales(replace(star, fact=batch_df), encoder),
    )
