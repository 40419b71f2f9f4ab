"""Streaming jobs, each of which replays one table from the data directory in several micro-batches."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tillhouse.ml.profit_classifier import boosted_trees
from tillhouse.plans.classification import train_and_save
from tillhouse.queries.inputs import (
    read_published_star,
    read_silver_lines,
    load_token_encoder,
)
from tillhouse.schemas import SILVER_SCHEMA, SILVER_TABLE
from tillhouse.sources.tables import get_table_path
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import load_quality, monthly_mart, retrieval, scoring, silver
from tillhouse.streaming.replay import replay_table


def _read_bronze_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay_table(spark, get_table_path(data_dir, "bronze_lines"))


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the bronze stream into the silver table and return the updated table."""
    warehouse = Warehouse.scratch(spark)
    warehouse.attach(
        SILVER_TABLE, get_table_path(data_dir, "silver_lines"), SILVER_SCHEMA
    )
    return silver.stream_silver_upsert(_read_bronze_stream(spark, data_dir), warehouse)


def stream_monthly_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly mart from the bronze stream, deduplicated to one version per line."""
    return monthly_mart.stream_monthly_mart(
        _read_bronze_stream(spark, data_dir), Warehouse.scratch(spark)
    )


def stream_load_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and data quality violations per load in the bronze stream."""
    return load_quality.stream_load_quality(
        _read_bronze_stream(spark, data_dir), Warehouse.scratch(spark)
    )


def stream_profit_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a profit classifier on silver, save it, and use it to score every line in the bronze stream."""
    warehouse = Warehouse.scratch(spark)
    model_dir = warehouse.folder("ml.profit_model")
    train_and_save(read_silver_lines(spark, data_dir), boosted_trees(), model_dir)
    return scoring.stream_profit_scoring(
        _read_bronze_stream(spark, data_dir), warehouse, model_dir
    )


def stream_retrieval_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the search index incrementally from a stream of fact rows."""
    star = replace(
        read_published_star(spark, data_dir),
        fact=replay_table(spark, get_table_path(data_dir, "star_fact")),
    )
    return retrieval.stream_retrieval_refresh(
        star, Warehouse.scratch(spark), load_token_encoder(spark, data_dir)
    )
