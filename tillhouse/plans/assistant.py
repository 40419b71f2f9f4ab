"""Assistant jobs: build the search indexes, prepare prompts with retrieved context and answer questions."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.sizing import compute_partition_count
from tillhouse.operators.star import StarSchema
from tillhouse.plans.forecasting import forecast_table
from tillhouse.plans.gold import GoldBuilder, read_gold_star
from tillhouse.plans.silver import silver_state, upsert_silver
from tillhouse.retrieval.answers import ChatModel, add_answers
from tillhouse.retrieval.cell_index import (
    SMALL_PAGE_OPTIONS,
    CellIndex,
    ClusteringParams,
    cluster_by_cell,
    train_centroids,
)
from tillhouse.retrieval.encoders import Encoder
from tillhouse.retrieval.indexing import (
    embed_forecasts,
    embed_new_texts,
    embed_sales,
    sales_chunks,
)
from tillhouse.retrieval.prompts import filter_nonempty_questions, build_prompts
from tillhouse.retrieval.search import similarity_top_k
from tillhouse.retrieval.vectors import VECTORS_PER_TASK
from tillhouse.session import session_settings
from tillhouse.sources.scratch import eager_shuffle_cleanup, intermediates
from tillhouse.sources.warehouse import Warehouse

RETRIEVAL_TABLE = "assistant.chunks"
CELL_CHUNKS_TABLE = "assistant.cell_chunks"
CENTROIDS_TABLE = "assistant.centroids"
ANSWERS_TABLE = "assistant.answers"
CATEGORY_FORECASTS_TABLE = forecast_table(["category"])

_FORECAST_PARTITION = "forecasts"
_COMPRESSION_SETTINGS = {"spark.sql.parquet.compression.codec": "zstd"}

log = logging.getLogger(__name__)


def build_retrieval_table(
    warehouse: Warehouse, star: StarSchema, encoder: Encoder
) -> DataFrame:
    """Overwrite the retrieval table with the star schema's sales chunks and their embeddings, and return it."""
    return _replace_index(warehouse, embed_sales(star, encoder))


def refresh_assistant(warehouse: Warehouse, encoder: Encoder) -> DataFrame:
    """Run the daily refresh: upsert bronze into silver, rebuild gold and update the existing search index."""
    with eager_shuffle_cleanup(warehouse.spark):
        silver = upsert_silver(warehouse)
        GoldBuilder(warehouse, silver, silver_state(warehouse)).everything()
    return refresh_retrieval_table(warehouse, read_gold_star(warehouse), encoder)


def refresh_retrieval_table(
    warehouse: Warehouse, star: StarSchema, encoder: Encoder
) -> DataFrame:
    """Rebuild the index like :func:`build_retrieval_table`, but embed only new texts and retain forecasts.

    Rebuilding gold reassigns surrogate keys, so chunks are matched by text. Use the encoder that built the index.
    Sales chunks are written with a ``reused`` flag, which is visible until other chunks are appended to the table.
    """
    had_forecasts = _FORECAST_PARTITION in warehouse.parts(RETRIEVAL_TABLE)
    conf = {
        "spark.sql.shuffle.partitions": str(
            compute_partition_count(
                warehouse.spark, star.fact.count(), VECTORS_PER_TASK
            )
        )
    }
    with intermediates(warehouse.spark) as materialize, session_settings(
        warehouse.spark, conf
    ):
        chunks = embed_new_texts(
            sales_chunks(star), warehouse.read(RETRIEVAL_TABLE), encoder, materialize
        )
        index = _replace_index(warehouse, chunks)
    log.info("reusing the embeddings of %d chunks", index.filter("reused").count())
    return index_forecasts(warehouse, encoder) if had_forecasts else index


def _replace_index(warehouse: Warehouse, chunks: DataFrame) -> DataFrame:
    with session_settings(warehouse.spark, _COMPRESSION_SETTINGS):
        index = warehouse.replace(RETRIEVAL_TABLE, chunks)
    num_documents, num_chunks = index.agg(
        F.count_if(F.col("chunk_no") == 0), F.count("*")
    ).first()
    log.info("indexed %d documents as %d chunks", num_documents, num_chunks)
    return index


def index_forecasts(warehouse: Warehouse, encoder: Encoder) -> DataFrame:
    """Index the published category forecasts, replacing any previous ones, and return the updated search index."""
    chunks = embed_forecasts(warehouse.read(CATEGORY_FORECASTS_TABLE), encoder)
    return warehouse.append(RETRIEVAL_TABLE, chunks, part=_FORECAST_PARTITION)


def _get_index_version_label(warehouse: Warehouse) -> str:
    version = warehouse.current(RETRIEVAL_TABLE)
    return f"chunks-{version.number if version else 0}"


def build_cell_index(
    warehouse: Warehouse,
    index: DataFrame,
    params: ClusteringParams = ClusteringParams(),
) -> CellIndex:
    """Write a clustered copy of the retrieval table for approximate nearest neighbor search."""
    centroids = train_centroids(index, params)
    label = _get_index_version_label(warehouse)
    clustered = cluster_by_cell(index, centroids)
    with session_settings(warehouse.spark, SMALL_PAGE_OPTIONS | _COMPRESSION_SETTINGS):
        chunks = warehouse.replace(CELL_CHUNKS_TABLE, clustered, label)
    used_centroids = centroids.join(
        chunks.select("cell").distinct(), "cell", "left_semi"
    )
    return CellIndex(warehouse.replace(CENTROIDS_TABLE, used_centroids, label), chunks)


def read_cell_index(warehouse: Warehouse) -> CellIndex:
    """Read the index written by :func:`build_cell_index`. Raise ``LookupError`` if it is missing or stale."""
    if {warehouse.label(CENTROIDS_TABLE), warehouse.label(CELL_CHUNKS_TABLE)} != {
        _get_index_version_label(warehouse)
    }:
        raise LookupError(
            f"The clustered index is missing or older than {RETRIEVAL_TABLE}; build it again."
        )
    return CellIndex(warehouse.read(CENTROIDS_TABLE), warehouse.read(CELL_CHUNKS_TABLE))


def prepare_prompts(index: DataFrame | CellIndex, questions: DataFrame) -> DataFrame:
    """Retrieve context and build a prompt per non-empty question. Embed the questions with the index's encoder."""
    hits = (
        index.search(questions)
        if isinstance(index, CellIndex)
        else similarity_top_k(index, questions)
    )
    return build_prompts(filter_nonempty_questions(questions), hits)


def answer_questions(
    warehouse: Warehouse, prompts: DataFrame, model: ChatModel | None
) -> DataFrame:
    """Query the model, then write and return each answer or error with its question and retrieved context."""
    responses = add_answers(prompts, model).select(
        "question_id", "question", "answer", "error", "hits", "context"
    )
    answers = warehouse.replace(ANSWERS_TABLE, responses)
    if num_failed := answers.filter(F.isnotnull("error")).count():
        log.warning(
            "%d questions got no answer; see the error column of %s",
            num_failed,
            ANSWERS_TABLE,
        )
    return answers
