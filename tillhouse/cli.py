"""The command line: one command for each job that a scheduler or an analyst starts."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tillhouse.ml.profit_classifier import (
    boosted_trees,
    logistic_regression,
    random_forest,
)
from tillhouse.operators.profiling import delivery_report, file_shapes, landed_files
from tillhouse.plans.assistant import (
    CATEGORY_FORECASTS_TABLE,
    RETRIEVAL_TABLE,
    answer_questions,
    build_cell_index,
    build_retrieval_table,
    index_forecasts,
    prepare_prompts,
    read_cell_index,
    refresh_retrieval_table,
)
from tillhouse.plans.classification import train_and_save
from tillhouse.plans.forecasting import publish_forecast
from tillhouse.plans.gold import gold_inventory, read_gold_star, get_current_build_label
from tillhouse.plans.quality import audit_gold
from tillhouse.plans.refresh import refresh_warehouse
from tillhouse.plans.release import MODELS_TABLE, release_models
from tillhouse.plans.reporting import StandardQuestions, publish_reports
from tillhouse.queries import (
    assistant,
    classifiers,
    dashboards,
    forecasts,
    gold,
    landing,
    quality,
    silver,
    streams,
)
from tillhouse.retrieval.answers import ChatEndpoint
from tillhouse.retrieval.encoders import Encoder, HashingEncoder, TokenEncoder
from tillhouse.retrieval.pretrained import PretrainedEncoder
from tillhouse.schemas import SILVER_TABLE
from tillhouse.session import get_session
from tillhouse.sources import filesystem
from tillhouse.sources.tables import create_local_dataframe
from tillhouse.sources.warehouse import Warehouse

QUERY_MODULES = (
    landing,
    silver,
    gold,
    quality,
    dashboards,
    forecasts,
    classifiers,
    assistant,
    streams,
)
LEARNERS = {
    "boosted": boosted_trees,
    "forest": random_forest,
    "logistic": logistic_regression,
}
MAX_DISPLAY_ROWS = 50


def get_queries_by_name() -> dict[str, Callable[..., DataFrame]]:
    """Every job of :mod:`tillhouse.queries` by name."""
    return {
        name: job
        for module in QUERY_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def _create_warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(get_session(), options.warehouse, options.prefix)


def _load_encoder(options: argparse.Namespace) -> Encoder:
    if not options.encoder:
        return HashingEncoder()
    spark = get_session()
    if filesystem.exists(spark, f"{options.encoder}/model.onnx"):
        return PretrainedEncoder.from_onnx(
            filesystem.qualify_path(spark, options.encoder)
        )
    return TokenEncoder(spark.read.parquet(options.encoder))


def deliveries(options: argparse.Namespace) -> None:
    """Show the landed files that are resent or hold records of the wrong length."""
    spark = get_session()
    files = delivery_report(
        landed_files(spark, options.landing), file_shapes(spark, options.landing)
    )
    files.filter("resent_from IS NOT NULL OR short_records + long_records > 0").show(
        MAX_DISPLAY_ROWS, truncate=False
    )


def refresh(options: argparse.Namespace) -> None:
    """Take newly landed CSV files through bronze and silver to tested gold tables."""
    warehouse = _create_warehouse(options)
    refresh_warehouse(warehouse, options.landing)
    gold_inventory(warehouse).show(truncate=False)


def audit(options: argparse.Namespace) -> None:
    """Audit the gold tables, store the offenders and show their numbers."""
    warehouse = _create_warehouse(options)
    audit_gold(warehouse, warehouse.read(SILVER_TABLE)).show(truncate=False)


def report(options: argparse.Namespace) -> None:
    """Store and show the dashboard pages, the standard answers and previews of the gold tables."""
    for name, rows in publish_reports(
        _create_warehouse(options), StandardQuestions(options.year, options.region)
    ).items():
        print(name)
        rows.show(MAX_DISPLAY_ROWS)


def superseded(options: argparse.Namespace) -> None:
    """List the folders of old table versions, which may be removed once no running job reads them."""
    warehouse = _create_warehouse(options)
    for table in warehouse.tables():
        for folder in warehouse.superseded(table, get_current_build_label(warehouse)):
            print(folder)


def release(options: argparse.Namespace) -> None:
    """Train, test and save both models, publish the forecast, and show the hold-out metrics."""
    warehouse = _create_warehouse(options)
    release_models(warehouse, warehouse.read(SILVER_TABLE), LEARNERS[options.learner]())
    warehouse.read(MODELS_TABLE).show(truncate=False)


def forecast(options: argparse.Namespace) -> None:
    """Publish next month's sales forecast, in total or by some columns."""
    warehouse = _create_warehouse(options)
    publish_forecast(warehouse, warehouse.read(SILVER_TABLE), options.by).show(
        MAX_DISPLAY_ROWS, truncate=False
    )


def train(options: argparse.Namespace) -> None:
    """Fit a profit classifier on silver and save it."""
    train_and_save(
        _create_warehouse(options).read(SILVER_TABLE),
        LEARNERS[options.learner](),
        options.model,
    )


def index(options: argparse.Namespace) -> None:
    """Rebuild the assistant's search index from the gold star and any published forecasts by category."""
    warehouse = _create_warehouse(options)
    encoder = _load_encoder(options)
    build = refresh_retrieval_table if options.reuse else build_retrieval_table
    chunks = build(warehouse, read_gold_star(warehouse), encoder)
    if warehouse.current(CATEGORY_FORECASTS_TABLE):
        chunks = index_forecasts(warehouse, encoder)
    if options.clustered:
        build_cell_index(warehouse, chunks)


def ask(options: argparse.Namespace) -> None:
    """Answer questions from the search index, and show the context used."""
    warehouse = _create_warehouse(options)
    asked = create_local_dataframe(
        warehouse.spark,
        list(enumerate(options.questions)),
        "question_id bigint, question string",
    )
    chunks = (
        read_cell_index(warehouse)
        if options.clustered
        else warehouse.read(RETRIEVAL_TABLE)
    )
    prompts = prepare_prompts(chunks, _load_encoder(options).embed(asked, "question"))
    for row in sorted(
        answer_questions(
            warehouse, prompts, ChatEndpoint.from_session(warehouse.spark)
        ).collect()
    ):
        print(
            f"{row.question}\n{row.answer or row.error}\n\nContext used:\n{row.context}\n"
        )


def query(options: argparse.Namespace) -> None:
    """Run one named job over a folder of Parquet tables."""
    job = get_queries_by_name()[options.name]
    types = inspect.get_annotations(job)
    given = dict(argument.split("=", 1) for argument in options.parameters)
    result = job(
        get_session(),
        options.data,
        **{name: types[name](value) for name, value in given.items()},
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(MAX_DISPLAY_ROWS)


def queries(_options: argparse.Namespace) -> None:
    """List the named jobs."""
    for name, job in get_queries_by_name().items():
        print(f"{name:28}{inspect.getdoc(job)}")


def _build_parser() -> argparse.ArgumentParser:
    stored = argparse.ArgumentParser(add_help=False)
    stored.add_argument(
        "--warehouse", required=True, help="folder that holds the tables"
    )
    stored.add_argument(
        "--prefix", default="", help="put before the layers' names in the catalog"
    )
    encoded = argparse.ArgumentParser(add_help=False)
    encoded.add_argument(
        "--encoder",
        help="folder of an ONNX model, or a table of token weights; else word hashing",
    )
    encoded.add_argument(
        "--clustered",
        action="store_true",
        help="use the approximate index, for very many chunks",
    )
    learned = argparse.ArgumentParser(add_help=False)
    learned.add_argument("--learner", choices=LEARNERS, default="boosted")
    landed = argparse.ArgumentParser(add_help=False)
    landed.add_argument(
        "--landing", required=True, help="folder in which the CSV files land"
    )

    parser = argparse.ArgumentParser(prog="tillhouse")
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            command.__name__, parents=shared, help=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    add(deliveries, landed)
    add(refresh, stored, landed)
    add(audit, stored)
    add(forecast, stored).add_argument("--by", nargs="*", default=[], metavar="COLUMN")
    add(train, stored, learned).add_argument(
        "--model", required=True, help="new folder for the model"
    )
    add(release, stored, learned)
    reporting = add(report, stored)
    reporting.add_argument(
        "--year", type=int, required=True, help="year whose totals are reported"
    )
    reporting.add_argument(
        "--region",
        default=StandardQuestions.region,
        help="region whose totals are reported",
    )
    add(superseded, stored)
    add(index, stored, encoded).add_argument(
        "--reuse", action="store_true", help="embed only texts that are new"
    )
    add(ask, stored, encoded).add_argument("questions", nargs="+")
    querying = add(query)
    querying.add_argument("name", choices=get_queries_by_name(), metavar="name")
    querying.add_argument("parameters", nargs="*", metavar="parameter=value")
    querying.add_argument(
        "--data", required=True, help="folder of <table>.parquet files"
    )
    querying.add_argument(
        "--output",
        help="new folder for the whole result; without it the first rows are shown",
    )
    add(queries)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the command that the arguments name."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    options = _build_parser().parse_args(arguments)
    options.command(options)
