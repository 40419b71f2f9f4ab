"""End-to-end CLI tests, from file ingestion to question answering. The orders and the question are synthetic."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.support import CSV_HEADER
from tillhouse.cli import main
from tillhouse.plans.gold import read_gold_star
from tillhouse.queries.inputs import load_token_encoder
from tillhouse.retrieval.answers import NOT_CONFIGURED_MESSAGE
from tillhouse.sources.tables import get_table_path
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.retrieval import stream_retrieval_refresh

ORDER_CSV_ROW = "1,O-1,1/5/2026,1/7/2026,Ground,C-1,Ann,Household,N,C,S,1,West,P-1,Furniture,Lighting,Lamp,$9.50,2,0,1"


def test_refresh_audit_train_index_and_ask(spark, data_dir, tmp_path, capsys):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "orders.csv").write_text(f"{CSV_HEADER}\n{ORDER_CSV_ROW}\n")
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse"), "--prefix", "cli_"]
    retrieval_args = [
        *warehouse_args,
        "--encoder",
        get_table_path(data_dir, "encoder_tokens"),
    ]

    main(["refresh", *warehouse_args, "--landing", str(tmp_path / "landing")])
    assert spark.sql("SELECT sales FROM cli_gold.v_fact_sales").collect() == [(9.5,)]
    main(["audit", *warehouse_args])
    assert "duplicate_geography" in capsys.readouterr().out
    main(
        [
            "train",
            *warehouse_args,
            "--learner",
            "forest",
            "--model",
            str(tmp_path / "model"),
        ]
    )
    assert (tmp_path / "model" / "pipeline").is_dir()

    main(["report", *warehouse_args, "--year", "2026"])
    assert spark.sql("SELECT sales FROM cli_reports.region_year_totals").collect() == [
        (9.5,)
    ]

    main(["index", *retrieval_args])
    main(["index", *retrieval_args, "--reuse", "--clustered"])
    capsys.readouterr()
    main(["superseded", *warehouse_args])
    assert capsys.readouterr().out.split() == [
        f"file:{tmp_path}/warehouse/assistant/chunks/v000001.data"
    ]
    for search_args in ([], ["--clustered"]):
        main(["ask", *retrieval_args, *search_args, "How did Furniture do?"])
        stdout = capsys.readouterr().out
        assert (
            NOT_CONFIGURED_MESSAGE in stdout
            and "Order O-1 placed on 2026-01-05 in region West" in stdout
        )

    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), "cli_")
    star = read_gold_star(warehouse)
    star.fact.withColumns(
        {"fact_sk": F.lit(2).cast("long"), "order_id": F.lit("O-2")}
    ).write.parquet(f"{tmp_path}/new")
    fact_stream = spark.readStream.schema(star.fact.schema).parquet(f"{tmp_path}/new")
    stream_retrieval_refresh(
        replace(star, fact=fact_stream), warehouse, load_token_encoder(spark, data_dir)
    )
    main(["ask", *retrieval_args, "How did Furniture do?"])
    stdout = capsys.readouterr().out
    assert "Order O-1 placed" in stdout and "Order O-2 placed" in stdout
    with pytest.raises(LookupError, match="build it again"):
        main(["ask", *retrieval_args, "--clustered", "How did Furniture do?"])


def test_deliveries_command_lists_only_suspect_files(spark, tmp_path, capsys):
    (tmp_path / "sound.csv").write_text(f"{CSV_HEADER}\n{ORDER_CSV_ROW}\n")
    (tmp_path / "cut_off.csv").write_text(f"{CSV_HEADER}\n{ORDER_CSV_ROW[:20]}")
    main(["deliveries", "--landing", str(tmp_path)])
    stdout = capsys.readouterr().out
    assert "cut_off.csv" in stdout and "sound.csv" not in stdout
