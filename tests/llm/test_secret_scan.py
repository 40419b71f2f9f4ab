"""Test secret scanning against a Python regex reference, and evaluate the randomness model on unseen tokens.

All credentials in this file are fake.
"""

import random
import re
import string

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_TEXTS, table
from tillhouse.llm.secret_scan import (
    find_secrets,
    generate_training_samples,
    train_randomness_model,
)
from tillhouse.sources.tables import read_table, create_local_dataframe

FAKE_API_KEY = "q7Zk2XwP9fLr4TbV8mJc1HdY"
TEXTS = [
    *EDGE_CASE_TEXTS,
    '😀 é PassWord" : "hunter2.x" and api_key=short, apikey = \'abc+/=def\'',
    "token:token: abcdefgh token=token=abcdef ſecret=abcdefgh",
    f"token = {'0a1b2c3d' * 4} AKIA{'A1' * 8} AKIA{'B' * 15} xAKIAAKIA{'7' * 30} {'f' * 23}",
    f"plain {FAKE_API_KEY}, then secret={FAKE_API_KEY} the_customer_account_number",
    "é passwd=abcdef " * 1500,
]


def reference_secret_spans(text, with_names=False):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    assignments = [
        match
        for match in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(match[2]) >= 6
    ]
    spans = [("assign", *match.span(0 if with_names else 2)) for match in assignments]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark, data_dir):
    return train_randomness_model(
        generate_training_samples(read_table(spark, data_dir, "documents"))
    )


def test_regex_spans_are_preserved_and_model_adds_only_standalone_key(spark, model):
    docs_df = table(
        spark, [*enumerate(TEXTS), (None, TEXTS[-2]), (9, TEXTS[9])]
    ).withColumn("secrets", F.lit(1))
    result_df = find_secrets(docs_df, model)
    assert result_df.columns == docs_df.columns
    rows = result_df.collect()
    assert len(rows) == len(TEXTS) + 2
    for row in rows:
        assert [
            tuple(span) for span in row.secrets if span.kind != "random"
        ] == reference_secret_spans(row.text or "")
        model_spans = [
            (span.start, span.end) for span in row.secrets if span.kind == "random"
        ]
        if row.text == TEXTS[-2]:
            assert model_spans == [(6, 6 + len(FAKE_API_KEY))]


def test_with_names_spans_full_match_and_enforces_min_value_length(spark, model):
    for row in find_secrets(
        table(spark, enumerate(TEXTS)), model, with_names=True
    ).collect():
        assert [
            tuple(span) for span in row.secrets if span.kind != "random"
        ] == reference_secret_spans(row.text or "", True)


def test_model_distinguishes_unseen_keys_from_identifiers(spark, model):
    rng = random.Random(3)
    keys = [
        "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 40))
        )
        for _ in range(200)
    ]
    identifiers = [name for name in dir(F) + dir(DataFrame) if len(name) >= 16]
    tokens_df = create_local_dataframe(
        spark, [(token,) for token in keys + identifiers], "token string"
    )
    scores = dict(tokens_df.select("token", model.score(F.col("token"))).collect())
    assert sum(scores[key] >= 1 for key in keys) >= 0.95 * len(keys)
    assert sum(scores[name] >= 1 for name in identifiers) <= 0.05 * len(identifiers)


def test_empty_input_trains_neutral_model_and_returns_no_secrets(spark):
    neutral_model = train_randomness_model(generate_training_samples(table(spark, [])))
    assert set(neutral_model.log_ratios) == {0}
    assert find_secrets(table(spark, []), neutral_model).collect() == []
