"""Tests for column expressions. The malformed values are synthetic."""

import hashlib
import random
from datetime import date
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillhouse.functions import dates, money, parsing, text
from tillhouse.session import session_settings
from tillhouse.sources.tables import create_local_dataframe


def evaluate_expression(spark, expression, values, data_type="string"):
    df = create_local_dataframe(
        spark, [(value,) for value in values], f"value {data_type}"
    )
    return dict(df.select("value", expression(F.col("value"))).collect())


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("parse", "readable", "unreadable"),
    [
        (
            parsing.lenient_amount,
            {
                "$1,234.50": 1234.5,
                "(12.5)": 12.5,
                "20%": 20.0,
                "-.5": -0.5,
                "1.2E3": 1.23,
                "-$7 net": -7.0,
            },
            ["5.", "1.2.3", "n/a", "", "-", "+", "1-", "１２", "9" * 400, None],
        ),
        (
            parsing.lenient_count,
            {"1,200": 1200, "+7 pcs": 7, "3.0": 30, "-2147483648": -(2**31), "007": 7},
            ["1-2", "two", "", "2147483648", "99999999999", None],
        ),
        (
            parsing.calendar_date,
            {
                "2016-11-08": date(2016, 11, 8),
                " 1/2/2020 ": date(2020, 1, 2),
                "02/29/2024": date(2024, 2, 29),
            },
            [
                "2/30/2016",
                "13/1/2020",
                "2020-1-5",
                "2020",
                "1/2/20",
                "2020-01-05\n",
                "\t1/2/2020",
                "0000-01-01",
                None,
            ],
        ),
        (
            parsing.strict_number,
            {"1e3": 1000.0, "5.": 5.0, "-.5": -0.5},
            ["NaN", "inf", "1e999", "1d", ".", "$1"],
        ),
        (
            parsing.strict_integer,
            {"+5": 5, str(2**63 - 1): 2**63 - 1},
            [str(2**63), "5.0", " 5", ""],
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_parsers_return_null_for_malformed_input(
    spark, ansi, parse, readable, unreadable
):
    expected = readable | dict.fromkeys(unreadable)
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate_expression(spark, parse, expected) == expected


def test_single_spaced_trims_only_spaces(spark):
    expected = {
        "  a   b ": "a b",
        "\ta": " a",
        "a\xa0 b": "a  b",
        "a \t\r\n b": "a b",
        "a\x0bb\xa0": "a b ",
        " ": "",
    }
    assert evaluate_expression(spark, text.single_spaced, expected) == expected


def test_fingerprint_skips_nulls_except_in_blank_if_null_columns(spark):
    df = create_local_dataframe(
        spark,
        [("é", None, None, date(2020, 1, 2))],
        "a string, b string, c int, d date",
    )
    fingerprint = df.select(
        text.row_fingerprint(["a", "b", "c", "d"], blank_if_null=["c"])
    ).first()[0]
    assert fingerprint == hashlib.sha256("é||||2020-01-02".encode()).hexdigest()


def test_plain_decimal_returns_shortest_positional_notation(spark):
    rng = random.Random(1)
    numbers = [12.0, 0.0, 0.0004, -1e-7, 1e7, 12345678.9, 0.1 + 0.2, 1e22, 1.5e-300]
    numbers += [
        round(rng.uniform(-1, 1) * 10 ** rng.randint(-4, 14), rng.randint(0, 12))
        for _ in range(5_000)
    ]
    expected = {
        number + 0.0: np.format_float_positional(number + 0.0, trim="0")
        for number in numbers
    }
    assert (
        evaluate_expression(spark, text.plain_decimal, expected, "double") == expected
    )


def test_ship_speed_buckets(spark):
    expected = {
        None: "Unknown",
        -1: "0-2 days",
        2: "0-2 days",
        3: "3-5 days",
        5: "3-5 days",
        6: "6+ days",
    }
    assert (
        evaluate_expression(spark, dates.ship_speed_bucket, expected, "int") == expected
    )


def test_january_sunday_can_fall_in_previous_iso_year(spark):
    attributes = (
        spark.range(1)
        .select(*dates.calendar_attributes(F.lit(date(2016, 1, 3))).values())
        .first()
    )
    assert attributes == (2016, 1, "Q1", 1, "January", "2016-01", 53, 3, "Sun", 0)


@pytest.mark.parametrize("partitions", [1, 7])
def test_total_matches_decimal_sum_regardless_of_partitioning(spark, partitions):
    rng = random.Random(2)
    amounts = [Decimal(rng.randint(-(10**11), 10**11)).scaleb(-4) for _ in range(5_000)]
    df = create_local_dataframe(
        spark, [(float(amount),) for amount in amounts], "amount double"
    ).repartition(partitions)
    assert df.agg(money.total("amount")).first()[0] == float(sum(amounts))


def test_total_preserves_amounts_not_representable_in_fixed_point(spark):
    groups = {
        "cancels": [0.1, 0.2, -0.3],
        "tiny": [1e-9, 1.0],
        "huge": [1e300, 1.0],
        "unknown": [None],
    }
    df = create_local_dataframe(
        spark,
        [(key, amount) for key in groups for amount in groups[key]],
        "key string, amount double",
    )
    totals = dict(df.groupBy("key").agg(money.total("amount")).collect())
    assert totals == {
        "cancels": 0.0,
        "tiny": 1.000000001,
        "huge": 1e300,
        "unknown": None,
    }


def test_total_is_exact_for_high_precision_and_large_amounts(spark):
    rng = random.Random(5)
    groups = [
        ["0.00001", "0.00002", "-0.00003"],
        ["100.12345", "5"],
        ["2e15", "0.00001", "-2e15"],
        ["9e18"] * 20,
    ]
    groups.append(
        [
            f"{rng.randint(-(10**14), 10**14)}e-{rng.randint(3, 18)}"
            for _ in range(2_000)
        ]
    )
    rows = [
        (key, float(amount)) for key, group in enumerate(groups) for amount in group
    ]
    totals_df = (
        create_local_dataframe(spark, rows, "key int, amount double")
        .groupBy("key")
        .agg(money.total("amount"))
    )
    assert [total for _, total in sorted(totals_df.collect())] == [
        float(sum(map(Decimal, group))) for group in groups
    ]


def test_plain_decimal_uses_fewest_significant_digits(spark):
    rng = random.Random(6)
    numbers = [2e23, 2.82879384806159e17, -1e7, 1.7e308, 3e-300]
    numbers += [
        float(f"{rng.randint(-(10**15), 10**15)}e{rng.randint(-40, 20)}")
        for _ in range(300)
    ]
    expected = {
        number: np.format_float_positional(number, trim="0") for number in numbers
    }
    assert evaluate_expression(spark, text.plain_decimal, numbers, "double") == expected


def test_money_arithmetic_avoids_floating_point_error(spark):
    amounts = {
        "three_dimes": 0.3,
        "dime": 0.1,
        "nothing": 0.0,
        "speck": 1e-9,
        "two_specks": 2e-9,
        "thrice": 3,
    }
    df = spark.range(1).withColumns(
        {name: F.lit(value) for name, value in amounts.items()}
    )
    result_df = df.select(
        money.subtract_amounts("three_dimes", "dime"),
        money.multiply_amount("dime", "thrice"),
        money.divide_amounts("three_dimes", "dime"),
        money.divide_amounts("dime", "nothing"),
        money.divide_amounts("speck", "two_specks"),
    )
    assert result_df.first() == (0.2, 0.3, 3.0, None, 0.5)
