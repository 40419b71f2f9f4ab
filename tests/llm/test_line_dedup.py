"""Test line deduplication and banded edit distance against standard Levenshtein distance, using synthetic typos."""

import random
from collections import Counter

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_TEXTS, generate_text, table
from tests.support import NO_BROADCAST
from tillhouse.llm import line_dedup
from tillhouse.llm.edit_distance import (
    banded_levenshtein,
    bigram_parity,
    passes_parity_filter,
)
from tillhouse.llm.line_dedup import LineJoinConfig, dedup_lines, drop_repeated_lines
from tillhouse.session import session_settings
from tillhouse.sources.tables import create_local_dataframe


def add_typos(text, num_edits, rng, alphabet="ab é😀"):
    characters = list(text)
    for _ in range(num_edits):
        idx = rng.randint(0, len(characters))
        characters[idx : idx + rng.randint(0, 1)] = rng.choice(["", *alphabet])
    return "".join(characters)


def is_within_edit_distance(left, right, max_edits):
    if abs(len(left) - len(right)) > max_edits:
        return False
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
        if min(row) > max_edits:
            return False
    return row[-1] <= max_edits


def brute_force_line_dedup(rows, join):
    seen = set()
    for doc_id, text in rows:
        kept_lines, n_repeated, n_similar = [], 0, 0
        for raw_line in [] if text is None else text.split("\n"):
            line = raw_line.strip(" \t\r")
            candidates = (
                other for other in seen if min(len(line), len(other)) >= join.min_length
            )
            if line and line in seen:
                n_repeated += 1
            elif any(
                is_within_edit_distance(line, other, join.max_edits)
                for other in candidates
            ):
                n_similar += 1
            else:
                kept_lines.append(raw_line)
            seen.add(line)
        yield doc_id, text and "\n".join(kept_lines), len(
            kept_lines
        ) + n_repeated + n_similar, n_repeated, n_similar


@pytest.mark.parametrize("bound", [0, 2, 5])
def test_banded_distance_matches_levenshtein_and_filter_has_no_false_negatives(
    spark, bound
):
    rng = random.Random(bound)
    texts = [
        "".join(rng.choices("ab😀", k=rng.choice([0, 1, 3, 8, 20, 90])))
        for _ in range(1500)
    ]
    rows = [(text, add_typos(text, rng.randint(0, 8), rng)) for text in texts]
    df = create_local_dataframe(spark, rows, "a string, b string")
    a, b = F.col("a"), F.col("b")
    passes = passes_parity_filter(bigram_parity(a), bigram_parity(b), bound)
    for actual, expected, passed in df.select(
        banded_levenshtein(a, b, bound), F.levenshtein(a, b), passes
    ).collect():
        assert actual == min(expected, bound + 1)
        assert passed or expected > bound


@pytest.mark.parametrize(
    "join", [LineJoinConfig(slice_lines=5), LineJoinConfig(max_edits=3, min_length=8)]
)
def test_line_dedup_matches_brute_force(spark, join):
    rng = random.Random(7)
    originals = [
        generate_text(length, 40)[:length]
        for length in (7, 9, 10, 11, 15, 16, 17, 31, 32, 33, 64, 65, 127)
    ]
    lines = [
        add_typos(line, rng.randint(0, 5), rng)
        for line in [*originals, "a" * 20]
        for _ in range(22)
    ]
    rng.shuffle(lines)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "\n".join(["Header", *lines[i : i + 7], "", " Header\r"])
            for i in range(0, 308, 7)
        ),
    ]
    rows = [
        *enumerate([*texts, "Header\none"]),
        (None, f"{lines[0]}\nonly in the last"),
    ]
    expected = list(brute_force_line_dedup(rows, join))
    docs_df = table(spark, [*reversed(rows), rows[9]]).withColumn(
        "n_lines", F.lit("stale")
    )
    result_df = dedup_lines(docs_df, join)
    assert result_df.columns == [*docs_df.columns, "n_repeated", "n_similar"]
    actual = result_df.select(
        "doc_id", "text", "n_lines", "n_repeated", "n_similar"
    ).collect()
    assert Counter(map(tuple, actual)) == Counter([*expected, expected[9]])


def test_templated_lines_are_deduplicated_with_few_candidate_pairs(spark, monkeypatch):
    rng, pair_counts = random.Random(9), []
    numbers = [rng.randrange(10 ** rng.choice([3, 4, 4, 9])) for _ in range(3000)]
    rows = [
        (doc_id, f"You are visitor number {number} to this page 😀")
        for doc_id, number in enumerate(numbers)
    ]
    docs_df = create_local_dataframe(spark, rows, "doc_id long, text string")
    original_verify = line_dedup._verify

    def verify_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(line_dedup, "_verify", verify_spy)
    with session_settings(spark, NO_BROADCAST):
        actual = drop_repeated_lines(docs_df, LineJoinConfig(slice_lines=100)).collect()
    visits = pa.table(
        {"id": range(len(numbers)), "number": [str(number) for number in numbers]}
    )
    reference_sql = "FROM v AS a ANTI JOIN v AS b ON b.id < a.id AND levenshtein(a.number, b.number) <= 2 SELECT id"
    assert sorted(row[:1] for row in actual) == sorted(
        duckdb.from_arrow(visits).query("v", reference_sql).fetchall()
    )
    assert sum(pair_counts) < 20 * len(rows)


def test_compares_long_lines_in_full_and_drops_emptied_documents(spark):
    line = generate_text(1, 8000)
    rows = [
        (1, line),
        (2, f"x{line[:-1]}\n"),
        (3, line + "end"),
        (4, None),
        (5, ""),
        (6, line + "\nnew"),
    ]
    deduped_df = drop_repeated_lines(table(spark, rows)).select("doc_id", "text")
    assert dict(deduped_df.collect()) == {
        1: line,
        3: line + "end",
        4: None,
        5: "",
        6: "new",
    }


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(table(spark, [])).collect() == []
