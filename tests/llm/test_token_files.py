"""Tests for token files: exact round trips, selective reads and detection of deliberately injected corruption."""

import io
from collections import Counter

import numpy as np
import pytest
import zstandard

from tests.llm.support import EDGE_CASE_TEXTS, generate_text, table, reference_token_ids
from tillhouse.llm import seekable
from tillhouse.llm.queries import TOKENIZER
from tillhouse.llm.token_files import read_token_files, write_token_files
from tillhouse.llm.tokens import encode_documents, tokenizer_path


def decode_token_ids(row):
    return np.frombuffer(row.ids, "<u4").tolist()


@pytest.mark.parametrize("name", [TOKENIZER, "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(spark, name):
    fragments = [
        *"aZé9' \n\t.ß×你😀\u00a0\u0085\u001c\u00ad",
        "  ",
        "'s",
        "'ll",
        " the",
        "<|endoftext|>",
    ]
    rng = np.random.default_rng(6)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choice(fragments, rng.integers(1, 40))) for _ in range(3000)),
    ]
    actual = encode_documents(
        table(spark, enumerate(texts)), tokenizer_path(name), 2
    ).collect()
    assert [decode_token_ids(row) for row in sorted(actual)] == [
        reference_token_ids(text, 2, name) for text in texts
    ]


@pytest.mark.parametrize("texts", [[None], ["", None], [" "]])
def test_encodes_batch_of_null_or_blank_texts(spark, texts):
    actual = encode_documents(
        table(spark, enumerate(texts)), tokenizer_path(TOKENIZER), 2
    ).collect()
    assert [decode_token_ids(row) for row in sorted(actual)] == [
        reference_token_ids(text, 2) for text in texts
    ]


def test_token_files_round_trip_in_id_order_and_are_zstandard_compatible(
    spark, tmp_path
):
    rows = [
        (97 * n % 211 - 50, text)
        for n, text in enumerate(
            [*EDGE_CASE_TEXTS, *(generate_text(n, n) for n in range(150))]
        )
    ]
    rows += [rows[30], (rows[31][0], "another text"), (None, "no id")]
    write_token_files(
        table(spark, rows),
        str(tmp_path),
        tokenizer_path(TOKENIZER),
        end_id=2,
        file_tokens=2000,
    )
    files = sorted((tmp_path / "frames").glob("*.zst"))
    compressed = b"".join(file.read_bytes() for file in files)
    reader = zstandard.ZstdDecompressor().stream_reader(
        compressed, read_across_frames=True
    )
    (tmp_path / "frames" / "00000000-000000-lost.zst").write_bytes(
        b"left by a lost executor"
    )

    actual = sorted(
        read_token_files(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    assert Counter((row.doc_id, *decode_token_ids(row)) for row in actual) == Counter(
        (n, *reference_token_ids(text, 2)) for n, text in rows
    )
    assert [row.doc_id for row in actual] == [*sorted(n for n, _ in rows[:-1]), None]
    assert [row.start for row in actual] == np.cumsum(
        [0, *(row.n_tokens for row in actual[:-1])]
    ).tolist()
    assert len(files) > 5 and np.frombuffer(reader.read(), "<u2").tolist() == [
        n for row in actual for n in decode_token_ids(row)
    ]

    files[0].write_bytes(b"\0" * 8 + files[0].read_bytes()[8:])
    requested_df = table(
        spark, [(actual[1].doc_id, ""), (actual[100].doc_id, ""), (10**9, "")]
    )
    assert sorted(read_token_files(spark, str(tmp_path), requested_df).collect()) == [
        actual[1],
        actual[100],
    ]


def test_empty_table_produces_empty_corpus(spark, tmp_path):
    write_token_files(
        table(spark, []), str(tmp_path), tokenizer_path(TOKENIZER), end_id=2
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_reader_detects_corrupt_frames_and_truncated_files():
    stream = io.BytesIO()
    writer = seekable.Writer(stream, id_bytes=4, level=3)
    writer.add(7, np.array([70_000, 1, 2]))
    writer.add(None, np.array([5]))
    writer.finish()
    corrupted = stream.getvalue().replace(
        (70_000).to_bytes(4, "little"), (70_001).to_bytes(4, "little")
    )
    reader = seekable.Reader(io.BytesIO(corrupted))
    assert reader.doc_ids == [7, None] and reader.ids(1).tolist() == [5]
    with pytest.raises(seekable.CorruptFileError, match="checksum"):
        reader.ids(0)
    for truncated in (corrupted[:-1], corrupted[1:], b""):
        with pytest.raises(seekable.CorruptFileError):
            seekable.Reader(io.BytesIO(truncated))
