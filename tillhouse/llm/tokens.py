"""Encode documents as token ids with the ``tokenizers`` library."""

import json
import os
import re
import struct
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillhouse.llm.batches import split_batches_by_text_size

# DataFrames store a document's token ids as a single binary value: a packed array of this dtype.
ID_TYPE = np.dtype("<u4")

_MAX_CACHE_BYTES = 48 << 20
# Byte-level BPE maps printable Latin-1 bytes to themselves and all other bytes to code points starting at 256.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_CODE_POINT = {
    byte: 256 + index for index, byte in enumerate(_NON_PRINTABLE_BYTES)
}
_LATIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode_documents(
    documents: DataFrame, tokenizer_file: str, end_id: int
) -> DataFrame:
    """Tokenize ``(doc_id, text)`` rows into ``(doc_id, ids)`` without truncation, appending ``end_id`` to each."""
    encode = make_batch_encoder(documents.sparkSession, tokenizer_file, end_id)
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, "doc_id long, ids binary"
    )


def make_batch_encoder(
    spark: SparkSession, tokenizer_file: str, end_id: int
) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Return a function that maps ``(doc_id, text)`` batches to ``(doc_id, ids)`` batches in a task, preserving order.

    Null text is treated as empty, and special token strings in the input are encoded as ordinary text. The tokenizer
    file is read on the driver and broadcast.
    """
    # Workers reuse broadcast values across tasks, so storing the encoder here also preserves its word cache.
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text(encoding="utf-8")}
    )

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_text_size(batches):
            if "encoder" not in broadcast.value:
                broadcast.value["encoder"] = _CachingEncoder(
                    broadcast.value["definition"], end_id
                )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": broadcast.value["encoder"].encode(batch["text"]),
                }
            )

    return encode


def _is_plain_byte_level_bpe(definition: dict) -> bool:
    """Return whether the tokenizer is plain byte-level BPE, which starts a new token at the space before each word."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not definition["normalizer"]
        and all(token["special"] for token in definition["added_tokens"])
    )


class _CachingEncoder:
    """Tokenizer wrapper that caches token ids per distinct word. Its output matches tokenizing each text in full."""

    def __init__(self, definition: str, end_id: int) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._end = np.array([end_id], ID_TYPE).tobytes()
        self._by_words = _is_plain_byte_level_bpe(json.loads(definition))
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> list[bytes]:
        texts = pa.concat_arrays([texts.fill_null("").cast(pa.large_string())])
        if not self._by_words:
            return [self._ask(text) + self._end for text in texts.to_pylist()]
        text_offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1)
        word_offsets = _find_word_boundaries(
            np.frombuffer(texts.buffers()[2], np.uint8, text_offsets[-1]), text_offsets
        )
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), texts.buffers()[2]
        )
        ids = self._look_up(words)
        id_offsets = np.frombuffer(ids.buffers()[1], np.int64, len(ids) + 1)[
            np.searchsorted(word_offsets, text_offsets)
        ]
        packed_ids = ids.buffers()[2].to_pybytes()
        return [
            packed_ids[start:stop] + self._end
            for start, stop in zip(id_offsets.tolist(), id_offsets[1:].tolist())
        ]

    def _look_up(self, words: pa.Array) -> pa.Array:
        num_cached = (
            len(self._words)
            if self._words.nbytes + self._ids.nbytes < _MAX_CACHE_BYTES
            else 0
        )
        # Dictionary encoding orders values by first occurrence, so cached words keep their indices.
        encoded = pa.concat_arrays(
            [self._words[:num_cached], words]
        ).dictionary_encode()
        new_ids = pa.array(
            map(
                self._ask,
                encoded.dictionary[num_cached:].to_numpy(zero_copy_only=False),
            ),
            pa.large_binary(),
        )
        self._words, self._ids = encoded.dictionary, pa.concat_arrays(
            [self._ids[:num_cached], new_ids]
        )
        return self._ids.take(encoded.indices[num_cached:])

    def _ask(self, text: str) -> bytes:
        """Encode text as packed token ids. A single Latin-script word skips pre-tokenization for a 3x speedup."""
        if self._by_words and _LATIN_WORD.fullmatch(text):
            byte_level_text = (
                text.encode().decode("latin-1").translate(_BYTE_TO_CODE_POINT)
            )
            ids = [token.id for token in self._model.tokenize(byte_level_text)]
        else:
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which UTF-8 data can be split without changing its tokenization.

    Splits occur between texts, before a space next to visible ASCII, and where an ASCII non-letter follows an ASCII letter.
    """
    is_visible = (data > 0x20) & (data < 0x7F)
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, dtype=bool)
    is_boundary[1:-2] = (data[1:-1] == 0x20) & (is_visible[:-2] | is_visible[2:])
    is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
