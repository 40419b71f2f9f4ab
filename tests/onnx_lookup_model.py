"""A fake sentence encoder for tests: a token embedding table exported in the same two files as a real encoder.

The single-node graph is serialized directly as protobuf fields, so the tests do not need the ``onnx`` package.
"""

from pathlib import Path

import numpy as np
from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers

_FLOAT, _INT64 = 1, 7


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )


def _encode_message(*fields: tuple[int, int | bytes]) -> bytes:
    """Encode ``(field number, value)`` pairs as a protobuf message."""
    return b"".join(
        (
            _encode_varint(field_number << 3) + _encode_varint(value)
            if isinstance(value, int)
            else _encode_varint(field_number << 3 | 2)
            + _encode_varint(len(value))
            + value
        )
        for field_number, value in fields
    )


def _build_lookup_model(embeddings: np.ndarray) -> bytes:
    """Build a serialized ONNX model that maps ``input_ids`` to rows of ``embeddings``."""

    def encode_value_info(name: bytes, element_type: int) -> bytes:
        return _encode_message(
            (1, name), (2, _encode_message((1, _encode_message((1, element_type)))))
        )

    vocab_size, dim = embeddings.shape
    weights = _encode_message(
        (1, vocab_size),
        (1, dim),
        (2, _FLOAT),
        (8, b"table"),
        (9, embeddings.astype("<f4").tobytes()),
    )
    gather_node = _encode_message(
        (1, b"table"), (1, b"input_ids"), (2, b"per_token"), (4, b"Gather")
    )
    io_fields = [
        (11, encode_value_info(b"input_ids", _INT64)),
        (12, encode_value_info(b"per_token", _FLOAT)),
    ]
    graph = _encode_message((1, gather_node), (2, b"lookup"), (5, weights), *io_fields)
    return _encode_message((1, 8), (7, graph), (8, _encode_message((2, 13))))


def export_lookup_model(weights: dict[str, list[float]], folder: Path) -> str:
    """Write ``tokenizer.json`` and ``model.onnx`` into a folder, and return it."""
    vocabulary = {token: token_id for token_id, token in enumerate(["[UNK]", *weights])}
    tokenizer = Tokenizer(models.WordLevel(vocabulary, unk_token="[UNK]"))
    ascii_normalizer = normalizers.Replace(Regex("[^A-Za-z0-9 ]+"), " ")
    tokenizer.normalizer = normalizers.Sequence(
        [ascii_normalizer, normalizers.Lowercase()]
    )
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    (folder / "tokenizer.json").write_text(tokenizer.to_str())
    (folder / "model.onnx").write_bytes(
        _build_lookup_model(np.pad(list(weights.values()), [(1, 0), (0, 0)]))
    )
    return str(folder)
