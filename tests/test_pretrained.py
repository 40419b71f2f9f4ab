"""Tests for the ONNX encoder, which must match the token encoder given the same weights."""

import numpy as np

from tests.onnx_lookup_model import export_lookup_model
from tillhouse.retrieval.pretrained import OnnxSentenceModel


def test_text_exceeding_max_tokens_is_not_truncated(tmp_path):
    model = OnnxSentenceModel(
        export_lookup_model({"a": [1.0, 0.0], "b": [0.0, 1.0]}, tmp_path), max_tokens=4
    )
    assert model(["b", "a " * 9 + "b", "", "a"]).tolist() == [
        [0, 1],
        [9, 1],
        [0, 0],
        [1, 0],
    ]
