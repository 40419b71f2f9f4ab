"""Embed texts with a pretrained sentence encoder that runs on the executors."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.retrieval.vectors import as_unit_vectors
from tillhouse.sources.filesystem import get_arrow_fs_and_path

BATCH_SIZE = 1_000

SentenceModel = Callable[[list[str]], np.ndarray]


@dataclass(frozen=True)
class PretrainedEncoder:
    """Batched text encoder. ``load_model`` runs once per task and returns a function that maps texts to a matrix."""

    load_model: Callable[[], SentenceModel]
    batch_size: int = BATCH_SIZE

    @classmethod
    def from_onnx(cls, folder: str) -> "PretrainedEncoder":
        """Create an encoder that loads an :class:`OnnxSentenceModel` from ``folder``."""
        return cls(partial(OnnxSentenceModel, folder))

    def embed(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add an ``embedding`` column computed from ``text_col``."""

        @F.arrow_udf("array<double>")
        def embed_batches(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
            model = self.load_model()
            for array in arrays:
                texts = array.fill_null("").to_pylist()
                batches = (
                    texts[start : start + self.batch_size]
                    for start in range(0, len(texts), self.batch_size)
                )
                vectors = np.concatenate(
                    [model(batch) for batch in batches], dtype=np.float64
                )
                vectors[array.is_null().to_numpy(zero_copy_only=False)] = 0
                yield as_unit_vectors(vectors)

        return df.withColumn("embedding", embed_batches(text_col))


class OnnxSentenceModel:
    """A sentence encoder exported as ``model.onnx`` and ``tokenizer.json`` into a folder that executors can read.

    The model's first output must hold one vector per token, and a text points the way of their mean. A text of more
    than ``max_tokens`` is read in several windows rather than cut off.
    """

    def __init__(self, folder: str, max_tokens: int = 256) -> None:
        try:
            import onnxruntime
            import tokenizers
        except ImportError as error:
            raise ImportError(
                "ONNX encoders need onnxruntime and tokenizers on every executor."
            ) from error

        fs, root = get_arrow_fs_and_path(folder)
        with fs.open_input_stream(f"{root}/tokenizer.json") as stream:
            self._tokenizer = tokenizers.Tokenizer.from_buffer(stream.read())
        self._tokenizer.enable_truncation(max_tokens)
        self._tokenizer.enable_padding()

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        with fs.open_input_stream(f"{root}/model.onnx") as stream:
            self._session = onnxruntime.InferenceSession(
                stream.read(), options, ["CPUExecutionProvider"]
            )

    def __call__(self, texts: list[str]) -> np.ndarray:
        windows_per_text = [
            [encoding, *encoding.overflowing]
            for encoding in self._tokenizer.encode_batch(texts)
        ]
        windows = list(chain.from_iterable(windows_per_text))
        ids = np.array([window.ids for window in windows], dtype=np.int64)
        mask = np.array([window.attention_mask for window in windows], dtype=np.int64)

        available_inputs = {
            "input_ids": ids,
            "attention_mask": mask,
            "token_type_ids": np.zeros_like(ids),
        }
        inputs = {
            spec.name: available_inputs[spec.name]
            for spec in self._session.get_inputs()
        }
        token_embeddings = self._session.run(None, inputs)[0]

        window_sums = np.einsum(
            "wtd,wt->wd", token_embeddings, mask.astype(token_embeddings.dtype)
        )
        window_offsets = np.cumsum([0, *map(len, windows_per_text[:-1])])
        return np.add.reduceat(window_sums, window_offsets)
