"""Read and write a tokenized corpus as seekable Zstandard files with random access to documents.

A corpus folder contains ``frames/``, the :mod:`tillhouse.llm.seekable` files; ``index/``, a Parquet table mapping each
document to its file and frame; and ``files/``, a Parquet table of each file's token offset. Each task attempt uses
unique file names, and only files listed in the committed tables are read, so executor loss cannot corrupt the corpus.
"""

import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillhouse.llm import seekable
from tillhouse.llm.frames import add_exclusive_prefix_sums
from tillhouse.llm.tokens import ID_TYPE, make_batch_encoder
from tillhouse.operators.sizing import get_shuffle_partitions
from tillhouse.sources import filesystem
from tillhouse.sources.scratch import intermediates

_INDEX_SCHEMA = "doc_id long, file string, frame long, n_tokens long"
_FILES_SCHEMA = "file string, n_tokens long, tokens_before long"
_MAX_DOCUMENTS_PER_FILE = 250_000
_IDS_PER_BATCH = 1 << 20


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    file_tokens: int = 1 << 27,
    level: int = 3,
) -> None:
    """Tokenize ``(doc_id, text)`` rows, append ``end_id`` to each, and write them to a new ``folder`` in id order.

    A new file is started once the current one reaches ``file_tokens`` tokens; documents are never split across files.
    Token ids use two bytes if the vocabulary fits, otherwise four. Null or empty text is encoded as just ``end_id``.
    Rows with duplicate ids are all written, ordered by text hash, and null ids sort last. Other columns are ignored.
    Empty input produces a corpus with no token files.
    """
    spark = documents.sparkSession
    folder = filesystem.qualify_path(spark, folder)
    max_token_id = max(
        end_id, *Tokenizer.from_file(tokenizer_file).get_vocab().values()
    )
    sort_keys = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text")]
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    encode = make_batch_encoder(spark, tokenizer_file, end_id)

    def encode_and_write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _write_partition(
            encode(batches),
            folder,
            2 if max_token_id < 1 << 16 else 4,
            file_tokens,
            level,
        )

    filesystem.make_folder(spark, f"{folder}/frames")
    with intermediates(spark) as materialize:
        sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        sorted_texts.mapInArrow(encode_and_write, _INDEX_SCHEMA).write.parquet(
            f"{folder}/index"
        )
        counts = materialize(
            _read_index(spark, folder)
            .groupBy("file")
            .agg(F.sum("n_tokens").alias("n_tokens"))
        )
        add_exclusive_prefix_sums(
            counts, {"tokens_before": F.col("n_tokens")}, ["file"], materialize
        ).write.parquet(f"{folder}/files")


def read_token_files(
    spark: SparkSession, folder: str, doc_ids: DataFrame | None = None
) -> DataFrame:
    """Read a corpus as ``(doc_id, start, n_tokens, ids)``, where ``start`` is the document's global token offset.

    If ``doc_ids`` is given, only those documents' frames are read and decompressed; unknown ids are ignored.
    A frame checksum mismatch fails the job.
    """
    folder = filesystem.qualify_path(spark, folder)
    files = spark.read.schema(_FILES_SCHEMA).parquet(f"{folder}/files")
    if doc_ids is None:
        requests = files.withColumn("frames", F.lit(None).cast("array<long>"))
    else:
        matched = _read_index(spark, folder).join(
            doc_ids.select("doc_id"), "doc_id", "left_semi"
        )
        requests = files.join(
            matched.groupBy("file").agg(
                F.sort_array(F.collect_list("frame")).alias("frames")
            ),
            "file",
        )
    repartitioned = requests.repartition(get_shuffle_partitions(spark))
    return repartitioned.mapInArrow(
        partial(_read_files, folder=folder),
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")


def _write_partition(
    batches: Iterable[pa.RecordBatch],
    folder: str,
    id_bytes: int,
    file_tokens: int,
    level: int,
) -> Iterator[pa.RecordBatch]:
    """Write sorted documents to files whose names preserve the sort order, and yield their index rows."""
    file_system, path = filesystem.get_arrow_fs_and_path(folder)
    documents = (
        pair
        for batch in batches
        for pair in zip(batch["doc_id"].to_pylist(), batch["ids"].to_pylist())
    )
    for file_index, first_document in enumerate(documents):
        file_name = f"{TaskContext.get().partitionId():08d}-{file_index:06d}-{uuid.uuid4().hex}.zst"
        doc_ids, token_counts, total_tokens = [], [], 0
        with file_system.open_output_stream(
            f"{path}/frames/{file_name}", compression=None, buffer_size=1 << 20
        ) as stream:
            writer = seekable.Writer(stream, id_bytes, level)
            for doc_id, encoded in chain([first_document], documents):
                ids = np.frombuffer(encoded, ID_TYPE)
                writer.add(doc_id, ids)
                doc_ids.append(doc_id)
                token_counts.append(len(ids))
                total_tokens += len(ids)
                if (
                    total_tokens >= file_tokens
                    or len(token_counts) >= _MAX_DOCUMENTS_PER_FILE
                ):
                    break
            writer.finish()
        locations = {
            "file": [file_name] * len(token_counts),
            "frame": range(len(token_counts)),
        }
        yield pa.record_batch(
            {
                "doc_id": pa.array(doc_ids, pa.int64()),
                **locations,
                "n_tokens": token_counts,
            }
        )


def _read_files(
    batches: Iterable[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    file_system, path = filesystem.get_arrow_fs_and_path(folder)
    for request in (row for batch in batches for row in batch.to_pylist()):
        with file_system.open_input_file(f"{path}/frames/{request['file']}") as stream:
            reader = seekable.Reader(stream)
            frames = np.array(request["frames"] or range(len(reader.doc_ids)))
            for batch_frames in np.split(
                frames,
                np.flatnonzero(np.diff(reader.starts[frames] // _IDS_PER_BATCH)) + 1,
            ):
                ids = [reader.ids(frame) for frame in batch_frames]
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(
                            [reader.doc_ids[frame] for frame in batch_frames],
                            pa.int64(),
                        ),
                        "start": reader.starts[batch_frames] + request["tokens_before"],
                        "n_tokens": [len(document) for document in ids],
                        "ids": [document.astype(ID_TYPE).tobytes() for document in ids],
                    }
                )
