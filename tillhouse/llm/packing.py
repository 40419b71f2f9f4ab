"""Pack tokenized documents into training sequences with little padding.

Documents are split into pieces at multiples of the context window. Only the histogram of piece lengths is collected to
the driver, where :mod:`tillhouse.llm.packing_plan` builds a packing plan by non-negative least squares. Each piece is
then ranked among pieces of the same length, and its rank determines its sequence and offset.
"""

from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.arrays import evaluate_once
from tillhouse.llm.frames import add_exclusive_prefix_sums
from tillhouse.llm.packing_plan import Pack, plan_packs
from tillhouse.llm.tokens import ID_TYPE, encode_documents
from tillhouse.operators.sizing import repartition_for_parallelism
from tillhouse.sources.scratch import intermediates, materialize
from tillhouse.sources.tables import create_local_dataframe

_SLOT_SCHEMA = "length long, first_rank long, pieces long, first_sequence long, per_sequence long, first_offset long"


def pack_documents(
    documents: DataFrame, tokenizer_file: str, window: int, end_id: int, depth: int = 3
) -> DataFrame:
    """Tokenize ``(doc_id, text)`` rows, append ``end_id`` to each, and pack into sequences of up to ``window`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` (token offset in the document), ``length``, ``ids``,
    ``doc_tokens``, ``sequence_id`` (consecutive from 0) and ``offset`` in that sequence. A document is split only if it
    exceeds the window, and is never truncated. Pieces of equal length are assigned in ``doc_id`` order, nulls first.

    Null or empty text produces one piece containing only the end id. Duplicate rows are packed separately. Other
    columns are ignored, and empty input returns an empty result.
    """
    if window < 1 or depth < 1:
        raise ValueError("window and depth must be at least 1.")
    spark = documents.sparkSession
    pieces = materialize(
        _split_into_pieces(
            encode_documents(
                repartition_for_parallelism(documents), tokenizer_file, end_id
            ),
            window,
        )
    )
    packs = plan_packs(dict(pieces.groupBy("length").count().collect()), window, depth)
    # Safe to broadcast: slots are derived from packs, whose count is bounded by the window rather than the corpus size.
    slots = F.broadcast(
        create_local_dataframe(spark, list(_iter_slots(packs)), _SLOT_SCHEMA)
    )
    with intermediates(spark) as checkpoint:
        piece_metadata = pieces.select("piece", "length", "doc_id", "start")
        ranked = add_exclusive_prefix_sums(
            piece_metadata,
            {"rank": F.lit(1)},
            ["doc_id", "start", "piece"],
            checkpoint,
            within=["length"],
        )
        rank_in_slot = F.col("rank") - F.col("first_rank")
        rank_in_sequence = rank_in_slot % F.col("per_sequence")
        matched = ranked.join(slots, "length").filter(
            (rank_in_slot >= 0) & (rank_in_slot < F.col("pieces"))
        )
        assignments = materialize(
            matched.select(
                "piece",
                (
                    F.col("first_sequence")
                    + F.floor(rank_in_slot / F.col("per_sequence"))
                ).alias("sequence_id"),
                (F.col("first_offset") + rank_in_sequence * F.col("length")).alias(
                    "offset"
                ),
            )
        )
    return pieces.join(assignments.hint("shuffle_hash"), "piece").drop("piece")


def fill_sequences(pieces: DataFrame, window: int, pad_id: int) -> DataFrame:
    """Assemble packed pieces into ``(sequence_id, ids, lengths)`` training rows.

    ``lengths`` gives the document boundaries for masking. A sequence is padded to the window unless its length is
    already a power of two.
    """
    sorted_parts = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(sorted_parts.alias("parts"))
    num_tokens = F.aggregate(
        "parts.length", F.lit(0).cast("long"), lambda acc, length: acc + length
    )
    padded_length = (
        F.when(F.bit_count(num_tokens) == 1, num_tokens).otherwise(window).cast("int")
    )
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padded_ids = F.rpad(
        ids,
        padded_length * ID_TYPE.itemsize,
        F.lit(pad_id.to_bytes(ID_TYPE.itemsize, "little")),
    )
    return sequences.select(
        "sequence_id", padded_ids.alias("ids"), F.col("parts.length").alias("lengths")
    )


def _split_into_pieces(encoded: DataFrame, window: int) -> DataFrame:
    """Split each document into pieces of at most ``window`` tokens, each with a unique ``piece`` id."""
    id_bytes = ID_TYPE.itemsize
    with_token_counts = encoded.withColumn(
        "doc_tokens", (F.octet_length("ids") / id_bytes).cast("long")
    )
    start_positions = F.sequence(
        F.lit(1), F.octet_length("ids"), F.lit(window * id_bytes)
    )
    parts = evaluate_once(
        F.col("ids"),
        lambda ids: F.transform(
            start_positions, lambda pos: F.substring(ids, pos, window * id_bytes)
        ),
    )
    return with_token_counts.select(
        "doc_id", "doc_tokens", F.posexplode(parts).alias("part", "ids")
    ).select(
        F.monotonically_increasing_id().alias("piece"),
        "doc_id",
        (F.col("part").cast("long") * window).alias("start"),
        (F.octet_length("ids") / id_bytes).cast("long").alias("length"),
        "ids",
        "doc_tokens",
    )


def _iter_slots(packs: list[Pack]) -> Iterator[tuple]:
    """Yield one slot per distinct length in each pack, mapping a range of piece ranks to sequences and offsets."""
    next_rank, sequence_id = Counter(), 0
    for lengths, repeats in packs:
        offset = 0
        for length, per_sequence in Counter(lengths).items():
            yield length, next_rank[
                length
            ], per_sequence * repeats, sequence_id, per_sequence, offset
            next_rank[length] += per_sequence * repeats
            offset += per_sequence * length
        sequence_id += repeats
