"""Mix sources to target weights using weighted sampling without replacement (Efraimidis and Spirakis, 2006).

Each source has a word budget, which is first filled with as many full epochs as fit. For the remainder, each document
gets an exponentially distributed key divided by its quality weight, and documents are selected in key order until their
cumulative size meets the budget. Sums are distributed across tasks for any source size, and everything runs in the JVM.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.columns import document_key, text_or_empty
from tillhouse.llm.frames import (
    join_decisions,
    add_exclusive_prefix_sums,
    unpack_row_struct,
)
from tillhouse.operators.joins import Lookup, join_lookups
from tillhouse.operators.sizing import repartition_for_parallelism
from tillhouse.sources.scratch import Materializer, intermediates, materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_MIN_QUALITY = 1e-6
_UNIFORM_BITS = 52


@dataclass(frozen=True)
class MixtureConfig:
    """Target source weights and size of the mix.

    ``weights`` maps sources to weights; unlisted sources get zero. A sequence is instead assigned cyclically to the
    sources in code point order, nulls last. The mix contains ``share`` times the corpus's word count. Each source is
    capped at ``max_epochs`` epochs, and any shortfall is redistributed to the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    share: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        values = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not values or min(values) < 0 or self.share < 0 or self.max_epochs < 1:
            raise ValueError(
                "A mixture needs weights, no negative weight or share, and at least one epoch."
            )


def prose_quality() -> Column:
    """Return a quality weight in [0, 1]: the fraction of letters and whitespace in ``text``, to the fourth power."""
    num_non_prose_chars = F.length(F.regexp_replace("text", r"[\s\p{L}]+", ""))
    return F.pow(1 - F.try_divide(num_non_prose_chars, F.length("text")), 4)


def plan_mix(
    documents: DataFrame, mixture: MixtureConfig, quality: Column | None = None
) -> DataFrame:
    """Compute how many times each document ``(doc_id, text, source)`` appears in the mix.

    Returns one row per input row: ``doc_id``, ``size`` (word count), ``source_size``, ``target`` (the source's word
    budget), ``taken`` (words contributed across all copies), ``copies`` and ``source``. Documents are never truncated,
    so a source can miss its target by up to half a document. ``quality`` defaults to :func:`prose_quality`; null, NaN
    and non-positive weights are clamped to a small positive value. Results are deterministic for any partitioning.

    A null text has zero words, a null source forms its own group, and a source with no words is not sampled. Rows with
    the same id, text, source and quality are sampled as one document of their combined size. Ties between keys are
    broken by id, nulls last. Other columns are ignored, and empty input produces empty output.
    """
    copy_counts = _compute_copy_counts(documents, mixture, quality)
    return copy_counts.withColumn(
        "repeat", F.explode(F.sequence(F.lit(1), "rows"))
    ).select(
        F.col("doc.id").alias("doc_id"),
        "size",
        "source_size",
        "target",
        (F.col("copies") * F.col("size")).alias("taken"),
        "copies",
        "doc.source",
    )


def mix_documents(
    documents: DataFrame, mixture: MixtureConfig, quality: Column | None = None
) -> DataFrame:
    """Build the mix by emitting each row as many times as :func:`plan_mix` specifies, keeping its id and columns."""
    copy_counts = (
        _compute_copy_counts(documents, mixture, quality)
        .filter("copies > 0")
        .select("doc", "copies")
    )
    sampled = join_decisions(documents, _sampling_key(quality), copy_counts)
    return unpack_row_struct(
        sampled.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    )


def _sampling_key(quality: Column | None) -> Column:
    """Return a struct of the fields that sampling depends on. The default quality derives from the text, so is omitted."""
    key = document_key().withField("source", F.col("source"))
    return key if quality is None else key.withField("quality", quality.cast("double"))


def _compute_copy_counts(
    documents: DataFrame, mixture: MixtureConfig, quality: Column | None
) -> DataFrame:
    """Return one materialized ``(doc, rows, size, source_size, target, copies)`` row per distinct document."""
    weight = F.nanvl(
        (prose_quality() if quality is None else quality).cast("double"), F.lit(0.0)
    )
    doc_stats = repartition_for_parallelism(documents).select(
        _sampling_key(quality).alias("doc"),
        F.regexp_count(text_or_empty(), F.lit(_WORD_PATTERN))
        .cast("long")
        .alias("size"),
        F.greatest(weight, F.lit(_MIN_QUALITY)).alias("weight"),
    )
    random_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(mixture.seed), "doc"), 64 - _UNIFORM_BITS
    )
    exponential = -F.ln((random_bits + 0.5) / 2**_UNIFORM_BITS)
    sampling_cols = {
        "pool": F.struct("doc.source"),
        "words": F.expr("size * rows"),
        "key": exponential / F.col("weight"),
    }
    with intermediates(documents.sparkSession) as materializer:
        keyed_docs = materializer(
            doc_stats.groupBy(*doc_stats.columns)
            .agg(F.count("*").alias("rows"))
            .withColumns(sampling_cols)
        )
        sources = materializer(
            keyed_docs.groupBy("pool").agg(F.sum("words").alias("source_size"))
        )
        targets = materializer(
            _compute_source_targets(
                materializer(
                    _add_source_weights(sources, mixture.weights, materializer)
                ),
                mixture,
                materializer,
            )
        )
        ranked = add_exclusive_prefix_sums(
            keyed_docs,
            {"earlier": F.col("words")},
            ["key", "doc"],
            materializer,
            within=["pool"],
        )
        full_epochs = F.coalesce(
            F.floor(F.try_divide("target", "source_size")), F.lit(0)
        )
        remaining_budget = F.col("target") - full_epochs * F.col("source_size")
        copies = full_epochs + (
            F.col("earlier") + F.col("words") / 2 < remaining_budget
        ).cast("long")
        with_targets = join_lookups(
            materializer(ranked), [Lookup(targets, ["pool"])], "inner"
        )
        return materialize(
            with_targets.select(
                "doc", "rows", "size", "source_size", "target", copies.alias("copies")
            )
        )


def _add_source_weights(
    sources: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    materializer: Materializer,
) -> DataFrame:
    """Add each source's ``weight``."""
    source = F.col("pool.source")
    if isinstance(weights, Mapping):
        weight_cases = (
            F.when(source.eqNullSafe(F.lit(name)), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*weight_cases, F.lit(0.0)))
    with_null_flag = sources.withColumn("unnamed", source.isNull())
    numbered = add_exclusive_prefix_sums(
        with_null_flag, {"number": F.lit(1)}, ["unnamed", "pool"], materializer
    )
    weight = F.lit([float(weight) for weight in weights])[
        F.col("number") % len(weights)
    ]
    return numbered.select(*sources.columns, weight.alias("weight"))


def _compute_source_targets(
    sources: DataFrame, mixture: MixtureConfig, materializer: Materializer
) -> DataFrame:
    """Compute each source's ``target`` by water-filling: its weight times a common level, capped at its capacity.

    Sources saturate in order of capacity per unit weight. Assuming that all sources before a given one are saturated
    gives a lower bound on the level, which is exact for the first unsaturated source. The level is therefore the
    maximum of these bounds.
    """
    capacity = (F.col("source_size") * mixture.max_epochs).cast("double")
    total_words, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    active_sources = sources.filter("weight > 0").withColumn(
        "full_at", capacity / F.col("weight")
    )
    prefix_sums = add_exclusive_prefix_sums(
        active_sources,
        {"given": capacity, "settled": F.col("weight")},
        ["full_at", "pool"],
        materializer,
    )
    level_bounds = F.try_divide(
        mixture.share * (total_words or 0) - F.col("given"),
        (total_weight or 0) - F.col("settled"),
    )
    level = prefix_sums.agg(F.max(level_bounds)).first()[0] or 0.0
    return sources.select(
        "pool",
        "source_size",
        F.least(capacity, level * F.col("weight")).alias("target"),
    )
