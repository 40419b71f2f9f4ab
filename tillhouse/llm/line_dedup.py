"""Corpus-wide removal of exact and near-duplicate lines, using a partition-based edit distance join.

This follows Pass-Join (Li et al., 2011). If a line is split into ``k + 1`` segments, ``k`` edits leave at least one
segment intact and shift it only slightly. Lines are indexed by length and segment, and each line probes the index with
the few substrings that could be such a segment of a line of equal or slightly shorter length. Candidate pairs are
verified with banded bit-parallel edit distance. Only hashes are shuffled until a line has a candidate, and everything
runs in the JVM.

Millions of templated lines can share a segment. To avoid pairwise comparison in such a skewed bucket, its common prefix
and suffix are stripped, and the remaining text is segmented and indexed again. Since one earlier match is enough to
remove a line, the first pass verifies only its most likely candidates.
"""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.arrays import evaluate_once
from tillhouse.llm.columns import document_key, fingerprint
from tillhouse.llm.edit_distance import (
    banded_levenshtein,
    bigram_parity,
    to_code_points,
    passes_parity_filter,
    common_prefix_length,
)
from tillhouse.llm.frames import join_decisions, replicate_to_tiles, unpack_row_struct
from tillhouse.operators.joins import Lookup, join_lookups, union_all
from tillhouse.operators.sizing import repartition_for_parallelism
from tillhouse.sources.scratch import Materializer, intermediates, materialize

_TRIM_CHARS = " \t\r"
# Lengths that share this many leading bits use the same segment boundaries, so one probe covers several lengths.
_LENGTH_BITS = 4
_FIRST_PASS_CANDIDATES = 8
_BUCKET_KEYS = ["key", "length"]


@dataclass(frozen=True)
class LineJoinConfig:
    """Edit distance join settings.

    Lines match if their edit distance is at most ``max_edits``. Lines shorter than ``min_length`` must match exactly,
    since a few edits turn any short line into any other. Index buckets with more than ``slice_lines`` lines are split.
    """

    max_edits: int = 2
    min_length: int = 10
    slice_lines: int = 2048

    def __post_init__(self) -> None:
        if self.min_length < 2 * (self.max_edits + 1):
            raise ValueError(
                "min_length must leave two characters for each of the max_edits + 1 segments."
            )


def dedup_lines(
    documents: DataFrame, join: LineJoinConfig = LineJoinConfig()
) -> DataFrame:
    """Remove every line of ``(doc_id, text)`` that matches an earlier line in the corpus.

    Lines are ordered by document id (nulls last), then by line number. They are compared by code point after trimming
    spaces, tabs and carriage returns. Blank lines are always kept.

    Returns every input row with ``text`` cleaned, plus ``n_lines``, ``n_repeated`` (exact duplicates removed) and
    ``n_similar`` (near duplicates removed), which replace any existing columns with those names. A null text stays null
    and has no lines. Long texts and lines are not truncated. Rows with the same id and text are treated as one document
    and get the same result; different texts with the same id are ordered by hash. Empty input produces empty output.
    """
    num_lines = F.size(_split_lines("row.text"))
    counts = {
        "n_lines": num_lines,
        "n_repeated": num_lines - F.size("kept") - F.col("similar"),
        "n_similar": F.col("similar"),
    }
    count_cols = {
        name: F.when(F.isnotnull("row.text"), count).otherwise(0).cast("long")
        for name, count in counts.items()
    }
    return unpack_row_struct(
        _remove_duplicate_lines(documents, join),
        {"text": F.col("cleaned")} | count_cols,
    )


def drop_repeated_lines(
    documents: DataFrame, join: LineJoinConfig = LineJoinConfig()
) -> DataFrame:
    """Clean ``text`` like :func:`dedup_lines`, but add no columns and drop documents that become blank."""
    is_unchanged = F.col("cleaned").eqNullSafe(F.col("row.text"))
    return unpack_row_struct(
        _remove_duplicate_lines(documents, join).filter(
            is_unchanged | F.col("cleaned").rlike(r"\S")
        ),
        {"text": F.col("cleaned")},
    )


def _remove_duplicate_lines(documents: DataFrame, join: LineJoinConfig) -> DataFrame:
    """Return each ``row`` with its ``cleaned`` text, ``kept`` line numbers and near-duplicate count (``similar``)."""
    texts = documents.select(document_key().alias("doc"), "text")
    with intermediates(documents.sparkSession) as materializer:
        lines = materializer(
            _find_first_occurrences(
                repartition_for_parallelism(texts), join.max_edits, join.min_length
            )
        )
        entries = _build_candidate_entries(lines, join.max_edits, materializer)
        candidate_lines = materializer(
            _fetch_texts(lines.join(entries, "line", "left_semi"), texts)
        )
        entries = _split_skewed_buckets(entries, candidate_lines, join, materializer)
        near_duplicates = _find_near_duplicate_lines(
            entries, candidate_lines, join, materializer
        ).withColumn("similar", F.lit(True))
        flagged_lines = lines.select("line", "doc", "number").join(
            near_duplicates, "line", "left"
        )
        kept_line_numbers = F.sort_array(
            F.collect_list(F.when(F.col("similar").isNull(), F.col("number")))
        )
        decisions = materialize(
            flagged_lines.groupBy("doc").agg(
                kept_line_numbers.alias("kept"), F.count("similar").alias("similar")
            )
        )
    cleaned_text = evaluate_once(
        _split_lines("row.text"),
        lambda doc_lines: F.array_join(
            F.transform("kept", lambda i: doc_lines[i]), "\n"
        ),
    )
    with_decisions = join_decisions(documents, document_key(), decisions, "left")
    # A document containing only exact duplicates of earlier lines has no row in decisions.
    with_decisions = with_decisions.withColumns(
        {
            "kept": F.coalesce("kept", F.array()),
            "similar": F.coalesce("similar", F.lit(0)),
        }
    )
    return with_decisions.withColumn(
        "cleaned", F.when(F.isnotnull("row.text"), cleaned_text)
    )


def _split_lines(text: Column | str) -> Column:
    return F.split(text, "\n")


def _trim_line(line: Column | str) -> Column:
    return F.btrim(line, F.lit(_TRIM_CHARS))


def _find_first_occurrences(
    texts: DataFrame, max_edits: int, min_length: int
) -> DataFrame:
    """Return ``(doc, number, length, keys)`` and a unique ``line`` id for each first occurrence and each blank line."""
    lines = texts.select(
        "doc", F.posexplode(_split_lines("text")).alias("number", "text")
    )
    lines = lines.withColumn("text", _trim_line("text")).withColumn(
        "length", F.length("text")
    )
    dedup_key = F.when(F.col("length") > 0, fingerprint("text")).otherwise(
        fingerprint("doc", "number")
    )
    keys = _substring_keys(F.col("text"), F.col("length"), max_edits, min_length)
    hashed = lines.select(
        "doc", "number", "length", keys.alias("keys"), dedup_key.alias("identity")
    )
    # Spark keeps only the first row per key in each task before the shuffle, so frequent lines do not become hot keys.
    occurrence = F.row_number().over(
        Window.partitionBy("identity.high", "identity.low").orderBy("doc", "number")
    )
    first_occurrences = hashed.withColumn("occurrence", occurrence).filter(
        "occurrence = 1"
    )
    return first_occurrences.select(
        "doc", "number", "length", "keys", F.monotonically_increasing_id().alias("line")
    )


def _candidate_substrings(
    text: Column, length: Column, size: Column, max_edits: int
) -> Iterator[tuple[Column, Column]]:
    """Yield the hash and position of each substring that could be a segment of a near-duplicate line.

    The text's own segments come first. At least one intact segment has no more edits than segments on either side of
    it. A segment positioned relative to the nearer end of the line therefore shifts by at most the number of segments
    between it and that end.
    """
    max_shifts = [min(segment, max_edits - segment) for segment in range(max_edits + 1)]
    segment_shifts = [
        (segment, shift)
        for segment, max_shift in enumerate(max_shifts)
        for shift in range(-max_shift, max_shift + 1)
    ]
    for segment, shift in sorted(segment_shifts, key=lambda pair: pair[1] != 0):
        offset = (
            size * segment
            if 2 * segment <= max_edits
            else length - size * (max_edits + 1 - segment)
        )
        position = offset + shift + 1
        yield F.xxhash64(F.lit(segment), F.substring(text, position, size)), position


def _length_class(length: Column) -> Column:
    step = F.pow(2, F.greatest(F.length(F.bin(length)) - _LENGTH_BITS, F.lit(0))).cast(
        "long"
    )
    return (length - length % step).cast("int")


def _substring_keys(
    text: Column, length: Column, max_edits: int, min_length: int
) -> Column:
    """Return the index keys that a line probes. The first ``max_edits + 1`` belong to its own segments."""

    def build_keys(length_class: Column) -> Column:
        segment_size = F.floor(length_class / (max_edits + 1)).cast("int")
        return F.array(
            *(
                F.xxhash64(length_class, key)
                for key, _ in _candidate_substrings(
                    text, length, segment_size, max_edits
                )
            )
        )

    key_arrays, previous_class = [], F.lit(0)
    for length_diff in range(max_edits + 1):
        length_class = _length_class(F.greatest(length - length_diff, F.lit(1)))
        should_probe = (length - length_diff >= min_length) & (
            length_class != previous_class
        )
        key_arrays.append(
            F.when(should_probe, build_keys(length_class)).otherwise(F.array())
        )
        previous_class = length_class
    return F.concat(*key_arrays)


def _build_candidate_entries(
    lines: DataFrame, max_edits: int, materializer: Materializer
) -> DataFrame:
    """Return the segment and probe entries ``(key, length, line, indexed)`` that share a bucket, with bucket counts.

    A probe's ``length`` is the line length it searches for. Most keys are unique and are filtered out before entries
    are exploded by length.
    """
    exploded_keys = lines.select(
        "line", "length", F.posexplode("keys").alias("place", "key")
    )
    entries = exploded_keys.select(
        "key", "length", "line", (F.col("place") <= max_edits).alias("indexed")
    )
    shared_entries = materializer(
        _filter_shared_buckets(entries, ["key"], materializer).select(*entries.columns)
    )
    by_length = shared_entries.withColumn(
        "missing", F.explode(F.sequence(F.lit(0), F.lit(max_edits)))
    ).select(
        "key",
        (F.col("length") - F.col("missing")).alias("length"),
        "line",
        (F.col("indexed") & (F.col("missing") == 0)).alias("indexed"),
    )
    return materializer(_filter_shared_buckets(by_length, _BUCKET_KEYS, materializer))


def _filter_shared_buckets(
    entries: DataFrame, bucket: list[str], materializer: Materializer
) -> DataFrame:
    counts = entries.groupBy(*bucket).agg(
        F.count_if("indexed").alias("segments"), F.count("*").alias("probes")
    )
    return entries.join(
        materializer(counts.filter("segments > 0 AND probes > 1")).hint("shuffle_hash"),
        bucket,
    )


def _fetch_texts(lines: DataFrame, texts: DataFrame) -> DataFrame:
    """Look up the text of the given lines and return ``(line, place, text, parity)``."""
    lines_by_doc = lines.groupBy("doc").agg(
        F.collect_list(F.struct("line", "number")).alias("wanted")
    )

    def extract_lines(doc_lines: Column) -> Column:
        return F.transform(
            "wanted",
            lambda line: line.withField("text", _trim_line(doc_lines[line["number"]])),
        )

    extracted = texts.join(lines_by_doc.hint("shuffle_hash"), "doc").select(
        "doc", F.inline(evaluate_once(_split_lines("text"), extract_lines))
    )
    deduplicated = extracted.select(
        "line", F.struct("doc", "number").alias("place"), "text"
    ).dropDuplicates(["line"])
    return deduplicated.withColumn("parity", bigram_parity(F.col("text")))


def _split_skewed_buckets(
    entries: DataFrame,
    suspects: DataFrame,
    join: LineJoinConfig,
    materializer: Materializer,
) -> DataFrame:
    """Repeatedly split skewed buckets while enough text remains. Every near-duplicate pair still shares a bucket."""
    is_skewed = (F.col("segments") > join.slice_lines) & (
        F.col("length") > join.max_edits
    )
    if entries.filter(is_skewed).isEmpty():
        return entries
    completed = [entries.filter(~is_skewed)]
    pending = materializer(
        entries.filter(is_skewed).join(suspects.select("line", "text"), "line")
    )
    while not pending.isEmpty():
        reindexed = materializer(
            _reindex_entries(
                _strip_common_affixes(pending, materializer), join.max_edits
            )
        )
        with_counts = materializer(
            _filter_shared_buckets(reindexed, _BUCKET_KEYS, materializer)
        )
        completed.append(with_counts.filter(~is_skewed).drop("text"))
        pending = with_counts.filter(is_skewed)
    return union_all(completed)


def _strip_common_affixes(entries: DataFrame, materializer: Materializer) -> DataFrame:
    """Strip each bucket's common prefix and suffix from ``text``, which preserves edit distances within the bucket.

    These buckets are skewed, so the affix lengths are joined back with a salted join.
    """

    def get_prefix_length(text: Column) -> Column:
        return common_prefix_length(
            to_code_points(F.min(text)), to_code_points(F.max(text))
        )

    prefix_length = get_prefix_length(F.col("text"))
    total_affix_length = F.least(
        prefix_length + get_prefix_length(F.reverse("text")), F.min(F.length("text"))
    )
    affix_lengths = materializer(
        entries.groupBy(*_BUCKET_KEYS).agg(
            prefix_length.alias("start"), total_affix_length.alias("both")
        )
    )
    with_affix_lengths = join_lookups(
        entries, [Lookup(affix_lengths, _BUCKET_KEYS)], "inner"
    )
    stripped_text = F.substring(
        "text", F.col("start") + 1, F.length("text") - F.col("both")
    )
    return with_affix_lengths.withColumns(
        {"text": stripped_text, "length": F.col("length") - F.col("both")}
    )


def _reindex_entries(entries: DataFrame, max_edits: int) -> DataFrame:
    """Re-segment each ``text`` within its bucket. Each new entry holds the text with its key substring removed."""
    segment_size = F.floor(F.col("length") / (max_edits + 1)).cast("int")
    substrings = _candidate_substrings(
        F.col("text"), F.length("text"), segment_size, max_edits
    )
    substring_structs = F.array(
        *(
            F.struct(key.alias("key"), position.alias("position"))
            for key, position in substrings
        )
    )
    return entries.select(
        "*", F.posexplode(substring_structs).alias("place", "cut")
    ).select(
        F.xxhash64(*_BUCKET_KEYS, "cut.key").alias("key"),
        (F.col("length") - segment_size).alias("length"),
        "line",
        (F.col("indexed") & (F.col("place") <= max_edits)).alias("indexed"),
        F.overlay("text", F.lit(""), F.col("cut.position"), segment_size).alias("text"),
    )


def _find_near_duplicate_lines(
    entries: DataFrame,
    suspects: DataFrame,
    join: LineJoinConfig,
    materializer: Materializer,
) -> DataFrame:
    """Find lines that match an earlier line, checking a few likely candidates before falling back to all of them."""
    candidate_groups = _find_candidate_pairs(
        entries, suspects.withColumn("open", F.lit(True)), join
    ).groupBy(
        "line", F.pmod(F.xxhash64("other"), F.lit(_FIRST_PASS_CANDIDATES)).alias("lane")
    )
    first_pass_pairs = materializer(
        candidate_groups.agg(
            F.min_by("other", "unlike").alias("other"),
            (F.min("other") < F.max("other")).alias("open"),
        )
    )
    matched = materializer(_verify(first_pass_pairs, suspects, join.max_edits))
    unresolved = materializer(
        first_pass_pairs.filter("open")
        .join(matched, "line", "left_anti")
        .select("line", "open")
        .distinct()
    )
    if unresolved.isEmpty():
        return matched
    second_pass_pairs = (
        _find_candidate_pairs(entries, suspects.join(unresolved, "line", "left"), join)
        .select("line", "other")
        .distinct()
    )
    return matched.union(
        materializer(_verify(second_pass_pairs, suspects, join.max_edits))
    )


def _find_candidate_pairs(
    entries: DataFrame, suspects: DataFrame, join: LineJoinConfig
) -> DataFrame:
    """Pair each ``open`` line with the earlier lines (``other``) that share a bucket and pass the parity filter."""
    line_metadata = suspects.select(
        "line", F.struct("place", "line", "parity", "open").alias("probe")
    )
    entries = entries.join(line_metadata, "line")
    segment_slice = ("segment_slice", F.ceil(F.col("segments") / join.slice_lines))
    probe_slice = ("probe_slice", F.ceil(F.col("probes") / join.slice_lines))
    tile_keys = [*_BUCKET_KEYS, "segment_slice", "probe_slice"]
    index = replicate_to_tiles(
        entries.filter("indexed"), "line", segment_slice, probe_slice
    )
    probes = replicate_to_tiles(entries, "line", probe_slice, segment_slice)
    index_hits = probes.join(
        index.select(*tile_keys, F.col("probe").alias("found")), tile_keys
    )
    parities = F.col("probe.parity"), F.col("found.parity")
    later = F.greatest("probe", "found")
    earlier = F.least("probe", "found")
    candidates = index_hits.filter(
        passes_parity_filter(*parities, join.max_edits)
        & (F.col("probe") != F.col("found"))
        & later["open"]
    )
    hamming_distance = F.bit_count(parities[0].bitwiseXOR(parities[1]))
    return candidates.select(
        later["line"].alias("line"),
        earlier["line"].alias("other"),
        hamming_distance.alias("unlike"),
    )


def _verify(pairs: DataFrame, suspects: DataFrame, max_edits: int) -> DataFrame:
    """Return the distinct lines that are within ``max_edits`` of at least one paired ``other`` line."""
    texts = suspects.select("line", "text")
    pair_texts = pairs.join(texts, "line").join(
        texts.toDF("other", "other_text"), "other"
    )
    matches = pair_texts.filter(
        banded_levenshtein(F.col("text"), F.col("other_text"), max_edits) <= max_edits
    )
    return matches.select("line").distinct()
