"""Detect credentials in text using regex patterns and two character-level Markov models.

The patterns match values assigned to names such as ``password``, access key ids and long hexadecimal strings. In
addition, every long token is scored by the log-likelihood ratio between a model of random strings and a model of
ordinary words and identifiers. Both are trained on labelled samples. Training and scanning run in the JVM.
"""

import math
import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.arrays import evaluate_once, literal_array
from tillhouse.llm.columns import prefix_sums, text_or_empty
from tillhouse.llm.frames import bounded_sample

_ASSIGNMENT_PREFIX = (
    r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
)

# Maps each kind to (regex, minimum secret length). The capture group holds the secret and must end the match.
PATTERNS = {
    "assign": (_ASSIGNMENT_PREFIX + r"([A-Za-z0-9+/_.=-]+)", 6),
    "access": (r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
MODEL_KIND = "random"

_ALPHABET = string.ascii_letters + string.digits + "+/_-"
_TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"
# State 0 is the start of a token, or any character outside the alphabet.
_NUM_STATES = len(_ALPHABET) + 1
_SMOOTHING = 0.5
# Clip each bigram's log ratio so that one unusual character cannot cause a false positive on an identifier.
_MAX_LOG_RATIO = 4.0


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios of each character bigram in random strings versus ordinary words."""

    log_ratios: tuple[float, ...]

    def score(self, token: Column) -> Column:
        """Return the token's mean log-likelihood ratio per character. Positive scores suggest a random string."""
        lookup_table = literal_array(self.log_ratios, "double")
        total = F.aggregate(
            _transition_indices(token),
            F.lit(0.0),
            lambda acc, transition: acc + lookup_table[transition],
        )
        return F.try_divide(total, F.length(token))


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit both first-order Markov models to ``(token, is_random)`` samples. Rows with a null are skipped.

    Only the transition counts, at most 2 x 67 x 67, are collected to the driver. With no samples, every token scores 0.
    """
    transitions = samples.select(
        "is_random", F.explode(_transition_indices(F.col("token"))).alias("transition")
    )
    counts = {
        (row[0], row[1]): row[2]
        for row in transitions.groupBy("is_random", "transition").count().collect()
    }

    def compute_log_probs(is_random: bool) -> list[float]:
        smoothed = [
            counts.get((is_random, transition), 0) + _SMOOTHING
            for transition in range(_NUM_STATES**2)
        ]
        totals = [
            sum(smoothed[state * _NUM_STATES : (state + 1) * _NUM_STATES])
            for state in range(_NUM_STATES)
        ]
        return [
            math.log(count / totals[transition // _NUM_STATES])
            for transition, count in enumerate(smoothed)
        ]

    log_ratios = (
        random_logp - ordinary_logp
        for random_logp, ordinary_logp in zip(
            compute_log_probs(True), compute_log_probs(False)
        )
    )
    return RandomnessModel(
        tuple(
            round(max(-_MAX_LOG_RATIO, min(ratio, _MAX_LOG_RATIO)), 3)
            for ratio in log_ratios
        )
    )


def generate_training_samples(
    documents: DataFrame, max_documents: int = 500, max_words: int = 4000
) -> DataFrame:
    """Generate synthetic ``(token, is_random)`` training samples from an unlabelled corpus.

    Uniformly samples at most ``max_words`` word pairs from at most ``max_documents`` texts. Negative samples are the
    first word alone and the pair joined in common identifier and path styles. Positive samples are hashes of the pair
    in encodings commonly used for keys.
    """
    matches = F.regexp_extract_all(
        "text", F.lit(r"\b[A-Za-z][a-z]{1,23} [a-z]{2,24}\b"), 0
    )
    phrases = bounded_sample(documents.select("text"), max_documents).select(
        F.explode(matches).alias("phrase")
    )
    sampled_phrases = phrases.distinct().orderBy(F.xxhash64("phrase")).limit(max_words)
    word, next_word = (F.substring_index("phrase", " ", side) for side in (1, -1))
    number = (F.crc32(word) % F.lit([10, 100, 3000])[F.length(word) % 3]).cast("string")
    ordinary_tokens = [
        word,
        F.concat_ws("", word, F.initcap(next_word)),
        F.upper(F.concat_ws("_", word, next_word)),
        F.concat_ws("_", word, next_word),
        F.concat_ws("-", word, next_word, number),
        F.concat_ws("/", F.concat(word, number), next_word),
    ]
    digest = F.sha2("phrase", 256)
    encoded = F.base64(F.unhex(F.left(digest, F.lit(48))))
    random_tokens = [
        encoded,
        F.translate(encoded, "+/", "-_"),
        F.upper(encoded),
        F.lower(encoded),
        F.right(digest, F.lit(16)),
    ]
    labelled = [(token, False) for token in ordinary_tokens] + [
        (token, True) for token in random_tokens
    ]
    samples = F.array(
        *(
            F.struct(token.alias("token"), F.lit(label).alias("is_random"))
            for token, label in labelled
        )
    )
    return sampled_phrases.select(F.inline(samples))


def find_secrets(
    documents: DataFrame,
    model: RandomnessModel,
    min_length: int = 16,
    min_score: float = 1.0,
    with_names: bool = False,
) -> DataFrame:
    """Add a ``secrets`` column of the ``(kind, start, end)`` spans in the full ``text``, sorted by start, then kind.

    Offsets are zero-based code points with an exclusive end. Matches of the same pattern never overlap, but matches of
    different patterns can. An assignment's span covers its value, or the full match including the name if
    ``with_names`` is set. A token of at least ``min_length`` characters that scores at least ``min_score`` is reported
    as kind ``random`` unless a pattern's span ends at the same offset.

    Null or empty text has no spans. Rows are scanned independently, so duplicates and null ids need no special handling.
    An existing ``secrets`` column is replaced, other columns are preserved, and empty input returns an empty result.
    """
    text = text_or_empty()
    kinds = F.lit([*PATTERNS, MODEL_KIND])
    pattern_spans = [
        F.filter(
            _find_match_spans(text, pattern, rank, with_names),
            _min_length_filter(min_secret_length),
        )
        for rank, (pattern, min_secret_length) in enumerate(PATTERNS.values())
    ]
    long_token_pattern = f"(?<!{_TOKEN_CHARACTER})({_TOKEN_CHARACTER}{{{min_length},}})"
    model_spans = F.filter(
        _find_match_spans(text, long_token_pattern, len(PATTERNS)),
        lambda span: model.score(span["value"]) >= min_score,
    )
    sorted_by_end = F.array_sort(
        F.transform(F.concat(*pattern_spans, model_spans), _key_by_end)
    )
    deduplicated = evaluate_once(
        sorted_by_end,
        lambda spans: F.filter(
            spans, lambda span, i: _is_distinct_span(span, F.get(spans, i - 1))
        ),
    )

    def to_output_span(span: Column) -> Column:
        return F.struct(
            kinds[span["rank"]].alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
        )

    return documents.withColumn(
        "secrets", F.transform(F.array_sort(deduplicated["span"]), to_output_span)
    )


def _key_by_end(span: Column) -> Column:
    return F.struct(
        span["end"].alias("end"),
        span["rank"].alias("rank"),
        span.dropFields("value").alias("span"),
    )


def _is_distinct_span(span: Column, previous_span: Column) -> Column:
    return (span["rank"] < len(PATTERNS)) | ~span["end"].eqNullSafe(
        previous_span["end"]
    )


def _min_length_filter(min_length: int) -> Callable[[Column], Column]:
    return lambda span: F.length(span["value"]) >= min_length


def _find_match_spans(
    text: Column, pattern: str, rank: int, full_match: bool = False
) -> Column:
    """Return ``(start, rank, end, value)`` spans for the capture group, deriving offsets from match and gap lengths.

    If ``full_match`` is set, each span starts at the beginning of its match. Its value is still the capture group.
    """

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = prefix_sums(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            )
        )
        return F.when(
            F.size(matches) > 0, F.zip_with(matches, ends, build_span)
        ).otherwise(F.array())

    def build_span(match: Column, end: Column) -> Column:
        value = F.regexp_extract(match, pattern, 1)
        start = end - F.length(match if full_match else value)
        return F.struct(
            start.alias("start"),
            F.lit(rank).alias("rank"),
            end.alias("end"),
            value.alias("value"),
        )

    return evaluate_once(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def _transition_indices(token: Column) -> Column:
    """Return the index of each of a token's state transitions in the flattened transition matrix."""
    states = F.transform(
        F.array_remove(F.split(token, ""), ""),
        lambda character: F.instr(F.lit(_ALPHABET), character),
    )

    def encode_transitions(state_sequence: Column) -> Column:
        return F.transform(
            state_sequence,
            lambda state, i: F.coalesce(F.get(state_sequence, i - 1), F.lit(0))
            * _NUM_STATES
            + state,
        )

    return evaluate_once(states, encode_transitions)
