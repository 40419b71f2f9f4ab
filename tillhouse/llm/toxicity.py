"""Score documents for toxicity after reversing the obfuscation used to evade word filters.

Each text is first deobfuscated by :mod:`tillhouse.llm.deobfuscation` and then scored with a noisy-OR model: each learned
term has an independent probability of making the text toxic, and a small leak probability covers all other causes. A
single insult is therefore enough, and surrounding non-toxic text does not lower the score.
"""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm import minhash
from tillhouse.llm.batches import split_batches_by_text_size
from tillhouse.llm.columns import text_or_empty
from tillhouse.llm.deobfuscation import (
    SLICE_BYTES,
    Deobfuscator,
    count_character_ngrams,
)
from tillhouse.llm.frames import bounded_sample
from tillhouse.operators.sizing import repartition_for_parallelism
from tillhouse.sources.scratch import Materializer, intermediates
from tillhouse.sources.tables import create_local_dataframe

# Examples that match on any MinHash LSH band are treated as duplicates.
_BANDS, _BAND_VALUES, _SHINGLE_WORDS = 16, 2, 5
_EM_ITERATIONS = 50
# Pseudocount of non-toxic occurrences added to each term, which keeps its probability below 1.
_SMOOTHING = 0.3
# The leak prior is a 10% toxic rate, which is also every document's score when there are no labels.
_PRIOR_TOXIC, _PRIOR_DOCUMENTS = 0.2, 2.0


@dataclass(frozen=True)
class ToxicityModel:
    """A character language model, per-term toxicity probabilities, and the leak (the score when no term matches)."""

    ngram_counts: np.ndarray
    terms: Mapping[str, float]
    leak: float


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    max_terms: int = 5000,
) -> ToxicityModel:
    """Train a model on ``documents (doc_id, text)`` and ``labels (doc_id, toxic)``, using only text features.

    The language model is built from all documents. The classifier is fitted on a uniform sample of at most
    ``max_examples`` labels, and selects up to ``max_terms`` words that are significantly more common in toxic texts.
    Label rows containing nulls are dropped, and exact and near duplicates with the same label count once.
    """
    spark = documents.sparkSession
    texts = repartition_for_parallelism(
        documents.select("doc_id", text_or_empty().alias("text"))
    )
    ngram_counts = count_character_ngrams(texts)
    sample = bounded_sample(
        labels.select("doc_id", (F.col("toxic") == 1).alias("toxic")).dropna(),
        max_examples,
    )
    with intermediates(spark) as materialize:
        deobfuscated = materialize(
            _prepare_examples(texts.join(F.broadcast(sample), "doc_id"), ngram_counts)
        )
        examples = deobfuscated.join(
            F.broadcast(materialize(_deduplicate_examples(deobfuscated))), "example"
        )
        num_toxic, num_examples = examples.agg(
            F.count_if("toxic"), F.count("*")
        ).first()
        words = examples.select(
            "example", "toxic", F.explode(F.split("words", " ")).alias("word")
        ).filter("word != ''")
        terms = _select_toxic_terms(
            words,
            (num_toxic + _PRIOR_TOXIC) / (num_examples + _PRIOR_DOCUMENTS),
            max_terms,
            materialize,
        )
        vocabulary = create_local_dataframe(
            spark, list(enumerate(terms)), "term int, word string"
        )
        matches = (
            words.join(F.broadcast(vocabulary), "word")
            .select("example", "toxic", "term")
            .toArrow()
        )
    term_probs, leak = _fit_noisy_or(matches, len(terms), num_toxic, num_examples)
    return ToxicityModel(ngram_counts, dict(zip(terms, term_probs.tolist())), leak)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity``, the probability that a row's full ``text`` is toxic, and the matched ``toxic_terms``.

    Null or empty text gets the leak probability. Rows are scored independently, so identical texts get identical scores
    regardless of id. Existing output columns are replaced and others are preserved. Empty input returns an empty result.
    """
    result = _predict_toxicity(model)
    return repartition_for_parallelism(documents).withColumns(
        {"toxicity": result["score"], "toxic_terms": result["terms"]}
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float
) -> DataFrame:
    """Return the rows whose :func:`score_toxicity` score is below ``threshold``, with their columns unchanged."""
    return repartition_for_parallelism(documents).filter(
        _predict_toxicity(model)["score"] < threshold
    )


def _predict_toxicity(model: ToxicityModel) -> Column:
    @F.arrow_udf("score double, terms array<string>")
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        deobfuscator = Deobfuscator(model.ngram_counts)
        for batch in split_batches_by_text_size(
            (pa.record_batch({"text": texts}) for texts in batches), SLICE_BYTES
        ):
            yield _score_deobfuscated_texts(
                deobfuscator.restore_all(batch["text"]), model
            )

    return score_batches(text_or_empty())


def _score_deobfuscated_texts(texts: pa.Array, model: ToxicityModel) -> pa.StructArray:
    """Return each text's noisy-OR ``score`` and its distinct matched ``terms`` in alphabetical order."""
    terms = sorted(model.terms)
    vocabulary = pa.array(terms, pa.string())
    log_nontoxic_probs = np.log1p([-model.terms[term] for term in terms])
    words = pc.ascii_split_whitespace(texts)
    word_ids = pc.index_in(words.flatten(), vocabulary)
    matches = [
        pc.list_parent_indices(words).filter(word_ids.is_valid()).to_numpy(),
        word_ids.drop_null().to_numpy(),
    ]
    text_indices, term_ids = np.unique(matches, axis=1)
    scores = 1 - (1 - model.leak) * np.exp(
        np.bincount(text_indices, log_nontoxic_probs[term_ids], len(texts))
    )
    offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1)).astype(np.int32)
    matched_terms = pa.ListArray.from_arrays(offsets, vocabulary.take(term_ids))
    return pa.StructArray.from_arrays([scores, matched_terms], ["score", "terms"])


def _prepare_examples(labelled: DataFrame, ngram_counts: np.ndarray) -> DataFrame:
    """Return each labelled text's distinct deobfuscated ``words``, MinHash ``signature`` and unique ``example`` id."""
    multipliers = minhash.generate_permutations(_BANDS * _BAND_VALUES, seed=0)

    def extract_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        deobfuscator = Deobfuscator(ngram_counts)
        for batch in split_batches_by_text_size(batches, SLICE_BYTES):
            texts = deobfuscator.restore_all(batch["text"]).to_pylist()
            words = [" ".join(set(text.split())) for text in texts]
            signatures = [
                minhash.compute_signature(
                    minhash.shingle_set(text, _SHINGLE_WORDS), multipliers
                )
                for text in texts
            ]
            yield pa.record_batch(
                {"toxic": batch["toxic"], "words": words, "signature": signatures}
            )

    examples = labelled.mapInArrow(
        extract_features, "toxic boolean, words string, signature binary"
    )
    return examples.withColumn("example", F.monotonically_increasing_id())


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Return example ids ranked first in all their LSH buckets. Duplicate toxic texts would make all their words look toxic."""
    banded = examples.select(
        "*",
        F.posexplode(minhash.band_buckets(_BANDS, _BAND_VALUES)).alias(
            "band", "bucket"
        ),
    )
    first_per_bucket = banded.groupBy("toxic", "band", "bucket").agg(
        F.min(F.struct("signature", "example")).alias("first")
    )
    return (
        first_per_bucket.groupBy("first.example")
        .count()
        .filter(F.col("count") == _BANDS)
        .select("example")
    )


def _select_toxic_terms(
    words: DataFrame, base_rate: float, max_terms: int, materialize: Materializer
) -> list[str]:
    """Select words that occur mostly in toxic texts, using a likelihood-ratio test corrected for multiple comparisons."""
    counts = materialize(
        words.groupBy("word").agg(
            F.count_if("toxic").alias("toxic"), F.count("*").alias("texts")
        )
    )
    toxic_freq = F.col("toxic")
    doc_freq = F.col("texts")

    def weighted_log_ratio(count: Column, expected_rate: float) -> Column:
        return F.when(
            count > 0, count * F.ln(count / doc_freq / expected_rate)
        ).otherwise(0.0)

    log_likelihood_ratio = weighted_log_ratio(
        toxic_freq, base_rate
    ) + weighted_log_ratio(doc_freq - toxic_freq, 1 - base_rate)
    # One row per distinct document frequency, so the unpartitioned window is bounded by the number of examples.
    freq_histogram = counts.groupBy("texts").count()
    comparison_counts = freq_histogram.select(
        "texts", F.sum("count").over(Window.orderBy(F.desc("texts"))).alias("rivals")
    )
    candidates = counts.filter(toxic_freq / doc_freq > (1 + base_rate) / 2).join(
        F.broadcast(comparison_counts), "texts"
    )
    significant = candidates.filter(log_likelihood_ratio > F.log1p("rivals"))
    return [
        row.word
        for row in significant.orderBy(log_likelihood_ratio.desc(), "word")
        .limit(max_terms)
        .collect()
    ]


def _fit_noisy_or(
    matches: pa.Table, num_terms: int, num_toxic: int, num_examples: int
) -> tuple[np.ndarray, float]:
    """Run expectation maximisation on ``(example, toxic, term)``. Words that only co-occur with insults are downweighted."""
    smoothed_counts = (
        np.bincount(matches["term"].to_numpy(), minlength=num_terms) + _SMOOTHING
    )
    toxic_matches = matches.filter(pc.field("toxic"))
    term_ids = toxic_matches["term"].to_numpy()
    matched_examples, example_indices = np.unique(
        toxic_matches["example"].to_numpy(), return_inverse=True
    )
    term_probs = np.bincount(term_ids, minlength=num_terms) / smoothed_counts
    leak = (num_toxic + _PRIOR_TOXIC) / (num_examples + _PRIOR_DOCUMENTS)
    for _ in range(_EM_ITERATIONS):
        scores = 1 - (1 - leak) * np.exp(
            np.bincount(example_indices, np.log1p(-term_probs[term_ids]))
        )
        term_probs = (
            np.bincount(
                term_ids, term_probs[term_ids] / scores[example_indices], num_terms
            )
            / smoothed_counts
        )
        leak = (
            num_toxic - len(matched_examples) + (leak / scores).sum() + _PRIOR_TOXIC
        ) / (num_examples + _PRIOR_DOCUMENTS)
    return term_probs.round(9), round(float(leak), 9)
