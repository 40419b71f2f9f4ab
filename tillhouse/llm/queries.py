"""Jobs that run the corpus operators with production settings on a directory of ``documents``, ``labels`` and
``embeddings`` tables. Each returns a digest of the operator's output that is small enough to compare between runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import (
    embedding_dedup,
    jaccard_join,
    line_dedup,
    mixing,
    neighbours,
    packing,
    secret_scan,
    sharding,
)
from tillhouse.llm.columns import text_or_empty
from tillhouse.llm.token_files import read_token_files, write_token_files
from tillhouse.llm.tokens import tokenizer_path
from tillhouse.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from tillhouse.operators.sizing import repartition_for_parallelism
from tillhouse.sources.scratch import new_scratch_path
from tillhouse.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"
TOXICITY_THRESHOLD = 0.3
MIXTURE = mixing.MixtureConfig(weights=(5, 2, 1), share=1.0, max_epochs=3)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match count per pattern, a hash of those matches, and all spans as ``kind:start:end``."""
    documents = read_table(spark, data_dir, "documents")
    model = secret_scan.train_randomness_model(
        secret_scan.generate_training_samples(documents)
    )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    return secret_scan.find_secrets(
        repartition_for_parallelism(documents), model, with_names=True
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.PATTERNS
        ),
        F.sha2(format_spans(filter_by_kind(*secret_scan.PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans("secrets").alias("spans"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and connected component within its label, at cosine similarity >= 0.98."""
    return embedding_dedup.find_embedding_duplicates(
        read_table(spark, data_dir, "embeddings"), threshold=0.98
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count, at Jaccard similarity >= 0.8 on five-word shingles."""
    return jaccard_join.find_similar_documents(read_table(spark, data_dir, "documents"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line, returning each document's text and removed line count."""
    return line_dedup.dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return packing_digest(read_table(spark, data_dir, "documents"))


def packing_digest(documents: DataFrame) -> DataFrame:
    """Pack documents into 1,024-token sequences with end token 0, and return each piece's position and checksum."""
    pieces = packing.pack_documents(
        documents, tokenizer_path(TOKENIZER), window=1024, end_id=0
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled per document, with sources weighted 5, 2, 1 in turn and at most three epochs."""
    return mixing.plan_mix(read_table(spark, data_dir, "documents"), MIXTURE)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, its predicted label and whether it is in the holdout set."""
    scored = score_toxicity(
        read_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    predicted = (F.col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        _is_holdout().alias("held_out"),
        F.col("toxicity").alias("score"),
        predicted,
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labels in ``data_dir``, holding out a quarter of them."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_holdout())
    return train_toxicity_model(read_table(spark, data_dir, "documents"), labels)


def _is_holdout() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbours of each vector whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % 100 == 0), k=10
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents with end token 2 to token files in shared scratch storage, then read back a digest."""
    output_dir = new_scratch_path(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir, "documents"),
        output_dir,
        tokenizer_path(TOKENIZER),
        end_id=2,
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in one of 16 shards of nearly equal byte size."""
    return sharding.shard_documents(
        read_table(spark, data_dir, "documents"), shards=16
    ).select(
        "doc_id",
        sharding.document_bytes().alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
