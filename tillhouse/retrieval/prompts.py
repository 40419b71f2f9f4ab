"""Build chat model requests from questions and their retrieved chunks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TEMPERATURE = 0.2
SYSTEM_MESSAGE = (
    "Act as a sales analyst who explains a retailer's order records to its managers."
)
INSTRUCTION = (
    "Base your answer only on the sales records given as context. "
    "If the context does not hold the answer, admit that instead of guessing."
)


def filter_nonempty_questions(questions: DataFrame) -> DataFrame:
    """Return ``(question_id, question)`` for questions that are neither null nor empty."""
    return questions.filter(F.col("question") != "").select("question_id", "question")


def assemble_context(hits: DataFrame) -> DataFrame:
    """Count each question's top-k ``hits`` and concatenate their texts in rank order, one per line."""
    ranked_hits = F.sort_array(F.collect_list(F.struct("position", "text")))
    return hits.groupBy("question_id").agg(
        F.count("*").cast("int").alias("hits"),
        F.array_join(ranked_hits["text"], "\n").alias("context"),
    )


def _build_message(role: str, content: Column) -> Column:
    return F.struct(F.lit(role).alias("role"), content.alias("content"))


def build_prompts(questions: DataFrame, hits: DataFrame) -> DataFrame:
    """Add ``hits``, ``context`` and a JSON ``request`` to each question. The context is empty if there are no hits."""
    grounded = questions.join(assemble_context(hits), "question_id", "left").fillna(
        {"hits": 0, "context": ""}
    )
    user_message = F.format_string(
        "%s\n\nContext:\n%s\n\nQuestion: %s", F.lit(INSTRUCTION), "context", "question"
    )
    messages = F.array(
        _build_message("system", F.lit(SYSTEM_MESSAGE)),
        _build_message("user", user_message),
    )
    request = F.struct(
        F.lit(TEMPERATURE).alias("temperature"), messages.alias("messages")
    )
    return grounded.withColumn("request", F.to_json(request))
