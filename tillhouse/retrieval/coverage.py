"""Measure how well the retrieved chunks cover the sales relevant to each question.

Thirty chunks are not enough to compute a true total. This module finds the field values mentioned in a question,
aggregates all matching sales, and compares them with the subset that the search retrieved.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import sum_sales_and_profit, total
from tillhouse.retrieval.encoders import tokens_of
from tillhouse.sources.scratch import materialize

FIELDS = ("region", "category", "sub_category", "segment", "ship_mode", "year")


def compute_context_coverage(
    sales: DataFrame, questions: DataFrame, hits: DataFrame
) -> DataFrame:
    """Return each question's matched field count, plus row counts and totals for relevant sales and those retrieved.

    A sale is relevant if it matches a mentioned value in every field for which the question mentions one.
    """
    df = sales.withColumn("year", F.year("order_date").cast("string")).withColumn(
        "combination", F.struct(*FIELDS)
    )
    # Relevance depends only on the field values, so pre-aggregate by combination before joining to the questions.
    totals = materialize(
        df.groupBy("combination").agg(
            F.count("*").alias("rows"), *sum_sales_and_profit()
        )
    )
    values = totals.select("combination", "combination.*").unpivot(
        "combination", FIELDS, "field", "value"
    )
    mentions = materialize(
        match_field_values(questions, values.select("field", "value").distinct())
    )
    fields = mentions.groupBy("question_id").agg(
        F.count_distinct("field").cast("int").alias("named_fields")
    )
    matched = values.join(mentions, ["field", "value"]).groupBy(
        "question_id", "combination"
    )
    relevant = materialize(
        matched.agg(F.count("*").alias("named_fields")).join(
            fields, fields.columns, "left_semi"
        )
    )

    all_relevant = relevant.join(totals, "combination").groupBy("question_id")
    retrieved = df.join(
        hits.select("question_id", F.col("doc_id").alias("fact_sk")).distinct(),
        "fact_sk",
    )
    retrieved_relevant = retrieved.join(
        relevant, ["question_id", "combination"], "left_semi"
    ).groupBy("question_id")
    result = questions.select("question_id")
    for metrics in (
        fields,
        all_relevant.agg(F.sum("rows").alias("relevant_rows"), *sum_sales_and_profit()),
        hits.groupBy("question_id").agg(F.count("*").cast("int").alias("hits")),
        retrieved_relevant.agg(
            F.count("*").alias("found_rows"), total("sales").alias("found_sales")
        ),
    ):
        result = result.join(metrics, "question_id", "left")
    return result.fillna(0, ["named_fields", "relevant_rows", "hits", "found_rows"])


def match_field_values(questions: DataFrame, values: DataFrame) -> DataFrame:
    """Return ``(question_id, field, value)`` for each value whose tokens appear consecutively in a question.

    Only the longest matches per field are kept, so "Office Supplies" does not also match "Supplies" in that field.
    """

    def to_phrase(col_name: str) -> Column:
        return F.concat(F.lit(" "), F.array_join(tokens_of(col_name), " "), F.lit(" "))

    token = F.explode(F.array_distinct(tokens_of("question")))
    question_tokens = questions.select(
        "question_id", to_phrase("question").alias("asked"), token.alias("first_token")
    )
    lookup = values.withColumns(
        {
            "first_token": F.get(tokens_of("value"), 0),
            "tokens": F.size(tokens_of("value")),
        }
    )
    matches = question_tokens.join(lookup, "first_token").filter(
        F.col("asked").contains(to_phrase("value"))
    )
    length_rank = F.rank().over(
        Window.partitionBy("question_id", "field").orderBy(F.desc("tokens"))
    )
    return (
        matches.withColumn("rank", length_rank)
        .filter("rank = 1")
        .select("question_id", "field", "value")
    )
