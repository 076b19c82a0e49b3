"""Classify questions as policy questions, which require retrieval, or general questions, which do not."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from siftwell.functions.text import contains_any
from siftwell.retrieval.chat import ChatModel, message
from siftwell.retrieval.prompts import INTENT_INSTRUCTION

POLICY_INTENT = "policy_question"
GENERAL_INTENT = "general_question"
ROUTES = {POLICY_INTENT: "retrieve_and_answer", GENERAL_INTENT: "direct_answer"}

# Keywords that identify a store policy question.
POLICY_KEYWORDS = (
    "delivery",
    "return",
    "refund",
    "membership",
    "tracking",
    "cancel",
    "gift card",
    "support hours",
)


def accepted_questions(requests: DataFrame) -> DataFrame:
    """Return requests with non-null query text, deduplicated by ``question_id``."""
    return requests.filter(col("query_text").isNotNull()).dropDuplicates(
        ["question_id"]
    )


def rejected_requests(requests: DataFrame) -> DataFrame:
    """Return distinct ``(question_id, asked_at, reason)`` rows for requests with null query text."""
    missing_text_df = requests.filter(col("query_text").isNull())
    return missing_text_df.select(
        "question_id", "asked_at", lit("no_query_text").alias("reason")
    ).distinct()


def keyword_intent(text: Column, keywords: Sequence[str] = POLICY_KEYWORDS) -> Column:
    """Classify intent by case-insensitive substring matching."""
    return when(contains_any(text, keywords), POLICY_INTENT).otherwise(GENERAL_INTENT)


def with_model_intent(
    questions: DataFrame,
    model: ChatModel,
    topics: Sequence[str] = POLICY_KEYWORDS,
    instruction: str = INTENT_INSTRUCTION,
) -> DataFrame:
    """Add the model's predicted ``intent``, defaulting to general if the reply is null or lacks the policy label."""
    system_message = message("system", instruction.format(topics=", ".join(topics)))
    replies_df = model.reply(
        questions,
        array(system_message, message("user", col("query_text"))),
        "intent",
        1,
    )
    return replies_df.withColumn(
        "intent", keyword_intent(col("reply"), [POLICY_INTENT])
    ).drop("reply")


def routing_agreement(questions: DataFrame, model: ChatModel) -> DataFrame:
    """Return the count and fraction of questions for each combination of keyword and model intent."""
    intents_df = with_model_intent(questions, model).withColumn(
        "by_keyword", keyword_intent(col("query_text"))
    )

    def aggregate_cell(keyword_label: str, model_label: str) -> Column:
        count = count_if(
            (col("by_keyword") == keyword_label) & (col("intent") == model_label)
        )
        return struct(
            lit(keyword_label).alias("keyword_intent"),
            lit(model_label).alias("model_intent"),
            count.alias("n"),
            try_divide(count, F.count("*")).alias("share"),
        )

    cells = array(*(aggregate_cell(*intents) for intents in product(ROUTES, repeat=2)))
    return intents_df.agg(cells.alias("cells")).select(inline("cells"))
