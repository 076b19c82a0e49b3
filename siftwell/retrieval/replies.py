"""Validate model replies against the JSON response schema and retry invalid ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    forall,
    from_json,
    isnotnull,
    json_object_keys,
    lit,
    regexp_replace,
    sha1,
    struct,
    substr,
    transform,
    when,
)

from siftwell.functions.columns import all_of
from siftwell.retrieval.chat import ChatModel, message
from siftwell.retrieval.prompts import PromptTemplates

RESPONSE_FIELDS = ("answer", "sources", "confidence")
MAX_ATTEMPTS = 3

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+"?)'
_STRING_MARK = "_"


def no_sources() -> Column:
    """Return an empty array of document ids."""
    return array().cast("array<string>")


def is_single_json_value(text: Column) -> Column:
    """Check that the text is exactly one standard JSON value, ignoring surrounding whitespace.

    Spark ignores anything after the first value. To detect trailing content, parse the text as the
    first element of an array, followed by its own hash as a sentinel that the input cannot forge.
    """
    sentinel = sha1(text)
    items = from_json(
        concat(lit("["), text, lit(',"'), sentinel, lit('"]')),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    return coalesce(F.slice(items, 2, 2) == array(sentinel), lit(False))


def check_replies(
    df: DataFrame, reply: Column, sources_optional: bool = False
) -> DataFrame:
    """Add a parsed ``response`` struct for valid replies and a failure ``reason`` for invalid ones.

    The reason is the first failed check: ``syntax``, ``keys``, ``answer``, ``sources`` or
    ``confidence``. Extra keys are ignored, and duplicate keys use the last value.
    """
    df = df.withColumn("_json", when(is_single_json_value(reply), reply))
    reply = col("_json")
    # Spark parses both 5 and "5" as the string "5". Prefix every JSON string, including keys, with
    # a marker to distinguish the two.
    marked_json = regexp_replace(reply, _JSON_STRING, f'"{_STRING_MARK}$1')
    string_schema = ", ".join(
        f"{_STRING_MARK}{name} string" for name in RESPONSE_FIELDS
    )
    parsed_df = df.withColumns(
        {
            "_texts": from_json(marked_json, string_schema),
            "_keys": json_object_keys(reply),
        }
    )

    def extract_string(text: Column) -> Column:
        return when(text.startswith(_STRING_MARK), substr(text, lit(2)))

    answer, sources, confidence = (
        col("_texts")[_STRING_MARK + name] for name in RESPONSE_FIELDS
    )
    source_ids = transform(from_json(sources, "array<string>"), extract_string)
    response = struct(
        extract_string(answer).alias("answer"),
        when(array_contains("_keys", "sources"), source_ids)
        .otherwise(no_sources())
        .alias("sources"),
        confidence.try_cast("double").alias("confidence"),
    )
    required_keys = [
        name for name in RESPONSE_FIELDS if not (sources_optional and name == "sources")
    ]
    reason = (
        when(reply.isNull(), "syntax")
        .when(
            all_of(array_contains("_keys", name) for name in required_keys),
            first_invalid_field(col("response")),
        )
        .otherwise("keys")
    )
    validated_df = (
        parsed_df.withColumn("response", response)
        .withColumn("reason", reason)
        .drop("_json", "_texts", "_keys")
    )
    return validated_df.withColumn(
        "response", when(col("reason").isNull(), col("response"))
    )


def first_invalid_field(response: Column) -> Column:
    """Return the name of the first invalid field in a response struct, or null if all are valid."""
    return (
        when(response["answer"].isNull(), "answer")
        .when(~forall(response["sources"], isnotnull).eqNullSafe(True), "sources")
        .when(~response["confidence"].between(0, 1).eqNullSafe(True), "confidence")
    )


def generate_validated(
    questions: DataFrame,
    model: ChatModel,
    max_attempts: int = MAX_ATTEMPTS,
    templates: PromptTemplates = PromptTemplates(),
) -> DataFrame:
    """Replace ``prompt`` with ``succeeded``, ``attempts`` and the fields of the model's response.

    Invalid replies are retried with a correction prompt. Questions with a valid response stay in
    the DataFrame with a null chat history, so all attempts form one query plan without branches.
    """
    chat = col("_chat")
    reply = col("reply")
    result = col("_settled")
    df = questions.withColumns(
        {"_chat": array(message("user", col("prompt"))), "_settled": lit(None)}
    )
    df = df.drop("prompt")
    for attempt in range(1, max_attempts + 1):
        validated_df = check_replies(
            model.reply(df, chat, "answer", attempt), when(result.isNull(), reply)
        )
        attempt_result = when(
            col("reason").isNull(), struct(lit(attempt).alias("attempt"), "response")
        )
        retry_messages = array(
            message("assistant", coalesce(reply, lit(""))),
            message("user", templates.correction),
        )
        df = (
            validated_df.withColumn("_settled", coalesce(result, attempt_result))
            .withColumn("_chat", when(result.isNull(), concat(chat, retry_messages)))
            .drop("reply", "response", "reason")
        )
    response = result["response"]
    output_columns = {
        "succeeded": result.isNotNull(),
        "attempts": coalesce(result["attempt"], lit(max_attempts)).cast("long"),
        "answer": coalesce(
            response["answer"],
            lit(templates.error_answer.format(attempts=max_attempts)),
        ),
        "sources": coalesce(response["sources"], no_sources()),
        "confidence": coalesce(response["confidence"], lit(0.0)),
    }
    return df.withColumns(output_columns).drop("_chat", "_settled")
