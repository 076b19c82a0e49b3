"""DataFrame adapters for chat models, backed by recorded replies or a chat completion function."""

from __future__ import annotations

import json
import os
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import count
from typing import Protocol
from urllib.error import HTTPError
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, struct

from siftwell.runtime import materialize

CompletionFn = Callable[[list[dict[str, str]]], str | None]


def message(role: str, content: Column | str) -> Column:
    """Build a chat message struct with ``role`` and ``content`` fields."""
    return struct(lit(role).alias("role"), lit(content).alias("content"))


class ChatModel(Protocol):
    """Interface for generating replies from a column of chat messages."""

    def reply(
        self, questions: DataFrame, messages: Column, call_kind: str, attempt: int
    ) -> DataFrame:
        """Add a ``reply`` column to rows keyed by ``question_id``. Null ``messages`` require no reply."""


@dataclass(frozen=True)
class RecordedModel:
    """Replays a log of ``(question_id, call_kind, attempt, reply)``. Unrecorded calls return null."""

    log: DataFrame

    def reply(
        self, questions: DataFrame, messages: Column, call_kind: str, attempt: int
    ) -> DataFrame:
        """See :meth:`ChatModel.reply`."""
        calls = self.log.filter(
            (col("call_kind") == call_kind) & (col("attempt") == attempt)
        )
        replies = calls.select("question_id", "reply").dropDuplicates(["question_id"])
        return questions.join(replies, "question_id", "left")


@dataclass(frozen=True)
class LiveModel:
    """Wraps a user-supplied model. Each task calls ``connect`` once to get a completion function.

    That function is called from up to ``concurrency`` threads. Replies are materialized eagerly,
    so downstream actions never repeat a call. Calls are repeated only if a failed task is retried.
    """

    connect: Callable[[], CompletionFn]
    concurrency: int = 1

    def reply(
        self, questions: DataFrame, messages: Column, call_kind: str, attempt: int
    ) -> DataFrame:
        """See :meth:`ChatModel.reply`."""
        connect = self.connect
        concurrency = self.concurrency

        @arrow_udf("string")
        def generate_replies(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            complete = connect()
            with ThreadPoolExecutor(concurrency) as pool:
                for batch in batches:
                    replies = pool.map(
                        lambda chat: complete(chat) if chat else None, batch.to_pylist()
                    )
                    yield pa.array(list(replies), pa.string())

        return materialize(
            questions.withColumn(
                "reply", generate_replies.asNondeterministic()(messages)
            )
        )


@dataclass(frozen=True)
class ChatEndpoint:
    """HTTP client for a hosted chat completions API. Use as ``LiveModel(endpoint.connect)``.

    Executors read the API key from the environment variable named by ``key_variable``, keeping it
    out of query plans and logs. Rate limits, server errors and network failures are retried with
    exponential backoff.
    """

    url: str
    model: str
    key_variable: str
    timeout_seconds: float = 60
    retries: int = 5

    def connect(self) -> CompletionFn:
        """Return a function that sends a chat completion request and returns the reply text."""
        headers = {
            "Authorization": f"Bearer {os.environ[self.key_variable]}",
            "Content-Type": "application/json",
        }

        def complete(messages: list[dict[str, str]]) -> str | None:
            body = json.dumps(
                {"model": self.model, "messages": messages, "temperature": 0}
            )
            return self._send(Request(self.url, body.encode(), headers))["choices"][0][
                "message"
            ]["content"]

        return complete

    def _send(self, request: Request) -> dict:
        for retry_count in count():
            try:
                with urlopen(request, timeout=self.timeout_seconds) as response:
                    return json.load(response)
            except OSError as error:
                non_retryable = (
                    isinstance(error, HTTPError)
                    and error.code < 500
                    and error.code != 429
                )
                if non_retryable or retry_count == self.retries:
                    raise
                time.sleep(2**retry_count)
