"""Generate one response per support question, using templates or a language model."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    format_string,
    get,
    left,
    lit,
    raise_error,
    size,
    struct,
    when,
)

from siftwell.functions.templates import fill_template
from siftwell.functions.vectors import is_finite_nonzero_vector
from siftwell.retrieval import intent
from siftwell.retrieval.chat import ChatModel
from siftwell.retrieval.citations import audit_citations
from siftwell.retrieval.corpus import DOCUMENTS_PER_ANSWER, Corpus
from siftwell.retrieval.encoders import Encoder
from siftwell.retrieval.prompts import PromptTemplates
from siftwell.retrieval.replies import (
    MAX_ATTEMPTS,
    RESPONSE_FIELDS,
    generate_validated,
    first_invalid_field,
)
from siftwell.runtime import run_concurrently
from siftwell.sources.tables import write_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SupportDesk:
    """Batch question answering over a single corpus.

    Without a ``model``, intent is classified by keyword and answers quote the nearest document. With
    one, the model both classifies and answers. Without an ``encoder``, questions must include an
    ``embedding`` column. If provided, the encoder must be the one used to embed the corpus.
    """

    corpus: Corpus
    model: ChatModel | None = None
    encoder: Encoder | None = None
    keywords: Sequence[str] = intent.POLICY_KEYWORDS
    wording: PromptTemplates = PromptTemplates()
    documents_per_answer: int = DOCUMENTS_PER_ANSWER
    max_attempts: int = MAX_ATTEMPTS

    def classify(self, questions: DataFrame) -> DataFrame:
        """Add each question's ``intent``."""
        if self.model is None:
            return questions.withColumn(
                "intent", intent.keyword_intent(col("query_text"), self.keywords)
            )
        return intent.with_model_intent(
            questions, self.model, self.keywords, self.wording.intent_instruction
        )

    def retrieve(self, questions: DataFrame) -> DataFrame:
        """Add ``retrieved_ids`` and ``distances``. Encoding and search run only for policy questions."""
        is_policy = col("intent") == intent.POLICY_INTENT
        embedding = col("embedding")
        if self.encoder is None:
            query_vector = when(
                is_policy & is_finite_nonzero_vector(embedding, self.corpus.dims),
                embedding,
            )
        else:
            questions = self.encoder.encode(
                questions, when(is_policy, col("query_text"))
            )
            query_vector = embedding
        return self.corpus.with_hits(
            questions, query_vector, self.documents_per_answer
        ).drop("embedding")

    def write_prompts(self, hits_df: DataFrame) -> DataFrame:
        """Add ``prompt_kind``, ``context`` and ``prompt``, using a grounded prompt if documents were retrieved."""
        passage = fill_template(
            '[{id}] "{text}"', id=col("doc_id"), text=col("doc_text")
        )
        has_hits = size("retrieved_ids") > 0
        question = col("query_text")
        prompt = when(
            has_hits,
            fill_template(
                self.wording.grounded_prompt, context=col("context"), question=question
            ),
        ).otherwise(fill_template(self.wording.direct_prompt, question=question))
        return (
            self.corpus.with_passages(hits_df, passage, self.documents_per_answer)
            .withColumn("prompt_kind", when(has_hits, "grounded").otherwise("direct"))
            .withColumn("context", when(has_hits, array_join("passages", "\n")))
            .withColumn("prompt", prompt)
            .drop("passages")
        )

    def answer(self, questions: DataFrame) -> DataFrame:
        """Return one response per accepted question. A malformed response fails the job.

        In model mode, the output also includes ``retrieved_ids`` and the number of ``attempts``.
        """
        hits_df = self.retrieve(self.classify(questions))
        responses = (
            self._from_templates(hits_df)
            if self.model is None
            else self._from_model(hits_df)
        )
        invalid_field = first_invalid_field(struct(*RESPONSE_FIELDS))
        error = raise_error(
            format_string(
                "The response to question %s has no valid %s",
                "question_id",
                invalid_field,
            )
        )
        validated_df = responses.withColumn(
            "answer", when(invalid_field.isNull(), col("answer")).otherwise(error)
        )
        return validated_df.drop("succeeded")

    def audit(
        self, questions: DataFrame, documents: DataFrame | None = None
    ) -> DataFrame:
        """Generate model answers and audit their citations against all known ``documents`` (default: the corpus)."""
        if self.model is None:
            raise ValueError(
                "Only a model's answers can cite anything but the retrieved documents"
            )
        responses = self._from_model(self.retrieve(self.classify(questions)))
        return audit_citations(responses, documents or self.corpus.documents)

    def _from_templates(self, hits_df: DataFrame) -> DataFrame:
        excerpt = left("doc_text", lit(self.wording.excerpt_length))
        passages_df = self.corpus.with_passages(
            hits_df, fill_template(self.wording.grounded_answer, excerpt=excerpt), 1
        )
        return passages_df.select(
            "question_id",
            "intent",
            coalesce(
                get("passages", 0), fill_template(self.wording.direct_answer)
            ).alias("answer"),
            col("retrieved_ids").alias("sources"),
            lit(1.0).alias("confidence"),
        )

    def _from_model(self, hits_df: DataFrame) -> DataFrame:
        prompts = self.write_prompts(hits_df).select(
            "question_id", "intent", "retrieved_ids", "prompt"
        )
        return generate_validated(prompts, self.model, self.max_attempts, self.wording)


@dataclass(frozen=True)
class AnsweredRequests:
    """The responses and rejected requests, read back from storage."""

    responses: DataFrame
    rejected: DataFrame


def answer_requests(
    desk: SupportDesk, requests: DataFrame, folder: str
) -> AnsweredRequests:
    """Answer a batch of requests, overwriting ``responses`` (JSON Lines) and ``rejected`` in ``folder``."""
    spark = requests.sparkSession
    path = f"{folder}/responses"
    responses = desk.answer(intent.accepted_questions(requests))
    _, rejected_df = run_concurrently(
        spark,
        lambda: responses.write.mode("overwrite").json(path),
        lambda: write_table(intent.rejected_requests(requests), f"{folder}/rejected"),
    )
    log.info(
        "Responses are at %s; %d request(s) were rejected", path, rejected_df.count()
    )
    return AnsweredRequests(
        spark.read.schema(responses.schema).json(path, mode="FAILFAST"), rejected_df
    )
