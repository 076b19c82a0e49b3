"""Support desk queries. Recorded replies are replayed instead of calling a language model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, size, to_json

from siftwell.functions.templates import fill_template
from siftwell.functions.text import contains_any, has_text, map_values
from siftwell.functions.vectors import is_finite_nonzero_vector
from siftwell.operators.neighbours.inverted import InvertedIndex
from siftwell.plans.support_desk import SupportDesk, answer_requests
from siftwell.retrieval import corpus, intent, replies
from siftwell.retrieval.chat import RecordedModel
from siftwell.retrieval.encoders import Encoder, HashingEncoder
from siftwell.retrieval.prompts import DIRECT_TEMPLATE
from siftwell.runtime import scratch_path, spread
from siftwell.sources.tables import read_table


def _read_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return intent.accepted_questions(read_table(spark, data_dir, "questions"))


def _read_question_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    valid_questions = read_table(spark, data_dir, "questions").filter(
        is_finite_nonzero_vector(col("embedding"), corpus.PRECOMPUTED_EMBEDDING_DIMS)
    )
    return valid_questions.select("question_id", "embedding").dropDuplicates(
        ["question_id"]
    )


def _load_policy_corpus(spark: SparkSession, data_dir: str) -> corpus.Corpus:
    return corpus.Corpus.of_embedded_files(read_table(spark, data_dir, "policy_files"))


def _encode_policy_corpus(
    spark: SparkSession, data_dir: str, encoder: Encoder
) -> corpus.Corpus:
    documents = corpus.extract_documents(read_table(spark, data_dir, "policy_files"))
    return corpus.Corpus(encoder.encode(documents, col("doc_text")), encoder.dims)


def _load_recorded_model(spark: SparkSession, data_dir: str) -> RecordedModel:
    return RecordedModel(read_table(spark, data_dir, "model_replies"))


def _read_answer_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    answer_replies = read_table(spark, data_dir, "model_replies").filter(
        col("call_kind") == "answer"
    )
    return answer_replies.select("question_id", "attempt", "reply").distinct()


def embed_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an embedding for each help article revision with non-blank text."""
    text = col("article_text")
    encoded = HashingEncoder().encode(
        spread(read_table(spark, data_dir, "help_articles").filter(has_text(text))),
        text,
    )
    return encoded.select(
        "revision_id", size("embedding").cast("long").alias("dims"), "embedding"
    )


def cosine_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve the top three policy documents per question using exact cosine search."""
    questions = _read_question_embeddings(spark, data_dir)
    return corpus.explode_hits(
        _load_policy_corpus(spark, data_dir).with_hits(questions, col("embedding"))
    )


def ann_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve the top three help articles per question using approximate nearest neighbour search."""
    articles = corpus.get_current_articles(read_table(spark, data_dir, "help_articles"))
    points = articles.select("article_id", "embedding").toDF("point_id", "vector")
    index = InvertedIndex.build(
        points, corpus.PRECOMPUTED_EMBEDDING_DIMS, corpus.DOCUMENTS_PER_ANSWER
    )
    hits = index.search(
        _read_question_embeddings(spark, data_dir).toDF("query_id", "vector")
    )
    return hits.toDF("question_id", "rnk", "article_id", "distance")


def search_by_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed policy questions and documents, then retrieve the top three documents per question."""
    encoder = HashingEncoder()
    policy_questions = _read_questions(spark, data_dir).filter(
        contains_any(col("query_text"), intent.POLICY_KEYWORDS)
    )
    questions = encoder.encode(policy_questions, col("query_text"))
    return corpus.explode_hits(
        _encode_policy_corpus(spark, data_dir, encoder).with_hits(
            questions, col("embedding")
        )
    )


def rejected_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected requests with their rejection reasons."""
    return intent.rejected_requests(read_table(spark, data_dir, "questions")).drop(
        "asked_at"
    )


def classify_intent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each question's intent by keyword and map it to a route."""
    requests = read_table(spark, data_dir, "questions").filter(
        col("query_text").isNotNull()
    )
    # Deduplicate after classification to avoid shuffling the query text.
    classified = requests.select(
        "question_id", intent.keyword_intent(col("query_text")).alias("intent")
    ).distinct()
    return classified.withColumn("route", map_values(col("intent"), intent.ROUTES))


def classify_with_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each question's intent using the model."""
    classified = intent.with_model_intent(
        _read_questions(spark, data_dir), _load_recorded_model(spark, data_dir)
    )
    return classified.select("question_id", "intent")


def intent_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between keyword routing and model routing."""
    return intent.routing_agreement(
        _read_questions(spark, data_dir), _load_recorded_model(spark, data_dir)
    )


def render_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each question's prompt, either direct or grounded in its retrieved documents."""
    desk = SupportDesk(_load_policy_corpus(spark, data_dir))
    prompts = desk.write_prompts(
        desk.retrieve(desk.classify(_read_questions(spark, data_dir)))
    )
    return prompts.select("question_id", "prompt_kind", "context", "prompt")


def validate_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate recorded answers against the response schema and parse the valid ones."""
    validated = replies.check_replies(
        _read_answer_replies(spark, data_dir), col("reply")
    )
    return validated.select(
        "question_id",
        "attempt",
        col("reason").isNull().alias("is_valid"),
        "reason",
        "response.*",
    )


def generate_validated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each question's first valid reply, or the error response after three failed attempts."""
    prompt = fill_template(DIRECT_TEMPLATE, question=col("query_text"))
    prompts = _read_questions(spark, data_dir).select(
        "question_id", prompt.alias("prompt")
    )
    return replies.generate_validated(prompts, _load_recorded_model(spark, data_dir))


def format_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize recorded answers as public response JSON. Missing sources default to an empty list."""
    validated = replies.check_replies(
        _read_answer_replies(spark, data_dir), col("reply"), sources_optional=True
    )
    return validated.select(
        "question_id",
        "attempt",
        col("reason").isNull().alias("accepted"),
        array_size("response.sources").cast("long").alias("n_sources"),
        to_json("response").alias("response_json"),
    )


def answer_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate one response per question in template mode."""
    desk = SupportDesk(_load_policy_corpus(spark, data_dir))
    return answer_requests(
        desk, read_table(spark, data_dir, "questions"), scratch_path(spark, "answers")
    ).responses


def answer_questions_by_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate one response per question in template mode, without precomputed embeddings."""
    encoder = HashingEncoder()
    desk = SupportDesk(_encode_policy_corpus(spark, data_dir, encoder), encoder=encoder)
    return desk.answer(_read_questions(spark, data_dir))


def answer_questions_with_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate one response per question in model mode."""
    desk = SupportDesk(
        _load_policy_corpus(spark, data_dir), _load_recorded_model(spark, data_dir)
    )
    return answer_requests(
        desk, read_table(spark, data_dir, "questions"), scratch_path(spark, "answers")
    ).responses


def audit_answer_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each model-mode answer cites only documents that exist and were retrieved for it."""
    desk = SupportDesk(
        _load_policy_corpus(spark, data_dir), _load_recorded_model(spark, data_dir)
    )
    return desk.audit(
        _read_questions(spark, data_dir),
        corpus.extract_documents(read_table(spark, data_dir, "policy_files")),
    )
