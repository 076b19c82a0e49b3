import io
import json
import uuid
from datetime import datetime
from urllib.error import HTTPError

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from siftwell.functions.templates import fill_template
from siftwell.functions.vectors import is_finite_nonzero_vector
from siftwell.operators.constraints import ConstraintError
from siftwell.plans.support_desk import SupportDesk, answer_requests
from siftwell.queries import support as queries
from siftwell.retrieval import chat
from siftwell.retrieval.citations import audit_citations
from siftwell.retrieval.corpus import (
    Corpus,
    extract_documents,
    index_folder,
    write_index,
)
from siftwell.retrieval.encoders import BatchEncoder, HashingEncoder
from siftwell.retrieval.intent import POLICY_KEYWORDS, keyword_intent
from siftwell.retrieval.prompts import PromptTemplates
from siftwell.sources.tables import SCHEMAS, read_table
from tests.brute_force import cosine_distances
from tests.helpers import NAN, assert_rows, sample_dir, read_table_rows

# The policies, questions, chat messages and API key in this file are synthetic test data.
POLICIES = {"doc_a": "A refund takes {six} days.", "doc_b": "Cancel an order by post."}
REFUSAL = "I can only answer questions about store policies right now."


def make_requests_df(spark, *texts):
    rows = [
        (question_id, datetime(2025, 3, 1), text, None)
        for question_id, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows + rows, SCHEMAS["questions"])


def make_support_desk(spark, policies, max_broadcast_bytes=10**6, **settings):
    encoder = HashingEncoder()
    documents_df = spark.createDataFrame(
        list(policies.items()), "doc_id string, doc_text string"
    )
    corpus = Corpus(
        encoder.encode(documents_df, col("doc_text")), encoder.dims, max_broadcast_bytes
    )
    return SupportDesk(corpus, encoder=encoder, **settings)


def encode(spark, texts, encoder=HashingEncoder()):
    df = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    return [
        row.embedding for row in encoder.encode(df, col("text")).orderBy("n").collect()
    ]


def test_keywords_match_as_plain_substrings(spark):
    cases = dict.fromkeys(["Is DELIVERY free?", "It was cancelled"], "policy_question")
    cases |= dict.fromkeys(
        ["Do you deliver?", "giftcard", "gift  card", "gift\xa0card", ""],
        "general_question",
    )
    df = spark.createDataFrame([(text,) for text in cases], "text string")
    assert dict(df.select("text", keyword_intent(col("text"))).collect()) == cases


def test_only_finite_nonzero_vectors_of_expected_dimension_are_valid(spark):
    invalid = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [0.0, -0.0],
        [1.0, None],
        [NAN, 1.0],
        [1.0, float("-inf")],
    ]
    df = spark.createDataFrame(
        [(vector,) for vector in [[0.0, -2.0], *invalid]], "v array<float>"
    )
    assert [
        row[0] for row in df.select(is_finite_nonzero_vector(col("v"), 2)).collect()
    ] == [True] + [False] * 8


def test_fill_template_inserts_values_literally_and_rejects_unknown_placeholders(spark):
    rendered = fill_template("{{{a}}} and {b}", a=lit("{b}"), b=lit(r"\1 $1 %s"))
    assert spark.range(1).select(rendered).first()[0] == r"{{b}} and \1 $1 %s"
    with pytest.raises(ValueError, match="typo"):
        fill_template("{typo}", a=lit(""))


def test_hashed_embeddings_have_unit_norm_and_reflect_token_overlap(spark):
    texts = [
        "Parcels travel by barge",
        "\n PARCELS travel by barge\xa0",
        "Parcels travel by mule",
        "Vouchers expire",
    ]
    edge_cases = ["the of", "7", "荷物", "word " * 100_000]
    base, upper, similar, unrelated, *others, no_tokens, null = encode(
        spark, [*texts, *edge_cases, "?! 🙏", None]
    )
    assert base == upper and np.dot(base, similar) > 0.5 > np.dot(base, unrelated)
    assert np.linalg.norm([base, *others], axis=1) == pytest.approx(1, abs=1e-6)
    assert no_tokens == [0] * 384 and null is None


def test_embeds_every_non_blank_article(spark, data_dir):
    texts = {
        row["revision_id"]: (row["article_text"] or "").strip()
        for row in read_table_rows(data_dir, "help_articles")
    }
    texts = {revision_id: text for revision_id, text in texts.items() if text}
    expected = [
        (revision_id, 384, vector)
        for revision_id, vector in zip(texts, encode(spark, texts.values()))
    ]
    assert_rows(queries.embed_texts(spark, data_dir), expected, tolerance=0)


def test_batch_encoder_uses_custom_model_and_validates_dimension(spark):
    def load_model():
        return lambda texts: [[len(text), 1] for text in texts]

    assert encode(spark, ["abc", None, "abc", ""], BatchEncoder(load_model, 2)) == [
        [3, 1],
        None,
        [3, 1],
        [0, 1],
    ]
    with pytest.raises(Exception, match="width 5"):
        encode(spark, ["abc"], BatchEncoder(load_model, 5))


def test_indexing_overwrites_index_unless_constraints_fail(spark, tmp_path):
    docs_dir = tmp_path / "docs"
    index_path = str(tmp_path / "index")
    docs_dir.mkdir()
    files = {
        "doc_1 copy.txt": "\xa0Same\ntext\n",
        "doc_2.v2.txt": "Same\ntext",
        "doc_3.txt": " \n",
        "doc_4.txt": "",
    }
    for name, text in (
        files | {"DOC_5.TXT": "x", "doc_6.txt.bak": "x", "draft_doc_7.txt": "x"}
    ).items():
        (docs_dir / name).write_bytes(text.encode())
    index_folder(spark, str(docs_dir), index_path)
    index_df = index_folder(spark, str(docs_dir), index_path)
    (vector,) = encode(spark, ["Same text"])
    expected = [
        (name.removesuffix(".txt"), name, "Same\ntext", vector)
        for name in list(files)[:2]
    ]

    with pytest.raises(ConstraintError, match="doc_id fails unique"):
        write_index(index_df.union(index_df), index_path, HashingEncoder())
    with pytest.raises(ConstraintError, match="finite"):
        write_index(
            index_df,
            index_path,
            BatchEncoder(lambda: lambda texts: [[float("nan")]] * len(texts), 1),
        )
    assert_rows(index_df, expected)


def test_text_search_matches_brute_force_and_retrieves_relevant_documents(spark):
    documents_df = extract_documents(
        read_table(spark, sample_dir(), "policy_files")
    ).select("doc_id", "doc_text")
    docs = dict(documents_df.collect())
    questions = {
        row["question_id"]: (row["query_text"] or "").lower()
        for row in read_table_rows(sample_dir(), "questions")
    }
    questions = {
        qid: text
        for qid, text in questions.items()
        if any(word in text for word in POLICY_KEYWORDS)
    }
    distances = dict(
        zip(
            questions,
            cosine_distances(
                encode(spark, questions.values()), encode(spark, docs.values())
            ),
        )
    )

    hits = queries.search_by_text(spark, sample_dir()).collect()

    assert (
        len({(hit.question_id, hit.doc_id) for hit in hits})
        == len(hits)
        == 3 * len(questions)
    )
    questions_with_relevant_hit = set()
    for hit in hits:
        doc_dists, question = distances[hit.question_id], questions[hit.question_id]
        assert (
            hit.distance
            == pytest.approx(doc_dists[list(docs).index(hit.doc_id)])
            == np.sort(doc_dists)[hit.rnk - 1]
        )
        if any(
            word in question and word in docs[hit.doc_id].lower()
            for word in POLICY_KEYWORDS
        ):
            questions_with_relevant_hit.add(question)
    assert len(questions_with_relevant_hit) / len(set(questions.values())) > 0.8


def test_answers_by_text_quote_top_search_hit(spark, data_dir):
    text_by_file = {
        row["file_name"]: row["file_text"].strip()
        for row in read_table_rows(data_dir, "policy_files")
    }
    intents = {
        row.question_id: row.intent
        for row in queries.classify_intent(spark, data_dir).collect()
    }
    sources = {qid: [] for qid in intents}
    answers = dict.fromkeys(intents, REFUSAL)
    for hit in queries.search_by_text(spark, data_dir).orderBy("rnk").collect():
        sources[hit.question_id].append(hit.doc_id)
        if hit.rnk == 1:
            answers[hit.question_id] = (
                "Based on the retrieved context: "
                + text_by_file[hit.doc_id + ".txt"][:200]
            )
    expected = [
        (qid, intent, answers[qid], sources[qid], 1.0)
        for qid, intent in intents.items()
    ]
    assert_rows(queries.answer_questions_by_text(spark, data_dir), expected)


def test_prompts_include_full_documents_and_end_with_question(spark, data_dir):
    questions = {
        row["question_id"]: row["query_text"]
        for row in read_table_rows(data_dir, "questions")
    }
    text_by_file = {
        row["file_name"]: row["file_text"].strip()
        for row in read_table_rows(data_dir, "policy_files")
    }
    intents = {
        row.question_id: row.intent
        for row in queries.classify_intent(spark, data_dir).collect()
    }
    contexts = {qid: [] for qid in intents}
    for hit in queries.cosine_topk(spark, data_dir).orderBy("rnk").collect():
        if intents.get(hit.question_id) == "policy_question":
            contexts[hit.question_id].append(
                f'[{hit.doc_id}] "{text_by_file[hit.doc_id + ".txt"]}"'
            )

    prompts = queries.render_prompts(spark, data_dir).collect()

    expected = [
        (qid, "grounded" if docs else "direct", "\n".join(docs) or None)
        for qid, docs in contexts.items()
    ]
    assert_rows([row[:3] for row in prompts], expected)
    for row in prompts:
        assert row.prompt.endswith("Customer question: " + questions[row.question_id])
        assert all(
            part in row.prompt
            for part in (row.context or "", "JSON", "answer", "sources", "confidence")
        )


@pytest.mark.parametrize("max_broadcast_bytes", [10**6, 1], ids=["broadcast", "tiled"])
def test_template_mode_deduplicates_requests_and_rejects_null_text(
    spark, tmp_path, max_broadcast_bytes
):
    desk = make_support_desk(
        spark, POLICIES, max_broadcast_bytes, wording=PromptTemplates(excerpt_length=20)
    )
    result = answer_requests(
        desk, make_requests_df(spark, "My refund?", "Nice day", None), str(tmp_path)
    )
    assert_rows(
        result.responses,
        [
            (
                0,
                "policy_question",
                "Based on the retrieved context: A refund takes {six}",
                ["doc_a", "doc_b"],
                1.0,
            ),
            (1, "general_question", REFUSAL, [], 1.0),
        ],
    )
    assert [row.question_id for row in result.rejected.collect()] == [2]
    lines = [
        line
        for part in (tmp_path / "responses").glob("*.json")
        for line in part.read_text().splitlines()
    ]
    assert sorted(json.loads(line)["question_id"] for line in lines) == [0, 1]


def test_empty_corpus_falls_back_to_direct_answer(spark, tmp_path):
    result = answer_requests(
        make_support_desk(spark, {}),
        make_requests_df(spark, "My refund?"),
        str(tmp_path),
    )
    assert_rows(result.responses, [(0, "policy_question", REFUSAL, [], 1.0)])


def test_live_model_retries_only_after_invalid_response(spark, tmp_path):
    def connect():
        def complete(messages):
            (tmp_path / f"{uuid.uuid4()}.call").write_text(json.dumps(messages))
            if messages[0]["role"] == "system":
                return (
                    "It is a POLICY_QUESTION."
                    if "post" in messages[1]["content"]
                    else None
                )
            failures_to_inject = int(messages[0]["content"][-1])
            if len(messages) // 2 < failures_to_inject:
                return [None, "Sure!", "{}"][len(messages) // 2]
            return json.dumps(
                {"answer": "Done", "sources": ["doc_z"], "confidence": 0.5}
            )

        return complete

    templates = PromptTemplates(
        grounded_prompt="{context}|{question}",
        direct_prompt="{{}}{question}",
        correction="Again",
    )
    desk = make_support_desk(
        spark,
        POLICIES,
        model=chat.LiveModel(connect, 2),
        wording=templates,
        documents_per_answer=1,
    )
    result = answer_requests(
        desk,
        make_requests_df(spark, "By post? 0", "Refund 2", "Hopeless 3"),
        str(tmp_path / "out"),
    )

    assert_rows(
        result.responses,
        [
            (0, "policy_question", ["doc_b"], 1, "Done", ["doc_z"], 0.5),
            (1, "general_question", [], 3, "Done", ["doc_z"], 0.5),
            (
                2,
                "general_question",
                [],
                3,
                PromptTemplates().error_answer.format(attempts=3),
                [],
                0.0,
            ),
        ],
    )
    calls = [
        [(msg["role"], msg["content"]) for msg in json.loads(f.read_text())]
        for f in tmp_path.glob("*.call")
    ]
    assert len(calls) == 3 + 1 + 3 + 3
    assert [("user", '[doc_b] "Cancel an order by post."|By post? 0')] in calls
    retry_messages = [
        ("assistant", ""),
        ("user", "Again"),
        ("assistant", "Sure!"),
        ("user", "Again"),
    ]
    assert [("user", "{}Refund 2"), *retry_messages] in calls


def test_chat_endpoint_retries_transient_errors_but_not_auth_errors(monkeypatch):
    statuses, sent_requests = [429, 503, 200, 401], []

    def fake_urlopen(request, timeout):
        sent_requests.append(request)
        if (status := statuses.pop(0)) != 200:
            raise HTTPError(request.full_url, status, "no", None, None)
        return io.StringIO(json.dumps({"choices": [{"message": {"content": "Hello"}}]}))

    monkeypatch.setattr(chat, "urlopen", fake_urlopen)
    monkeypatch.setattr(chat.time, "sleep", lambda seconds: None)
    monkeypatch.setenv("CHAT_KEY", "made-up")
    complete = chat.ChatEndpoint(
        "https://models.example/v1/chat/completions", "small", "CHAT_KEY"
    ).connect()
    messages = [{"role": "user", "content": "Hi"}]

    assert complete(messages) == "Hello"
    assert json.loads(sent_requests[0].data) == {
        "model": "small",
        "messages": messages,
        "temperature": 0,
    }
    assert sent_requests[0].get_header("Authorization") == "Bearer made-up"
    with pytest.raises(HTTPError):
        complete(messages)
    assert len(sent_requests) == 4


def test_citation_audit_uses_exact_match_and_first_applicable_verdict(
    spark, no_broadcasts
):
    cases = [
        ((1, False, [], ["a"]), (0, [], [], "failed")),
        ((2, True, [], []), (0, [], [], "no_sources")),
        (
            (3, True, ["b", "a ", "A", "a"], ["a"]),
            (4, ["A", "a "], ["b"], "unknown_source"),
        ),
        ((4, True, ["b", "a"], []), (2, [], ["a", "b"], "not_retrieved")),
        ((5, True, ["a", "a"], ["b", "a"]), (1, [], [], "grounded")),
    ]
    schema = "question_id long, succeeded boolean, sources array<string>, retrieved_ids array<string>"
    responses_df = spark.createDataFrame([response for response, _ in cases], schema)
    audit_df = audit_citations(
        responses_df, spark.createDataFrame([("a",), ("b",), ("b",)], "doc_id string")
    )
    assert_rows(audit_df, [(response[0], *expected) for response, expected in cases])


def test_citation_audit_covers_every_model_answer(spark):
    input_dir = sample_dir("sf0.001")
    doc_ids = {
        row.doc_id
        for row in extract_documents(
            read_table(spark, input_dir, "policy_files")
        ).collect()
    }
    expected = [
        (
            row.question_id,
            sorted(set(row.sources) - doc_ids),
            sorted(set(row.sources) & doc_ids - set(row.retrieved_ids)),
        )
        for row in queries.answer_questions_with_model(spark, input_dir).collect()
    ]
    assert_rows(
        queries.audit_answer_sources(spark, input_dir).drop("n_cited", "verdict"),
        expected,
    )
