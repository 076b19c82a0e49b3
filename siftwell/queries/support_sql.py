"""DuckDB reference SQL for the support desk queries."""

from siftwell.queries.shared_sql import strip_whitespace, is_valid_vector

_DOCUMENTS = f"""
documents AS (
    SELECT file_name[:-5] AS doc_id, {strip_whitespace("file_text")} AS doc_text, embedding::DOUBLE[] AS doc_vector
    FROM policy_files WHERE file_name GLOB 'doc_*.txt' AND doc_text <> '' AND {is_valid_vector("embedding")}
)"""

NEAREST_DOCUMENTS = f"""
WITH {_DOCUMENTS},
asked AS (SELECT DISTINCT question_id, embedding::DOUBLE[] AS vector FROM questions WHERE {is_valid_vector("embedding")})
SELECT question_id, row_number() OVER (PARTITION BY question_id ORDER BY distance, doc_id) AS rnk, doc_id, distance
FROM asked, LATERAL (
    SELECT doc_id, 1 - list_cosine_similarity(vector, doc_vector) AS distance
    FROM documents ORDER BY distance, doc_id LIMIT 3
)
"""

KEYWORD_INTENTS = """
SELECT DISTINCT question_id,
       if(regexp_matches(lower(query_text),
                         'delivery|return|refund|membership|tracking|cancel|gift card|support hours'),
          'policy_question', 'general_question') AS intent,
       if(intent = 'policy_question', 'retrieve_and_answer', 'direct_answer') AS route
FROM questions WHERE query_text IS NOT NULL
"""

MODEL_INTENTS = """
SELECT DISTINCT question_id,
       if(contains(lower(reply), 'policy_question'), 'policy_question', 'general_question') AS intent
FROM questions LEFT JOIN (FROM model_replies WHERE call_kind = 'intent' AND attempt = 1) USING (question_id)
WHERE query_text IS NOT NULL
"""

INTENT_AGREEMENT = f"""
WITH routed AS (
    SELECT question_id, k.intent AS keyword_intent, m.intent AS model_intent
    FROM ({KEYWORD_INTENTS}) k JOIN ({MODEL_INTENTS}) m USING (question_id)
),
cells AS (
    SELECT keyword_intent, unnest(['policy_question', 'general_question']) AS model_intent
    FROM (SELECT unnest(['policy_question', 'general_question']) AS keyword_intent)
)
SELECT keyword_intent, model_intent, count(question_id) AS n, n / nullif((SELECT count(*) FROM routed), 0) AS share
FROM cells LEFT JOIN routed USING (keyword_intent, model_intent) GROUP BY keyword_intent, model_intent
"""

TEMPLATE_ANSWERS = f"""
WITH {_DOCUMENTS},
grounded AS (
    SELECT question_id, 'policy_question' AS intent, list(doc_id ORDER BY rnk) AS ids,
           'Based on the retrieved context: ' || left(first(doc_text ORDER BY rnk), 200) AS quotation
    FROM ({NEAREST_DOCUMENTS}) JOIN documents USING (doc_id) GROUP BY question_id
)
SELECT question_id, intent,
       coalesce(quotation, 'I can only answer questions about store policies right now.') AS answer,
       coalesce(ids, []) AS sources, 1::DOUBLE AS confidence
FROM ({KEYWORD_INTENTS}) LEFT JOIN grounded USING (question_id, intent)
"""

REJECTED_REQUESTS = "SELECT DISTINCT question_id, 'no_query_text' AS reason FROM questions WHERE query_text IS NULL"
