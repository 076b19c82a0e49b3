"""Model prompts and customer-facing response templates for the support desk."""

from __future__ import annotations

from dataclasses import dataclass

GROUNDED_TEMPLATE = """\
You work at a store's support desk. The policy excerpts below are all you know about the store.
Each begins with its id in square brackets.

{context}

Answer from these excerpts alone, in at most three sentences, and list the ids you relied on.
Where they leave the question open, say that, list no ids and give a low confidence.

Write one JSON object with no text or code fence around it. Its keys are "answer" (text),
"sources" (a list of ids) and "confidence" (a number from 0 to 1). For instance, given
[doc_90] "Lockers hold a parcel for six days." and asked how long a parcel waits, you would write
{{"answer": "A locker keeps it for six days.", "sources": ["doc_90"], "confidence": 0.9}}

Customer question: {question}"""

DIRECT_TEMPLATE = """\
You work at a store's support desk. No store policy bears on the question below. Do not answer it
and do not make up a policy: say in one friendly sentence that you only help with store policies.

Write one JSON object with no text or code fence around it. Its keys are "answer" (text),
"sources" (an empty list) and "confidence" (a number from 0 to 1). For instance:
{{"answer": "Sorry, store policies are all I can help with.", "sources": [], "confidence": 1}}

Customer question: {question}"""

INTENT_INSTRUCTION = (
    "Label the customer's message, and write nothing but the label. Use policy_question where a store "
    "policy would settle it ({topics}). Use general_question for everything else."
)

CORRECTION_PROMPT = (
    'I could not read that. Send it once more as a single JSON object with "answer" as text, '
    '"sources" as a list of ids and "confidence" as a number from 0 to 1, and nothing around it.'
)


@dataclass(frozen=True)
class PromptTemplates:
    """Prompt and response templates in ``str.format`` syntax. Escape literal braces by doubling them."""

    grounded_prompt: str = GROUNDED_TEMPLATE
    direct_prompt: str = DIRECT_TEMPLATE
    intent_instruction: str = INTENT_INSTRUCTION
    correction: str = CORRECTION_PROMPT
    # Customer-facing response templates.
    grounded_answer: str = "Based on the retrieved context: {excerpt}"
    direct_answer: str = "I can only answer questions about store policies right now."
    error_answer: str = (
        "Error: could not obtain a valid structured response after {attempts} attempts."
    )
    excerpt_length: int = 200
