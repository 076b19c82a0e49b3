from collections import Counter

from siftwell.llm import queries
from siftwell.llm.line_templates import RecurringLines, drop_recurring_lines
from tests.helpers import assert_rows, physical_plan, sample_dir, read_table_rows
from tests.llm.helpers import EDGE_CASE_TEXTS, documents, random_words, random_text

# Test pages consist of synthetic boilerplate around synthetic prose.
NAMES = sorted(set(random_words("names", 40)))


def make_page(doc_id):
    boilerplate = [
        f"Page {doc_id} of 12",
        f"Posted by {NAMES[doc_id]} in {NAMES[doc_id % 4 + 20]} today",
        "All  rights\treserved." if doc_id % 2 else "All rights reserved.",
    ]
    content = [
        f"The same {random_text(doc_id, 8)}",
        "",
        f"{doc_id} {doc_id + 1} {doc_id + 2}",
        random_text(-doc_id - 1, 20),
    ]
    return [boilerplate[0], *content[:2], *boilerplate[1:], *content[2:]], content


PAGES = [(doc_id, "\n".join(make_page(doc_id)[0])) for doc_id in range(12)]


def test_variable_fields_become_wildcards(spark):
    result = RecurringLines.of(documents(spark, PAGES)).templates.select(
        "template", "n_texts"
    )
    assert_rows(
        result,
        [
            ("Page <*> of <*>", 12),
            ("Posted by <*> in <*> today", 12),
            ("All rights reserved.", 12),
        ],
    )


def test_longer_lines_allow_more_wildcards(spark):
    # Synthetic bylines whose variable fields hold different words in every document.
    templates = [
        "Posted by <*> <*> in <*> <*> and filed under the weekly reader digest today",
        "Photo by <*> for <*> at <*> near <*> with <*> and <*> today",
        "Thanks to" + " <*> and" * 40,
    ]

    def render_template(template, doc_id):
        return template.replace("<*>", "{}").format(
            *(NAMES[doc_id] + word for word in random_words(doc_id, 40))
        )

    contents = [f"Posted by {random_text(('content', i), 13)}" for i in range(8)]
    texts = [
        "\n".join([*(render_template(line, i) for line in templates), text])
        for i, text in enumerate(contents)
    ]
    docs = documents(spark, list(enumerate(texts)))
    assert_rows(
        RecurringLines.of(docs).templates.select("template", "n_texts"),
        [(line, 8) for line in templates],
    )
    assert_rows(
        drop_recurring_lines(docs).select("doc_id", "text"), list(enumerate(contents))
    )


def test_drops_only_recurring_lines_with_edge_cases(spark, no_broadcasts):
    long_lines = [random_text(("long", i), 9) for i in range(5_000)]
    unchanged = [
        *enumerate(EDGE_CASE_TEXTS, 100),
        *((i, "Copies of one text count once.") for i in range(200, 210)),
        *(
            (i, f"Four texts are too few.\n{random_text(i, 5)}")
            for i in range(300, 304)
        ),
        (400, "A chorus in one text\n" * 9),
    ]
    changed = [
        *((i, text, "\n".join(make_page(i)[1]), 3) for i, text in [*PAGES, PAGES[0]]),
        (None, "Page 7 of 9\nnameless", "nameless", 1),
        (400, "All rights reserved.", "", 1),
        (500, "\nPage 1 of 2\n".join(long_lines), "\n".join(long_lines), 4_999),
    ]
    cases = changed + [(doc_id, text, text, 0) for doc_id, text in unchanged]
    docs = documents(
        spark,
        [(*case[:2], "x", "y") for case in cases],
        "dropped string, N_DROPPED string",
    )
    result = drop_recurring_lines(docs)
    assert result.columns == ["doc_id", "text", "dropped", "n_dropped", "n_lines"]
    assert_rows(
        result.drop("n_lines"),
        [(doc_id, cleaned, "x", n_dropped) for doc_id, _, cleaned, n_dropped in cases],
    )


def test_keep_first_preserves_lines_in_first_text(spark):
    result = drop_recurring_lines(
        documents(spark, [*PAGES, (50, PAGES[0][1])]), keep_first=True
    )
    assert_rows(
        result.select("doc_id", "n_dropped"),
        [(0, 0), (50, 0), *((doc_id, 3) for doc_id in range(1, 12))],
    )


def test_query_drops_all_frequent_lines_and_few_unique_lines(spark):
    texts = {row["text"] for row in read_table_rows(sample_dir(), "documents")}
    counts = Counter(
        line for text in texts for line in set(text.split("\n")) if line.strip()
    )
    result = queries.line_dedup(spark, sample_dir())
    remaining_lines = {
        line for row in result.collect() for line in row.text.split("\n")
    }
    frequent_lines = {line for line, count in counts.items() if count >= 5}
    unique_lines = {line for line, count in counts.items() if count == 1}
    assert frequent_lines and not frequent_lines & remaining_lines
    assert len(unique_lines - remaining_lines) < 0.005 * len(unique_lines)
    assert not any(
        keyword in physical_plan(result) for keyword in ("Python", "Arrow", "Pandas")
    )
