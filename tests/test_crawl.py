import random
import tracemalloc
from collections.abc import Iterator
from datetime import datetime
from functools import wraps
from statistics import median

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    format_string,
    lit,
    rpad,
    spark_partition_id,
    when,
)

from siftwell.functions import html
from siftwell.functions.html import Field, RecordRule, extract_records
from siftwell.operators import chains
from siftwell.operators.chains import traverse_chains
from siftwell.plans.catalog_cleaning import Cleaning
from siftwell.plans.catalog_etl import run_catalog_etl
from siftwell.plans.catalog_load import read_catalog
from siftwell.plans.crawl import (
    PAGE_BATCH_BYTES,
    Crawl,
    category_links,
    decode_responses,
    extract_product_cards,
)
from siftwell.queries import crawl as queries
from siftwell.sources.tables import SCHEMAS, read_table
from siftwell.streaming.page_cards import PageCards
from tests import brute_force
from tests.helpers import assert_rows, sample_dir, read_table_rows

SHOP_URL = "https://shop.example/"


def make_response(fetch_id, path, body, status=200, day=1, is_start=False):
    return {
        "fetch_id": fetch_id,
        "site": "shop.example",
        "url": SHOP_URL + path,
        "is_start": is_start,
        "fetched_at": datetime(2025, 3, day),
        "http_status": status,
        "body": body.encode() if isinstance(body, str) else body,
    }


def make_menu_html(*hrefs):
    links = "".join(
        f'<li><a href="{href}"> Shelf <b>{href[0]}</b> </a>' for href in hrefs
    )
    return f'<div class="side_categories"><ul><li><a href="all">All</a><ul><li><a>No target</a>{links}</ul></div>'


def make_listing_html(*titles, next_page=None):
    cards = "".join(
        f'<article class="product_pod"><h3><a title="{title}"></a></h3><p class="star-rating Two"></p>'
        f'<p class="price_color">£{len(title)}</p><p class="instock availability">In stock</p></article>'
        for title in titles
    )
    return cards + (
        f'<ul class="pager"><li class="next"><a href="{next_page}">more</a></ul>'
        if next_page
        else ""
    )


# Synthetic shop covering every way a pagination chain can terminate.
EDGE_CASE_RESPONSES = [
    make_response(
        1,
        "index",
        make_menu_html("a/1", "b/1#top", "c/1", "d/1", "e/1", "a/1", "f/1", "b/3"),
        is_start=True,
    ),
    make_response(
        2, "a/1", make_listing_html("A1", "A1", next_page="2?x=1&amp;y=2#list")
    ),
    make_response(3, "a/2?x=1&y=2", make_listing_html("A2")),
    make_response(4, "b/1", make_listing_html("B1", next_page="./2")),
    make_response(5, "b/2", make_listing_html(next_page="/b/3")),
    make_response(6, "b/3", make_listing_html("B3", next_page=SHOP_URL + "b/2")),
    make_response(7, "c/1", make_listing_html("C1", next_page="gone")),
    make_response(8, "d/1", make_listing_html("D1", next_page="2")),
    make_response(10, "d/2", make_listing_html("Stale")),
    make_response(9, "d/2", "Busy", status=503, day=2),
    make_response(11, "f/1", make_listing_html("Tied, lower id")),
    make_response(12, "f/1", make_listing_html("F1", next_page="../a/1")),
    make_response(13, "unlinked", make_listing_html("Nobody")),
    make_response(14, "closed", make_menu_html("a/1"), is_start=True),
    make_response(15, "closed", None, status=None, day=3, is_start=True),
    make_response(16, "demoted", make_menu_html("a/1"), is_start=True),
    make_response(17, "demoted", make_menu_html("a/1"), day=3),
]


@pytest.fixture(params=["sample", "tangled", "empty"])
def responses(request):
    if request.param == "sample":
        return read_table_rows(sample_dir(), "catalog_pages")
    request.getfixturevalue("many_tasks")
    return EDGE_CASE_RESPONSES if request.param == "tangled" else []


@pytest.fixture
def pages_dir(spark, responses, tmp_path):
    spark.createDataFrame(responses, SCHEMAS["catalog_pages"]).write.parquet(
        str(tmp_path / "catalog_pages.parquet")
    )
    return str(tmp_path)


def flatten_chains(page_chains):
    return [
        (chain.start_url, chain.link_pos, page_no, card_pos, chain.category, *card)
        for chain in page_chains
        if chain.link_pos <= 5
        for page_no, cards in enumerate(chain.pages.values(), start=1)
        for card_pos, card in enumerate(cards, start=1)
    ]


def test_extract_category_links_matches_reference(spark, responses, pages_dir):
    expected = [
        (c.start_url, c.link_pos, c.category, c.target_url)
        for c in brute_force.crawl(responses)
    ]
    assert_rows(queries.extract_category_links(spark, pages_dir), expected)


def test_extract_records_matches_reference(spark, responses, pages_dir):
    expected = [
        (
            page["fetch_id"],
            position,
            title,
            price,
            rating,
            stock,
            None in (title, price, stock),
        )
        for page in filter(brute_force.is_readable, responses)
        for position, (title, price, rating, stock) in enumerate(
            brute_force.Document(page["body"]).cards(), start=1
        )
    ]
    assert_rows(queries.extract_records(spark, pages_dir), expected)


def test_follow_pagination_matches_reference(spark, responses, pages_dir):
    expected = [
        (chain.start_url, chain.link_pos, page_no, url)
        for chain in brute_force.crawl(responses)
        for page_no, url in enumerate(chain.pages, start=1)
    ]
    assert_rows(queries.follow_pagination(spark, pages_dir), expected)


def test_collect_catalog_matches_reference(spark, responses, pages_dir):
    assert_rows(
        queries.collect_catalog(spark, pages_dir),
        flatten_chains(brute_force.crawl(responses)),
    )


def test_crawl_report_matches_reference(spark, responses, pages_dir):
    expected = [
        (
            c.start_url,
            c.link_pos,
            c.category,
            len(c.pages),
            sum(map(len, c.pages.values())),
            c.ending,
            c.stop_url,
        )
        for c in brute_force.crawl(responses)
    ]
    assert_rows(queries.crawl_report(spark, pages_dir), expected)


def test_crawl_report_distinguishes_termination_reasons(spark):
    pages_df = spark.createDataFrame(EDGE_CASE_RESPONSES, SCHEMAS["catalog_pages"])
    report_df = Crawl.retrace(pages_df, categories_per_shop=5).report()
    assert_rows(
        report_df.select("category", "pages", "records", "ending", "stop_url"),
        [
            ("Shelfa", 2, 3, "last_page", None),
            ("Shelfb", 3, 2, "cycle", SHOP_URL + "b/2"),
            ("Shelfc", 1, 1, "not_stored", SHOP_URL + "c/gone"),
            ("Shelfd", 1, 1, "failed", SHOP_URL + "d/2"),
            ("Shelfe", 0, 0, "not_stored", SHOP_URL + "e/1"),
        ],
    )
    assert {link.start_url for link in category_links(pages_df).collect()} == {
        SHOP_URL + "index"
    }


def test_decode_responses_flags_errors_and_is_lossless(spark):
    pages = [
        make_response(1, "a", "£ é\r\n "),
        make_response(2, "b", "£ é".encode("latin-1")),
        make_response(3, "c", b""),
        make_response(4, "d", "Gone", status=404),
        make_response(5, "e", None, status=500),
        make_response(6, "f", None),
        make_response(7, "g", "Late", status=None),
    ]
    decoded_df = decode_responses(
        spark.createDataFrame(pages, SCHEMAS["catalog_pages"])
    )
    assert_rows(
        decoded_df.select("fetch_id", "error", "charset", "html"),
        [
            (1, None, "UTF-8", "£ é\r\n "),
            (2, None, "ISO-8859-1", "£ é"),
            (3, None, "UTF-8", ""),
            (4, "http_error", None, None),
            (5, "http_error", None, None),
            (6, "no_response", None, None),
            (7, "no_response", None, None),
        ],
    )


def test_decoded_pages_round_trip_to_original_bytes(spark, data_dir):
    pages = read_table_rows(data_dir, "catalog_pages")
    decoded_pages = queries.decode_pages(spark, data_dir).collect()
    assert_rows(
        [
            (page.fetch_id, None if page.error else page.html.encode(page.charset))
            for page in decoded_pages
        ],
        [
            (page["fetch_id"], page["body"] if brute_force.is_readable(page) else None)
            for page in pages
        ],
    )


# Synthetic HTML fragments, concatenated at random to fuzz the parser.
HTML_FRAGMENTS = [
    '<article class="product_pod">',
    "<ARTICLE CLASS='tile product_pod'>",
    '<article class="product_pod_ad">',
    '<article class="Product_Pod">',
    "</article>",
    "<h3>",
    "</H3 >",
    '<a title=" a &gt; b > c ">',
    "<a href=x/ title=bare>",
    "<a title='say \"hi\"' TITLE='again'>",
    '<a data-title="decoy" title>',
    "<a>",
    "</a>",
    '<p class="price_color">',
    "<p\nclass = 'was  price_color'>",
    '<p class="price_color"/>',
    '<p class="star-rating Three">',
    '<p class="Four star-rating">',
    '<p class="star-rating">',
    '<p class="availability instock">',
    '<p class="availability">',
    "</p>",
    "<div>",
    "</div>",
    "<b>",
    "<br>",
    '<img src="x"/>',
    '<!-- <article class="product_pod"> -->',
    "<script>let s = '<article class=\"product_pod\"></p>';</script>",
    " £5 ",
    "&nbsp;In&#32;stock\n",
    "&pound;7 &amp; up",
]


def test_extraction_matches_standard_parser_on_fuzzed_html(spark, many_tasks):
    rng = random.Random(3)
    pages = [
        make_response(
            n, str(n), "".join(rng.choices(HTML_FRAGMENTS, k=rng.randrange(60)))
        )
        for n in range(600)
    ]
    expected = [
        (page["fetch_id"], position, *card)
        for page in pages
        for position, card in enumerate(
            brute_force.Document(page["body"]).cards(), start=1
        )
    ]
    assert_rows(
        extract_product_cards(
            spark.createDataFrame(pages, SCHEMAS["catalog_pages"])
        ).drop("incomplete"),
        expected,
    )


@pytest.mark.parametrize("scrap", ["<a ", '<a x="', "<!--", "<b></i>", "<"])
def test_pathological_html_is_parsed_in_single_pass(spark, scrap):
    rule = RecordRule("li", {"link": Field(("a",), attribute="href", is_link=True)})
    page_df = spark.createDataFrame(
        [('<li><a href="http://[bad#x"></a></li>' + scrap * 200_001,)], "html string"
    )
    links_df = page_df.select(
        extract_records(col("html"), lit(SHOP_URL), {"items": rule})["items"]["link"]
    )
    assert links_df.first()[0] == ["http://[bad"]


@pytest.mark.parametrize("names", ["in_order", "scrambled"])
def test_traverse_chains_matches_reference_on_random_graph(spark, many_tasks, names):
    rng = random.Random(names)
    nodes = [f"{n:04d}" for n in range(1500)]
    if names == "scrambled":
        rng.shuffle(nodes)
    links = dict(zip(nodes, [*nodes[1:], nodes[1200]]))
    for node in rng.sample(nodes[:800], 60):
        links[node] = rng.choice(
            [None, "missing", node, rng.choice(nodes), rng.choice(nodes)]
        )
    roots = [*rng.choices(nodes, k=40), nodes[800], nodes[800], "missing"]

    expected = []
    for root in set(roots):
        node, visited = root, {}
        while node in links and node not in visited:
            visited[node], node = len(visited) + 1, links[node]
        expected += [(root, step, node) for node, step in visited.items()]

    chains_df = traverse_chains(
        spark.createDataFrame(list(links.items()), "node string, next string"),
        spark.createDataFrame([(root,) for root in roots], "root string"),
    )
    assert_rows(chains_df, expected)


def test_catalog_etl_ranks_top_books_per_category(spark):
    records = flatten_chains(
        brute_force.crawl(read_table_rows(sample_dir(), "catalog_pages"))
    )
    raw_df = spark.createDataFrame(
        [(position, *record[4:]) for position, record in enumerate(records)],
        "position long, category string, title string, price string, star_rating string, availability string",
    )
    books = [
        book
        for book in Cleaning.of(raw_df).records().orderBy("position").collect()
        if book.title is not None
    ]
    expected = []
    for category_id, name in enumerate(
        sorted({book.category for book in books}), start=1
    ):
        category_books = [
            (n, b.title, b.rating, b.price_inr)
            for n, b in enumerate(books, start=1)
            if b.category == name
        ]
        category_books.sort(key=lambda book: (-book[2], -book[3]))
        expected += [
            (category_id, name, rank, *book)
            for rank, book in enumerate(category_books[:10], start=1)
        ]
    assert_rows(queries.catalog_etl(spark, sample_dir()), expected)


def test_catalog_etl_overwrites_previous_run_and_produces_audit_tables(spark, tmp_path):
    run_catalog_etl(
        read_table(spark, sample_dir("sf0.001"), "catalog_pages"), str(tmp_path)
    )
    pages_df = spark.createDataFrame(EDGE_CASE_RESPONSES, SCHEMAS["catalog_pages"])
    run = run_catalog_etl(pages_df, str(tmp_path), categories_per_shop=2)

    titles = ["A1", "A1", "A2", "B1", "B3"]
    assert_rows(
        read_catalog(spark, str(tmp_path / "tables"))["books"].select(
            "book_id", "title"
        ),
        enumerate(titles, 1),
    )
    assert run.catalog.written == {"categories": 2, "books": 5, "quarantine": 0}
    assert run.reports.cross_check.first().matches
    assert_rows(
        run.audit["failed_pages"].select("fetch_id", "error"),
        [(9, "http_error"), (15, "no_response")],
    )
    assert_rows(
        run.audit["records_per_category"],
        [(False, "Shelfa", 3), (False, "Shelfb", 2), (True, None, 5)],
    )
    assert run.audit["cleaning"].where(
        "field_name = 'price'"
    ).first().fill_value == median(map(len, titles))


def test_attribute_entities_are_decoded_per_html_spec(spark):
    pages = [
        make_response(1, "", make_menu_html("c?page=1&amp;sort=up"), is_start=True),
        make_response(
            2,
            "c?page=1&sort=up",
            make_listing_html("Sense&notions", next_page="c?page=2&currency=gbp"),
        ),
        make_response(
            3,
            "c?page=2&currency=gbp",
            make_listing_html(
                "&pound;5 &amp &#65;", next_page="c?page=3&section=2&copy=1"
            ),
        ),
        make_response(
            4, "c?page=3&section=2&copy=1", make_listing_html("&notit; &notin; &copy")
        ),
    ]
    crawl = Crawl.retrace(spark.createDataFrame(pages, SCHEMAS["catalog_pages"]))
    assert_rows(
        crawl.records().select("page_no", "title"),
        [(1, "Sense&notions"), (2, "£5 & A"), (3, "&notit; ∉ ©")],
    )
    assert_rows(
        crawl.report().select("pages", "records", "ending"), [(3, 3, "last_page")]
    )


def test_skewed_target_url_is_distributed_across_partitions(
    spark, no_broadcasts, configure
):
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.shuffle.partitions", 12)
    ids_df = spark.range(0, 9_000, numPartitions=2)
    card_expr = (
        "named_struct('title', '', 'price', '', 'star_rating', '', 'availability', '')"
    )
    skewed_url_expr = "string(if(id % 3 = 0, 0, id)) AS target_url"
    crawl = Crawl(
        pages=ids_df.selectExpr("string(id) AS url", f"array({card_expr}) AS cards"),
        links=ids_df.selectExpr(
            "string(id) AS start_url",
            "1 AS link_pos",
            "'c' AS category",
            skewed_url_expr,
        ),
        chains=ids_df.selectExpr(
            "string(id) AS target_url", "1 AS page_no", "string(id) AS url"
        ),
    )
    for df in (crawl.visited_pages(), crawl.records()):
        partition_sizes = (
            df.select(spark_partition_id().alias("task")).toPandas().task.value_counts()
        )
        assert partition_sizes.sum() == 9_000 and partition_sizes.max() < 1_800


LONG_PAGES, LONG_PAGE_BYTES = 400, 50_000


@pytest.fixture
def long_pages(spark):
    """Build a synthetic shop with large pages. One emoji quadruples each listing's size as a Python string."""
    menu_html = (
        '<div class="side_categories"><ul><li><ul><li><a href="1.html">Poetry</a>'
    )
    book_html = (
        '<article class="product_pod"><h3><a title="Odes 🙂"></a></h3><p class="price_color">£5.00</p>'
        '<p class="star-rating Two"></p><p class="instock availability">In stock</p></article>'
    )
    is_start = col("id") == 0
    return spark.range(LONG_PAGES + 1).select(
        col("id").alias("fetch_id"),
        lit("shop.example").alias("site"),
        format_string(f"{SHOP_URL}%d.html", "id").alias("url"),
        is_start.alias("is_start"),
        lit(datetime(2025, 3, 1)).cast("timestamp_ntz").alias("fetched_at"),
        lit(200).alias("http_status"),
        rpad(when(is_start, menu_html).otherwise(book_html), LONG_PAGE_BYTES, ".")
        .cast("binary")
        .alias("body"),
    )


@pytest.fixture
def parser_bytes(spark, monkeypatch):
    """Return an accumulator that sums the page parser's peak Python memory usage across tasks."""
    total_peak_bytes = spark.sparkContext.accumulator(0)
    arrow_udf = F.arrow_udf

    def trace_memory(func):
        def materialize(value):
            return iter(list(value)) if isinstance(value, Iterator) else value

        @wraps(func)
        def wrapper(*args):
            args = list(map(materialize, args))
            # Warm up Arrow so the imports triggered by its first conversion are not counted as parser memory.
            pa.array([0])
            tracemalloc.start()
            try:
                return materialize(func(*args))
            finally:
                total_peak_bytes.add(tracemalloc.get_traced_memory()[1])
                tracemalloc.stop()

        return wrapper

    monkeypatch.setattr(
        F,
        "arrow_udf",
        lambda return_type: lambda func: arrow_udf(trace_memory(func), return_type),
    )
    return total_peak_bytes


def test_card_extraction_bounds_parser_memory(long_pages, parser_bytes):
    cards_df = extract_product_cards(long_pages).select("fetch_id", "title")
    assert_rows(
        cards_df, [(fetch_id, "Odes 🙂") for fetch_id in range(1, LONG_PAGES + 1)]
    )
    assert 0 < parser_bytes.value < LONG_PAGES * LONG_PAGE_BYTES


def test_crawl_report_bounds_parser_memory(long_pages, parser_bytes):
    assert_rows(
        Crawl.retrace(long_pages).report(),
        [(f"{SHOP_URL}0.html", 1, "Poetry", 1, 1, "last_page", None)],
    )
    assert 0 < parser_bytes.value < LONG_PAGES * LONG_PAGE_BYTES


def test_catalog_collection_bounds_parser_memory(long_pages, parser_bytes):
    records_df = Crawl.retrace(long_pages, categories_per_shop=5).records()
    assert_rows(
        records_df,
        [
            (
                f"{SHOP_URL}0.html",
                1,
                1,
                1,
                "Poetry",
                "Odes 🙂",
                "£5.00",
                "Two",
                "In stock",
            )
        ],
    )
    assert 0 < parser_bytes.value < LONG_PAGES * LONG_PAGE_BYTES


def test_catalog_etl_bounds_parser_memory(long_pages, parser_bytes, tmp_path):
    top_books_df = run_catalog_etl(long_pages, str(tmp_path)).reports.reports["q5"]
    assert_rows(top_books_df.select("title"), [("Odes 🙂",)])
    assert 0 < parser_bytes.value < LONG_PAGES * LONG_PAGE_BYTES


@pytest.fixture
def crowded_pages(spark, long_pages):
    """Skew all long pages into one partition, with a partition count high enough to prevent repartitioning."""
    return long_pages.repartition(spark.sparkContext.defaultParallelism + 1, "site")


@pytest.fixture
def pages_in_small_batches(spark, monkeypatch):
    """Count pages passed to the parser in batches smaller than a quarter of the long pages' total bytes."""
    page_count = spark.sparkContext.accumulator(0)
    read_slices = html._read_slices

    def read_slices_spy(pages, *args):
        if pages.nbytes < LONG_PAGES * LONG_PAGE_BYTES / 4:
            page_count.add(len(pages))
        return read_slices(pages, *args)

    monkeypatch.setattr(html, "_read_slices", read_slices_spy)
    return page_count


def test_crawl_report_limits_page_batch_size(crowded_pages, pages_in_small_batches):
    assert_rows(
        Crawl.retrace(crowded_pages).report(),
        [(f"{SHOP_URL}0.html", 1, "Poetry", 1, 1, "last_page", None)],
    )
    assert pages_in_small_batches.value == LONG_PAGES + 1


def test_page_exceeding_batch_size_is_not_truncated(spark):
    body = (
        make_listing_html("First")
        + "." * (2 * PAGE_BATCH_BYTES)
        + make_listing_html("Last", next_page="2")
    )
    pages = [
        make_response(1, "", make_menu_html("1"), is_start=True),
        make_response(2, "1", body),
        make_response(3, "2", make_listing_html("Next")),
    ]
    crawl = Crawl.retrace(spark.createDataFrame(pages, SCHEMAS["catalog_pages"]))
    assert_rows(
        crawl.report().select("pages", "records", "ending"), [(2, 3, "last_page")]
    )


def test_streaming_ingestion_limits_page_batch_size(
    spark, crowded_pages, pages_in_small_batches, tmp_path
):
    table = PageCards(spark, str(tmp_path))
    table.take_batch(crowded_pages, 0)
    assert_rows(
        table.cards().select("fetch_id", "title"),
        [(fetch_id, "Odes 🙂") for fetch_id in range(1, LONG_PAGES + 1)],
    )
    assert pages_in_small_batches.value == LONG_PAGES + 1


def test_catalog_collection_limits_page_batch_size(
    crowded_pages, pages_in_small_batches
):
    records_df = Crawl.retrace(crowded_pages, categories_per_shop=5).records()
    assert_rows(
        records_df,
        [
            (
                f"{SHOP_URL}0.html",
                1,
                1,
                1,
                "Poetry",
                "Odes 🙂",
                "£5.00",
                "Two",
                "In stock",
            )
        ],
    )
    assert pages_in_small_batches.value == LONG_PAGES + 1


def test_catalog_etl_limits_page_batch_size(
    crowded_pages, pages_in_small_batches, tmp_path
):
    top_books_df = run_catalog_etl(crowded_pages, str(tmp_path)).reports.reports["q5"]
    assert_rows(top_books_df.select("title"), [("Odes 🙂",)])
    assert pages_in_small_batches.value == LONG_PAGES + 1


LINKED_PAGES, ADDRESS_CHARS = 1_500, 4_000


@pytest.fixture
def long_addresses(spark):
    """Build a synthetic shop with one pagination chain whose URLs all have a long query parameter."""
    paths = [
        f"{page_no:04d}?state=".ljust(ADDRESS_CHARS, "x")
        for page_no in range(1, LINKED_PAGES + 1)
    ]
    pages = [make_response(0, "", make_menu_html(paths[0]), is_start=True)]
    for page_no, (path, next_path) in enumerate(
        zip(paths, [*paths[1:], None]), start=1
    ):
        pages.append(
            make_response(
                page_no,
                path,
                make_listing_html(f"Book {page_no:04d}", next_page=next_path),
            )
        )
    return spark.createDataFrame(pages, SCHEMAS["catalog_pages"])


@pytest.fixture
def links_in_small_batches(spark, configure, monkeypatch):
    """Force one shuffle partition and count links merged in batches smaller than half the total link bytes."""
    configure("spark.sql.shuffle.partitions", 1)
    link_count = spark.sparkContext.accumulator(0)
    fuse_batches = chains._fuse_batches

    def fuse_batches_spy(batches):
        for batch in batches:
            if batch.nbytes < LINKED_PAGES * ADDRESS_CHARS:
                link_count.add(len(batch))
            yield from fuse_batches([batch])

    monkeypatch.setattr(chains, "_fuse_batches", fuse_batches_spy)
    return link_count


def test_catalog_collection_limits_link_batch_size_for_long_urls(
    long_addresses, links_in_small_batches
):
    records_df = Crawl.retrace(long_addresses, categories_per_shop=5).records()
    expected = [
        (page_no, f"Book {page_no:04d}") for page_no in range(1, LINKED_PAGES + 1)
    ]
    assert_rows(records_df.select("page_no", "title"), expected)
    assert links_in_small_batches.value == LINKED_PAGES


def test_catalog_etl_limits_link_batch_size_for_long_urls(
    long_addresses, links_in_small_batches, tmp_path
):
    run = run_catalog_etl(long_addresses, str(tmp_path))
    top_books_df = run.reports.reports["q5"].select("rnk", "title")
    assert_rows(top_books_df, [(rank, f"Book {rank:04d}") for rank in range(1, 11)])
    assert run.catalog.written == {
        "categories": 1,
        "books": LINKED_PAGES,
        "quarantine": 0,
    }
    assert links_in_small_batches.value == LINKED_PAGES
