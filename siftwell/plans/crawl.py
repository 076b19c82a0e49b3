"""Extract raw product records from the stored HTTP responses of book shops.

Pages are parsed map-side, so only the extracted fields are shuffled, never the response bodies.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, max_by, posexplode, size, when

from siftwell.functions.html import Field, RecordRule, extract_records
from siftwell.functions.text import detect_charset, decode_body
from siftwell.operators.chains import traverse_chains
from siftwell.operators.joins import (
    join_many_to_many,
    lookup_join,
    lookup_join_materialized,
)
from siftwell.operators.missing import has_values
from siftwell.operators.ordering import latest_per_key
from siftwell.runtime import materialize, spread
from siftwell.session import arrow_batches_within

CATEGORIES_PER_SHOP = 5
RESPONSE_VERSION_COLUMNS = ("fetched_at", "fetch_id")
CRAWL_ORDER = ("start_url", "link_pos", "page_no", "card_pos")
# Cap the Arrow batch size (64 MB by default): a Python worker holds one batch in memory while reading the next.
PAGE_BATCH_BYTES = 4 * 1024 * 1024

# CSS selectors for the category menu, the product cards and the next-page link.
PAGE_RULES = {
    "menu": RecordRule(
        "div.side_categories ul li ul li a",
        {"category": Field(), "target_url": Field(attribute="href", is_link=True)},
    ),
    "cards": RecordRule(
        "article.product_pod",
        {
            "title": Field(("h3", "a"), attribute="title"),
            "price": Field(("p.price_color",)),
            "star_rating": Field(("p.star-rating",), attribute="class", token=1),
            "availability": Field(("p.instock.availability",)),
        },
    ),
    "pager": RecordRule(
        "ul.pager li.next a", {"next_url": Field(attribute="href", is_link=True)}
    ),
}
CARD_FIELDS = tuple(PAGE_RULES["cards"].fields)


def fetch_error() -> Column:
    """Return the fetch error type: ``http_error``, ``no_response``, or null on success."""
    status = col("http_status")
    return when(status >= 400, "http_error").when(
        status.isNull() | col("body").isNull(), "no_response"
    )


def _readable_body() -> Column:
    return when(col("http_status") < 400, col("body"))


def decode_responses(responses: DataFrame) -> DataFrame:
    """Add ``error``, ``charset`` and ``html``. Failed fetches are flagged without failing the job."""
    body = _readable_body()
    return responses.withColumns(
        {
            "error": fetch_error(),
            "charset": detect_charset(body),
            "html": decode_body(body),
        }
    )


def failed_pages(responses: DataFrame) -> DataFrame:
    """Return retry candidates: URLs whose latest response has an ``error``."""
    fetch_results = responses.select(
        "url", "fetch_id", "fetched_at", "http_status", "error"
    )
    return latest_per_key(fetch_results, ["url"], RESPONSE_VERSION_COLUMNS).dropna(
        subset="error"
    )


def parse_responses(responses: DataFrame, *rule_names: str) -> DataFrame:
    """Replace ``body`` with ``error`` and one array column per selected rule in :data:`PAGE_RULES`."""
    rules = {name: PAGE_RULES[name] for name in rule_names}
    extracted = extract_records(
        decode_body(_readable_body()), col("url"), rules, {"menu": col("is_start")}
    )
    parsed_df = responses.withColumns({"error": fetch_error(), "found": extracted})
    return parsed_df.select("*", "found.*").drop("body", "found")


def explode_records(
    df: DataFrame, array_col: Column | str, position_col: str, *keep_cols: str
) -> DataFrame:
    """Explode an array of structs into rows with ``keep_cols``, a 1-based position and the struct fields."""
    exploded_df = df.select(*keep_cols, posexplode(array_col).alias("index", "record"))
    return exploded_df.select(
        *keep_cols, (col("index") + 1).cast("long").alias(position_col), "record.*"
    )


def extract_product_cards(responses: DataFrame) -> DataFrame:
    """Extract cards from successful responses; ``incomplete`` flags a missing title, price or availability."""
    successful_df = spread(responses.filter(fetch_error().isNull()))
    cards = explode_records(
        parse_responses(successful_df, "cards"), "cards", "card_pos", "fetch_id"
    )
    return cards.withColumn(
        "incomplete", ~has_values(cards, ["title", "price", "availability"])
    )


def category_links(responses: DataFrame) -> DataFrame:
    """Extract ``(start_url, link_pos, category, target_url)`` from each shop's latest start page."""
    latest_df = latest_per_key(
        responses.select("url", "is_start", *RESPONSE_VERSION_COLUMNS),
        ["url"],
        RESPONSE_VERSION_COLUMNS,
    )
    start_pages = parse_responses(responses.filter("is_start"), "menu")
    return _extract_menu_links(
        start_pages.join(latest_df.filter("is_start"), "fetch_id", "left_semi")
    )


def _extract_menu_links(start_pages: DataFrame) -> DataFrame:
    valid_links = F.filter("menu", lambda link: link["target_url"].isNotNull())
    return explode_records(
        start_pages.withColumnRenamed("url", "start_url"),
        valid_links,
        "link_pos",
        "start_url",
    )


@dataclass(frozen=True)
class Crawl:
    """A crawl reconstructed from stored responses.

    ``pages`` holds the latest parsed response per URL. ``links`` holds the category links that
    were followed, and ``chains`` the pagination chain of each distinct link target.
    """

    pages: DataFrame
    links: DataFrame
    chains: DataFrame

    @classmethod
    def retrace(
        cls,
        responses: DataFrame,
        categories_per_shop: int | None = None,
        with_cards: bool = True,
    ) -> Crawl:
        """Follow pagination from each shop's first ``categories_per_shop`` category links, or all if ``None``."""
        rule_names = ("menu", "pager", "cards") if with_cards else ("menu", "pager")
        parsed_df = parse_responses(spread(responses), *rule_names)
        parsed_df = parsed_df.withColumn("next_url", get("pager", 0)["next_url"]).drop(
            "pager"
        )
        with arrow_batches_within(responses.sparkSession, PAGE_BATCH_BYTES):
            pages = materialize(
                latest_per_key(parsed_df, ["url"], RESPONSE_VERSION_COLUMNS)
            )

        links = _extract_menu_links(pages.filter("is_start"))
        if categories_per_shop is not None:
            links = links.filter(col("link_pos") <= categories_per_shop)
        edges = pages.filter(col("error").isNull()).select("url", "next_url")
        chains = traverse_chains(
            edges.toDF("node", "next"), links.select(col("target_url").alias("root"))
        )
        return cls(pages, links, chains.toDF("target_url", "page_no", "url"))

    def visited_pages(self) -> DataFrame:
        """Return ``(start_url, link_pos, page_no, url)`` for every page in each link's pagination chain."""
        return join_many_to_many(self.links, self.chains, ["target_url"]).select(
            "start_url", "link_pos", "page_no", "url"
        )

    def records(self) -> DataFrame:
        """Return each link's raw records, labelled with its category and keyed by :data:`CRAWL_ORDER`."""
        visited_df = join_many_to_many(self.links, self.chains, ["target_url"])
        listings = lookup_join_materialized(
            visited_df, self.pages.select("url", "cards"), ["url"]
        )
        cards = explode_records(
            listings,
            "cards",
            "card_pos",
            "start_url",
            "link_pos",
            "page_no",
            "category",
        )
        return cards.select(*CRAWL_ORDER, "category", *CARD_FIELDS)

    def report(self) -> DataFrame:
        """Return page and record counts per link, with the URL and reason at which pagination stopped.

        ``ending`` is ``last_page`` on normal completion. Otherwise it describes the problem with
        ``stop_url``: ``cycle``, ``not_stored`` or ``failed``.
        """
        chain_stats = (
            lookup_join_materialized(
                self.chains,
                self.pages.select("url", "next_url", size("cards").alias("cards")),
                ["url"],
            )
            .groupBy("target_url")
            .agg(
                count("*").alias("pages"),
                F.sum("cards").alias("records"),
                max_by("next_url", "page_no").alias("next_url"),
            )
        )
        stop_url = when(col("pages").isNull(), col("target_url")).otherwise(
            col("next_url")
        )
        link_stats = lookup_join(
            self.links, chain_stats, ["target_url"], "left"
        ).withColumn("stop_url", stop_url)
        page_statuses = self.pages.select(col("url").alias("stop_url"), "url", "error")
        link_stats = lookup_join_materialized(
            link_stats, page_statuses, ["stop_url"], "left"
        )
        stop_reason = (
            when(col("stop_url").isNull(), "last_page")
            .when(col("url").isNull(), "not_stored")
            .when(col("error").isNotNull(), "failed")
            .otherwise("cycle")
        )
        return link_stats.fillna(0, ["pages", "records"]).select(
            "start_url",
            "link_pos",
            "category",
            "pages",
            "records",
            stop_reason.alias("ending"),
            "stop_url",
        )
