"""Brute-force, single-machine reference implementations for jobs that cannot be expressed in SQL."""

from __future__ import annotations

import csv
import io
import json
import re
from dataclasses import dataclass, field
from html.parser import HTMLParser
from urllib.parse import urldefrag, urljoin

import numpy as np


@dataclass(eq=False)
class Element:
    tag: str
    attributes: dict
    ancestors: list[Element]
    pieces: list[str] = field(default_factory=list)

    @property
    def text(self) -> str:
        return "".join(fragment.strip() for fragment in self.pieces)

    @property
    def classes(self) -> list[str]:
        return self.attributes.get("class", "").split()

    def fits(self, selector: str) -> bool:
        tag, *classes = selector.split(".")
        return self.tag == tag and set(classes) <= set(self.classes)


class Document(HTMLParser):
    """An HTML document parsed into elements with the standard library parser."""

    def __init__(self, body: bytes):
        super().__init__()
        self.elements, self.open = [], []
        try:
            self.feed(body.decode())
        except UnicodeDecodeError:
            self.feed(body.decode("latin-1"))
        self.close()

    def handle_starttag(self, tag, attrs):
        self.elements.append(
            Element(tag, {name: value or "" for name, value in attrs}, list(self.open))
        )
        if tag not in ("br", "img", "meta"):
            self.open.append(self.elements[-1])

    def handle_endtag(self, tag):
        if depths := [
            depth for depth, element in enumerate(self.open) if element.tag == tag
        ]:
            del self.open[depths[-1] :]

    def handle_data(self, data):
        if not self.open or self.open[-1].tag not in ("script", "style"):
            for element in self.open:
                element.pieces.append(data)

    def select(self, selector: str, root: Element | None = None) -> list[Element]:
        *ancestor_selectors, target_selector = selector.split()

        def ancestors_match(element: Element) -> bool:
            ancestors = iter(element.ancestors)
            return all(
                any(ancestor.fits(part) for ancestor in ancestors)
                for part in ancestor_selectors
            )

        return [
            e
            for e in self.elements
            if e.fits(target_selector)
            and ancestors_match(e)
            and (not root or root in e.ancestors)
        ]

    def first(self, selector: str, root: Element | None = None) -> Element | None:
        return next(iter(self.select(selector, root)), None)

    def cards(self) -> list[tuple]:
        records = []
        for card in self.select("article.product_pod"):
            heading, price, stars, stock = (
                self.first(selector, card)
                for selector in (
                    "h3",
                    "p.price_color",
                    "p.star-rating",
                    "p.instock.availability",
                )
            )
            link = heading and self.first("a", heading)
            rating = stars and [*stars.classes, None][1]
            records.append(
                (
                    link and link.attributes.get("title"),
                    price and price.text,
                    rating,
                    stock and stock.text,
                )
            )
        return records


def is_readable(response: dict) -> bool:
    return (
        response["body"] is not None
        and response["http_status"] is not None
        and response["http_status"] < 400
    )


def get_latest_responses(responses: list[dict]) -> dict[str, dict]:
    return {
        r["url"]: r
        for r in sorted(responses, key=lambda r: (r["fetched_at"], r["fetch_id"]))
    }


@dataclass
class PaginationChain:
    start_url: str
    link_pos: int
    category: str
    target_url: str
    pages: dict[str, list[tuple]]
    ending: str
    stop_url: str | None


def crawl(responses: list[dict]) -> list[PaginationChain]:
    latest_responses = get_latest_responses(responses)
    documents = {
        url: Document(response["body"])
        for url, response in latest_responses.items()
        if is_readable(response)
    }

    def resolve_link(page_url: str, link: Element | None) -> str | None:
        has_href = link and "href" in link.attributes
        return (
            urldefrag(urljoin(page_url, link.attributes["href"])).url
            if has_href
            else None
        )

    chains = []
    for start_url in sorted(
        url for url in documents if latest_responses[url]["is_start"]
    ):
        category_links = [
            a
            for a in documents[start_url].select("div.side_categories ul li ul li a")
            if "href" in a.attributes
        ]
        for position, link in enumerate(category_links, start=1):
            url, pages = resolve_link(start_url, link), {}
            while url in documents and url not in pages:
                pages[url] = documents[url].cards()
                url = resolve_link(url, documents[url].first("ul.pager li.next a"))
            if url is None or url in pages:
                stop_reason = "last_page" if url is None else "cycle"
            else:
                stop_reason = "failed" if url in latest_responses else "not_stored"
            chains.append(
                PaginationChain(
                    start_url,
                    position,
                    link.text,
                    resolve_link(start_url, link),
                    pages,
                    stop_reason,
                    url,
                )
            )
    return chains


def parse_manifest(text: str) -> tuple[list[tuple], int]:
    """Return a manifest's valid records as typed tuples, along with the invalid record count."""
    str_type = (r".*", str)
    int_type = (r"[+-]?\d+", int)
    float_type = (r"[+-]?(\d+\.?\d*|\.\d+)", float)
    bool_type = (r"True|False", lambda value: value == "True")
    schema = [
        str_type,
        int_type,
        str_type,
        float_type,
        int_type,
        int_type,
        float_type,
        str_type,
        bool_type,
        str_type,
    ]
    records = [
        record for record in csv.reader(io.StringIO(text, newline="")) if record
    ][1:]
    valid_records = [
        tuple(
            convert(value) if value else None
            for value, (_, convert) in zip(record, schema)
        )
        for record in records
        if len(record) == len(schema)
        and all(
            not value or re.fullmatch(pattern, value, re.DOTALL)
            for value, (pattern, _) in zip(record, schema)
        )
    ]
    return valid_records, len(records) - len(valid_records)


def validate_reply(
    reply: str | None, sources_optional: bool = False
) -> tuple[str | None, tuple | None]:
    """Return ``(None, (answer, sources, confidence))`` if valid, otherwise ``(first failed check, None)``."""
    try:
        # NaN and Infinity are not standard JSON, so use int() to reject them.
        value = json.loads(reply or "", parse_constant=int)
    except ValueError:
        return "syntax", None
    match (
        {"sources": []} | value
        if sources_optional and isinstance(value, dict)
        else value
    ):
        case {"answer": answer, "sources": sources, "confidence": confidence}:
            checks = {
                "answer": type(answer) is str,
                "sources": type(sources) is list
                and {type(source) for source in sources} <= {str},
                "confidence": type(confidence) in (int, float) and 0 <= confidence <= 1,
            }
            invalid_field = next(
                (name for name, passed in checks.items() if not passed), None
            )
            return invalid_field, (
                None if invalid_field else (answer, sources, float(confidence))
            )
    return "keys", None


def is_valid_vector(vector: list | None) -> bool:
    values = np.array(vector or [], dtype=float)
    return len(values) == 64 and np.isfinite(values).all() and values.any()


def get_current_articles(revisions: list[dict]) -> list[tuple]:
    latest_revisions = {
        r["article_id"]: r
        for r in sorted(revisions, key=lambda r: (r["saved_at"], r["revision_id"]))
    }
    return [
        (article_id, revision["revision_id"], text, revision["embedding"])
        for article_id, revision in latest_revisions.items()
        if (text := (revision["article_text"] or "").strip())
        and is_valid_vector(revision["embedding"])
    ]


def cosine_distances(queries, points) -> np.ndarray:
    queries = np.array(queries, dtype=float)
    points = np.array(points, dtype=float)
    norm_products = np.outer(
        np.linalg.norm(queries, axis=1), np.linalg.norm(points, axis=1)
    )
    return 1 - np.divide(
        queries @ points.T,
        norm_products,
        out=np.zeros_like(norm_products),
        where=norm_products > 0,
    )


def euclidean_distances(points) -> np.ndarray:
    """Return the pairwise Euclidean distance matrix with the diagonal set to infinity."""
    points = np.array(points, dtype=float)
    distances = np.array([np.linalg.norm(points - point, axis=1) for point in points])
    np.fill_diagonal(distances, np.inf)
    return distances


def fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit with Newton's method and return the L2-regularized coefficients followed by the unpenalized intercept."""
    design = np.column_stack([features, np.ones(len(labels))])
    penalty = np.diag([1.0] * features.shape[1] + [0.0])
    weights = np.zeros(design.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ weights))
        hessian = design.T @ (design * (p * (1 - p))[:, None]) + penalty
        weights -= np.linalg.solve(hessian, design.T @ (p - labels) + penalty @ weights)
    return weights


def greedy_tree_impurity(
    features: np.ndarray, labels: np.ndarray, depth: int, min_leaf_size: int
) -> float:
    """Return the sum of row count times Gini impurity over the leaves of a greedy decision tree."""

    def weighted_gini(node_labels: np.ndarray) -> float:
        return 2 * node_labels.sum() * (1 - node_labels.mean())

    splits = (
        [
            column <= threshold
            for column in features.T
            for threshold in np.unique(column)
        ]
        if depth
        else []
    )
    splits = [
        left
        for left in splits
        if min_leaf_size <= left.sum() <= len(labels) - min_leaf_size
    ]
    if not splits:
        return weighted_gini(labels)
    left = min(
        splits,
        key=lambda left: weighted_gini(labels[left]) + weighted_gini(labels[~left]),
    )
    return sum(
        greedy_tree_impurity(features[mask], labels[mask], depth - 1, min_leaf_size)
        for mask in (left, ~left)
    )


def one_feature_tree_probabilities(
    values: np.ndarray, labels: np.ndarray, weights: np.ndarray, depth: int
) -> np.ndarray:
    """Return each row's class 1 probability from a weighted greedy Gini tree. Ties use the higher threshold."""
    probabilities = np.full(len(values), np.average(labels, weights=weights))

    def split_gain(threshold: float) -> float:
        left = values <= threshold
        positive_rates = [
            np.average(labels[mask], weights=weights[mask]) for mask in (left, ~left)
        ]
        return (
            weights[left].sum()
            / weights.sum()
            * weights[~left].sum()
            * (positive_rates[0] - positive_rates[1]) ** 2
        )

    best_gain, threshold = max(
        ((split_gain(t), t) for t in np.unique(values[weights > 0])[:-1]),
        default=(0, None),
    )
    if depth and best_gain > 0:
        for mask in (values <= threshold, values > threshold):
            probabilities[mask] = one_feature_tree_probabilities(
                values[mask], labels[mask], weights[mask], depth - 1
            )
    return probabilities


def roc_auc(labels, scores) -> float:
    labels = np.array(labels)
    scores = np.array(scores, dtype=float)
    return (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2
