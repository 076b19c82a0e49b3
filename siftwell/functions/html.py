"""Extract records from possibly malformed HTML using tag, class and descendant selectors.

Spark's XML functions reject unclosed tags, so this is one of the few steps that run in Python.
Each page is parsed once, regardless of how many record types are extracted from it.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from html import unescape
from html.entities import html5
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, lit, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from siftwell.functions.text import WHITESPACE

# Flush buffered records after this many characters of markup, regardless of the input batch size.
SLICE_CHARS = 1 << 20

# HTML void elements, which never have content.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

_ENTITY = re.compile(r"&(#?[0-9A-Za-z]+;?)")
_MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | (/?[a-z][^\s/>]*+) ((?:[^>=]++ | =\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+) >
      | /?[a-z].*                                   # a tag that the page's end cuts off
      | [!?/][^>]*+>?
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)


@dataclass(frozen=True)
class Field:
    """Extraction spec for one field of a record.

    Starting at the record's element, each selector in ``path`` descends to its first match. The value
    is that element's text, or its ``attribute`` if set. ``token`` selects one zero-indexed token of the
    attribute, and ``is_link`` resolves it to an absolute URL. The value is null if any lookup fails.
    """

    path: tuple[str, ...] = ()
    attribute: str | None = None
    token: int | None = None
    is_link: bool = False


@dataclass(frozen=True)
class RecordRule:
    """Rule that extracts one record with the given ``fields`` per element matching ``selector``."""

    selector: str
    fields: Mapping[str, Field]


class _ParsedPage:
    """Index of a page's elements, each identified by its start tag's position among the markup tokens.

    An end tag closes the nearest open element with that name and any open descendants; unmatched
    end tags are ignored. Comments, scripts and styles contribute no elements or text.
    """

    def __init__(self, markup: str, url: str):
        parts = _MARKUP.split(markup)
        self.url = url
        self.attribute_text = parts[3::4]
        self.text_after = parts[4::4]
        ends = {}
        by_tag = defaultdict(list)
        open_elements = []
        open_count = defaultdict(int)
        for position, (tag, attributes) in enumerate(
            zip(parts[2::4], self.attribute_text)
        ):
            if tag is None:
                continue
            tag = tag.lower()
            if tag[0] != "/":
                by_tag[tag].append(position)
                # The slash in <a href=shelf/> is part of the URL, so the tag is not self-closing.
                if tag in _VOID_TAGS or (
                    attributes.endswith("/") and attributes[-2:-1] in " \t\r\n\"'"
                ):
                    ends[position] = position
                else:
                    open_elements.append((tag, position))
                    open_count[tag] += 1
            elif open_count[closing_tag := tag[1:]]:
                while tag != closing_tag:
                    tag, element = open_elements.pop()
                    open_count[tag] -= 1
                    ends[element] = position
        self.ends = ends
        self.by_tag = by_tag
        self.by_step = {}

    def _end(self, element: int) -> int:
        return self.ends.get(element, len(self.text_after))

    def _matching(self, step: str) -> list[int]:
        """Return all elements matching the tag and classes of one selector step, such as ``li.next``."""
        if step not in self.by_step:
            tag, *classes = step.split(".")
            elements, attrs = self.by_tag[tag.lower()], self.attribute_text
            if required := set(classes):
                unique_attrs = {attrs[element] for element in elements}
                matches = {
                    text
                    for text in unique_attrs
                    if required.issubset((_get_attribute(text, "class") or "").split())
                }
                elements = [
                    element for element in elements if attrs[element] in matches
                ]
            self.by_step[step] = elements
        return self.by_step[step]

    def select(self, selector: str, root: int = -1) -> list[int]:
        matches = [root]
        for step in selector.split():
            candidates = self._matching(step)
            descendants = []
            scope_end = -1
            for scope in matches:
                if scope >= scope_end:
                    scope_end = self._end(scope)
                    descendants += candidates[
                        bisect_right(candidates, scope) : bisect_left(
                            candidates, scope_end
                        )
                    ]
            matches = descendants
        return matches

    def value(self, element: int, field: Field) -> str | None:
        for selector in field.path:
            matches = self.select(selector, element)
            if not matches:
                return None
            element = matches[0]
        if field.attribute is None:
            text_nodes = self.text_after[element : self._end(element)]
            return "".join([unescape(node).strip(WHITESPACE) for node in text_nodes])
        value = _get_attribute(self.attribute_text[element], field.attribute)
        if value is None:
            return None
        if field.token is not None:
            return next(iter(value.split()[field.token :]), None)
        return _resolve_url(self.url, value) if field.is_link else value

    def records(self, rule: RecordRule) -> list[dict[str, str | None]]:
        return [
            {name: self.value(element, field) for name, field in rule.fields.items()}
            for element in self.select(rule.selector)
        ]


def _get_attribute(attribute_text: str, name: str) -> str | None:
    """Return the decoded value of a start tag's attribute, using the last occurrence if it is duplicated."""
    for key, double_quoted, single_quoted, unquoted in reversed(
        _ATTRIBUTE.findall(attribute_text)
    ):
        if key.lower() == name:
            return _ENTITY.sub(
                _decode_attribute_entity, double_quoted or single_quoted or unquoted
            )
    return None


def _decode_attribute_entity(entity: re.Match[str]) -> str:
    """Decode a character reference in an attribute value.

    Per the HTML spec, a named reference without ``;`` is left unchanged when followed by ``=``, a
    letter or a digit, as in ``&section=2``.
    """
    name = entity[1]
    is_query_param = not name.endswith(";") and entity.string.startswith(
        "=", entity.end()
    )
    return (
        unescape(entity[0])
        if name[0] == "#" or (name in html5 and not is_query_param)
        else entity[0]
    )


def _resolve_url(page_url: str, href: str) -> str:
    """Resolve ``href`` against the page URL and strip the fragment. Unparseable URLs are left unresolved."""
    try:
        target = urljoin(page_url, href)
    except ValueError:
        target = href
    return target.partition("#")[0]


def _read_slices(
    pages: pa.Array, urls: pa.Array, applies: pa.Array, rules: Mapping[str, RecordRule]
) -> Iterator[list[dict[str, list]]]:
    """Yield extracted records in chunks of a few pages.

    Pages are converted to Python strings one at a time, since those use up to four times the memory.
    """
    chunk, n_chars = [], 0
    for html, url, rule_flags in zip(pages, urls, applies):
        markup = html.as_py() or ""
        page = _ParsedPage(markup, url.as_py())
        chunk.append(
            {
                name: page.records(rule) if rule_flags[name].as_py() else []
                for name, rule in rules.items()
            }
        )
        n_chars += len(markup)
        if n_chars >= SLICE_CHARS:
            yield chunk
            chunk, n_chars = [], 0
    if chunk:
        yield chunk


def extract_records(
    html: Column,
    url: Column,
    rules: Mapping[str, RecordRule],
    rule_filters: Mapping[str, Column] | None = None,
) -> Column:
    """Parse HTML into a struct with one array of records per rule, each in document order.

    ``rule_filters`` restricts a rule to matching rows. Other rows and null pages get an empty array.
    """
    result_type = StructType(
        [
            StructField(
                name,
                ArrayType(
                    StructType([StructField(f, StringType()) for f in rule.fields])
                ),
            )
            for name, rule in rules.items()
        ]
    )

    @arrow_udf(result_type)
    def parse_pages(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in _read_slices(*batch, rules):
                yield pa.array(chunk, to_arrow_type(result_type))

    conditions = [
        (rule_filters or {}).get(name, lit(True)).alias(name) for name in rules
    ]
    # Mark the UDF nondeterministic so Catalyst does not duplicate it into filters on its result.
    return parse_pages.asNondeterministic()(html, url, struct(*conditions))
