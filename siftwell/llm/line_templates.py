"""Dropping lines whose template recurs across documents, with built-in functions alone.

Lines are parsed like log messages, by a tree of fixed depth (He et al., 2017). Tokens that look
like data are masked. The number of tokens and then the leading tokens lead to a leaf. Within a
leaf, tokens that are much rarer at their position than the rest of their line are variable fields,
and what remains is the line's template. Every step is a count, so the order of rows plays no part.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    array_size,
    col,
    collect_list,
    count,
    explode,
    get,
    greatest,
    lit,
    map_from_arrays,
    map_from_entries,
    map_values,
    map_zip_with,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from siftwell.llm.documents import (
    DOC_KEY,
    WORD_PATTERN,
    join_document_results,
    select_keyed_texts,
    word_count,
)
from siftwell.operators.joins import join_groups, lookup_join, lookup_join_materialized
from siftwell.runtime import hint_hash_join_if_small, materialize

WILDCARD = "<*>"

# A token is data if it holds a digit, or is part of a mail or web address.
_VARIABLE_MARKER_PATTERN = r"[0-9@]|://"
_VARIABLE_TOKEN_PATTERN = rf"(?<!\S)\S*?(?:{_VARIABLE_MARKER_PATTERN})\S*"
_LINE_KEY = (*DOC_KEY, "line_no")
_SHAPE_KEY = ("leaf", "shape")


@dataclass(frozen=True)
class TemplateTree:
    """How lines are grouped and generalised.

    The first ``depth`` tokens choose the leaf. Of the others, up to half become variable fields,
    however long the line is. A template recurs if ``min_documents`` different texts have it, so
    that the copies of one document do not wipe each other out.
    """

    depth: int = 2
    min_documents: int = 5

    def tokens(self, line: Column) -> Column:
        """A line's tokens with data masked, unless that would leave less than half of them."""
        maskable = line.rlike("[0-9@/]") & (
            2 * regexp_count(line, lit(_VARIABLE_TOKEN_PATTERN)) <= word_count(line)
        )
        masked = when(
            maskable, regexp_replace(line, _VARIABLE_TOKEN_PATTERN, WILDCARD)
        ).otherwise(line)
        return regexp_extract_all(masked, lit(WORD_PATTERN), 0)

    def leaf(self, tokens: Column) -> Column:
        """A hash of the path from the root: the token count, then the leading tokens."""
        return xxhash64(size(tokens), F.slice(tokens, 1, self.depth))

    def fields(self, tokens: Column) -> Column:
        """How many variable fields a line may have."""
        return (greatest(size(tokens) - self.depth, lit(0)) / 2).cast("int")

    def segments(self, tokens: Column, leaf: Column) -> Column:
        """Hashes of one more pair of tokens than there are fields. A template leaves one of them whole.

        The first pair starts with the last leading token, and the last pair may reach past the end.
        """
        ends = sequence(lit(self.depth), self.depth + 2 * self.fields(tokens), lit(2))
        return transform(
            ends,
            lambda end: xxhash64(leaf, end, get(tokens, end - 1), get(tokens, end)),
        )


def _explode_lines(texts: DataFrame, *carried: str) -> DataFrame:
    return texts.select(
        *DOC_KEY, *carried, posexplode(split("text", "\n")).alias("line_no", "line")
    )


def _parse_lines(lines: DataFrame, tree: TemplateTree) -> DataFrame:
    """Each line's tokens, its leaf, and its shape: a hash of all its tokens."""
    tokenized = lines.select(*_LINE_KEY, tree.tokens(col("line")).alias("tokens"))
    return tokenized.withColumns(
        {"leaf": tree.leaf(col("tokens")), "shape": xxhash64("tokens")}
    )


def _find_candidate_lines(texts: DataFrame, tree: TemplateTree) -> DataFrame:
    """The lines that share a segment with enough others. Most prose ends here, as a hash for every two tokens."""
    parsed = _parse_lines(
        _explode_lines(texts).filter(col("line").rlike(WORD_PATTERN)), tree
    )
    hashes = tree.segments(col("tokens"), col("leaf"))
    hashed = materialize(
        parsed.select(*_LINE_KEY, *_SHAPE_KEY, hashes.alias("segments"))
    )
    segments = hashed.select(
        *_LINE_KEY, *_SHAPE_KEY, explode("segments").alias("segment")
    )
    common = (
        segments.groupBy("segment")
        .count()
        .filter(col("count") >= tree.min_documents)
        .select("segment")
    )
    return lookup_join(segments, common, ["segment"]).drop("segment").distinct()


def _shape_tokens(
    texts: DataFrame, candidates: DataFrame, tree: TemplateTree
) -> DataFrame:
    """The tokens of each distinct shape, read from one line that has it, and in how many texts it is."""
    per_text = candidates.groupBy(*_SHAPE_KEY, "text_key").agg(
        F.min(struct(*_LINE_KEY)).alias("first")
    )
    shapes = per_text.groupBy(*_SHAPE_KEY).agg(
        F.min("first").alias("first"), count("*").alias("texts")
    )
    by_line = map_from_entries(collect_list(struct("line_no", "texts")))
    wanted = (
        shapes.select("first.*", "texts")
        .groupBy(*DOC_KEY)
        .agg(by_line.alias("texts_by_line"))
    )
    lines = _explode_lines(
        join_groups(texts, hint_hash_join_if_small(wanted), DOC_KEY), "texts_by_line"
    )
    weighed = lines.select(
        "line", try_element_at("texts_by_line", "line_no").alias("texts")
    ).dropna()
    return weighed.select(tree.tokens(col("line")).alias("tokens"), "texts").distinct()


def _extract_templates(shapes: DataFrame, tree: TemplateTree) -> DataFrame:
    """Each shape's template. A field is a token at most half as common as the rarest that has to stay."""
    cells = shapes.select(
        tree.leaf(col("tokens")).alias("leaf"),
        xxhash64("tokens").alias("shape"),
        "texts",
        posexplode("tokens").alias("position", "token"),
    ).withColumn("cell", xxhash64("leaf", "position", "token"))
    supports = cells.groupBy("cell").agg(F.sum("texts").alias("support"))
    in_order = sort_array(collect_list(struct("position", "token", "support")))
    lines = (
        lookup_join(cells, supports, ["cell"])
        .groupBy(*_SHAPE_KEY)
        .agg(in_order.alias("cells"))
    )
    backbone = get(sort_array("cells.support"), tree.fields(col("cells")))
    tokens = zip_with(
        "cells",
        array_repeat(backbone, size("cells")),
        lambda cell, least: when(2 * cell.support <= least, WILDCARD).otherwise(
            cell.token
        ),
    )
    return lines.select(*_SHAPE_KEY, array_join(tokens, " ").alias("template"))


@dataclass(frozen=True)
class RecurringLines:
    """What was found in a corpus.

    ``templates`` has ``template_id``, ``template`` and ``n_texts``. ``lines`` has the document's
    key, ``line_no`` from 0, ``template_id`` and ``in_first_text``: whether this is the text of the
    smallest id that has the template.
    """

    templates: DataFrame
    lines: DataFrame

    @classmethod
    def of(
        cls, documents: DataFrame, tree: TemplateTree = TemplateTree()
    ) -> RecurringLines:
        """Parse every line of every document, and count the texts that have each template."""
        texts = select_keyed_texts(documents)
        candidates = materialize(_find_candidate_lines(texts, tree))
        templates = _extract_templates(
            materialize(_shape_tokens(texts, candidates, tree)), tree
        )
        templates = materialize(
            templates.withColumn("template_id", xxhash64("template"))
        )
        lines = materialize(
            lookup_join_materialized(
                candidates, templates.drop("template"), _SHAPE_KEY
            ).drop(*_SHAPE_KEY)
        )
        per_text = lines.groupBy("template_id", "text_key").agg(
            F.min("doc_id").alias("doc_id")
        )
        recurring = materialize(
            per_text.groupBy("template_id")
            .agg(
                count("*").alias("n_texts"),
                F.min(struct(*DOC_KEY))["text_key"].alias("first_text"),
            )
            .filter(col("n_texts") >= tree.min_documents)
        )
        spelled = templates.select("template_id", "template").distinct()
        in_first_text = (col("text_key") == col("first_text")).alias("in_first_text")
        return cls(
            spelled.join(recurring.drop("first_text"), "template_id"),
            lookup_join_materialized(lines, recurring, ["template_id"]).select(
                *_LINE_KEY, "template_id", in_first_text
            ),
        )


def drop_recurring_lines(
    documents: DataFrame,
    tree: TemplateTree = TemplateTree(),
    keep_first: bool = False,
    counts: bool = True,
) -> DataFrame:
    """Every row with those lines gone from ``text``, and with ``counts`` its former ``n_lines`` and ``n_dropped``.

    Lines end at ``\\n``. With ``keep_first``, the first document that has a template keeps it, as
    do its exact copies, so nothing vanishes from the corpus altogether. Blank lines always stay. A
    null text stays null and has no lines, and a text that loses all its lines becomes empty. Rows
    with equal texts get equal results, whatever their ids.
    """
    lines = RecurringLines.of(documents, tree).lines
    if keep_first:
        lines = lines.filter(~col("in_first_text"))
    findings = lines.groupBy(*DOC_KEY).agg(collect_list("line_no").alias("dropped"))

    # Zipping two maps by key costs one pass, where searching the dropped numbers for each line would cost many.
    numbered = transform(split("text", "\n"), lambda line, number: struct(number, line))
    marked = map_zip_with(
        map_from_entries(numbered),
        map_from_arrays("dropped", "dropped"),
        lambda _, line, dropped: when(dropped.isNull(), line),
    )
    kept = array_join(map_values(marked), "\n")
    results = {"text": when(col("dropped").isNull(), col("text")).otherwise(kept)}
    if counts:
        results["n_lines"] = zeroifnull(array_size(split("text", "\n"))).cast("long")
        results["n_dropped"] = zeroifnull(array_size("dropped")).cast("long")
    return join_document_results(documents, findings, results)
