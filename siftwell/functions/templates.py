"""Render text templates from column values."""

from __future__ import annotations

from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit


def fill_template(template: str, **values: Column) -> Column:
    """Substitute columns for ``{name}`` placeholders. Double a brace to escape it.

    The template is parsed once and concatenated, so braces inside the values are never expanded.
    """
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        parts.append(lit(literal))
        if name is None:
            continue
        if name not in values:
            raise ValueError(
                f"The template has {{{name}}}, but may only use {sorted(values)}"
            )
        parts.append(values[name])
    return concat(*parts)
