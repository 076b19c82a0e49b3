"""DuckDB SQL fragments shared by the ``*_sql`` modules."""

_SPACE = r"[\t\n\v\f\r\x85\p{Z}]+"


def known(number: str) -> str:
    """Return SQL that casts ``number`` to DOUBLE and replaces NaN with null."""
    return f"if(isnan({number}), NULL, {number}::DOUBLE)"


def strip_whitespace(text: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace from ``text``."""
    return f"regexp_replace({text}, '^{_SPACE}|{_SPACE}$', '', 'g')"


def is_valid_vector(vector: str) -> str:
    """Return a SQL predicate that checks for a finite, nonzero, 64-dimensional vector."""
    return (
        f"(len({vector}) = 64 AND len([x FOR x IN {vector} IF isfinite(x)]) = 64"
        f" AND len([x FOR x IN {vector} IF x <> 0]) > 0)"
    )
