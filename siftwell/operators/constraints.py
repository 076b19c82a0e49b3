"""Primary key, unique, not-null and foreign key constraints, validated in a job since files cannot enforce them."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from siftwell.functions.columns import named
from siftwell.operators.missing import missing_counts
from siftwell.operators.reshape import union_all


class ConstraintError(ValueError):
    """Raised when rows violate a constraint that must hold before they are written."""


@dataclass(frozen=True)
class TableRules:
    """The constraints on one table. A primary key is listed as both not-null and unique.

    ``foreign_keys`` maps a column to the parent table and column that it references.
    """

    not_null: Sequence[str] = ()
    unique: Sequence[str] = ()
    foreign_keys: Mapping[str, tuple[str, str]] = field(default_factory=dict)


def count_violations(
    tables: Mapping[str, DataFrame], rules: Mapping[str, TableRules]
) -> DataFrame:
    """Return ``(table_name, column_name, check_name, violations)`` for every constraint, including those that pass.

    A value that occurs three times counts as two unique violations. Nulls violate only not-null constraints.
    """
    return union_all(
        violation_counts.select(
            lit(table).alias("table_name"),
            "column_name",
            lit(check).alias("check_name"),
            "violations",
        )
        for table, table_rules in rules.items()
        for check, violation_counts in _count_violations_by_check(
            tables[table], table_rules, tables
        )
    )


def enforce_constraints(
    tables: Mapping[str, DataFrame], rules: Mapping[str, TableRules]
) -> None:
    """Raise :class:`ConstraintError` listing every violated constraint, if there are any."""
    failures = [
        f"{row.table_name}.{row.column_name} fails {row.check_name} {row.violations} time(s)"
        for row in count_violations(tables, rules)
        .filter(col("violations") > 0)
        .collect()
    ]
    if failures:
        raise ConstraintError("; ".join(sorted(failures)))


def _count_violations_by_check(
    df: DataFrame, rules: TableRules, tables: Mapping[str, DataFrame]
) -> Iterator[tuple[str, DataFrame]]:
    def count_by_value(column: str) -> DataFrame:
        return (
            df.filter(named(column).isNotNull())
            .groupBy(named(column).alias("value"))
            .count()
        )

    def sum_violations(value_counts: DataFrame, column: str, allowed: int) -> DataFrame:
        violations = coalesce(F.sum(col("count") - allowed), lit(0))
        return value_counts.agg(
            lit(column).alias("column_name"), violations.alias("violations")
        )

    if rules.not_null:
        missing = missing_counts(df.select(*map(named, rules.not_null)))
        yield "not_null", missing.withColumnRenamed("missing_count", "violations")
    for column in rules.unique:
        yield "unique", sum_violations(count_by_value(column), column, allowed=1)
    for column, (parent_table, parent_column) in rules.foreign_keys.items():
        parent_keys = (
            tables[parent_table].select(named(parent_column).alias("value")).distinct()
        )
        orphans = count_by_value(column).join(parent_keys, "value", "left_anti")
        yield "foreign_key", sum_violations(orphans, column, allowed=0)
