"""Joins that handle skewed keys. All are null-safe: as in ``groupBy``, null matches null."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from siftwell.functions.columns import all_of, named
from siftwell.runtime import fits_broadcast, materialize

KEY_BUCKETS = 65_536
# Salts are hash-partitioned across tasks, so a key needs more salts than tasks to be distributed evenly.
SALTS_PER_TASK = 4


def join_groups(
    df: DataFrame, group_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join without skew handling. Use when no key is skewed or ``group_df`` already has a broadcast hint."""
    key_aliases = {key: f"_group_key_{index}" for index, key in enumerate(keys)}
    join_condition = all_of(
        named(key).eqNullSafe(named(alias)) for key, alias in key_aliases.items()
    )
    return df.join(group_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join to a narrow ``lookup_df``, which is materialized once: broadcast if small, else salted."""
    return lookup_join_materialized(df, materialize(lookup_df), keys, how)


def lookup_join_materialized(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like :func:`lookup_join`, for a ``lookup_df`` that is already materialized and so is cheap to read twice."""
    if fits_broadcast(lookup_df):
        return join_groups(df, broadcast(lookup_df), keys, how)
    return join_salted(df, lookup_df, keys, how)


def join_salted(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join with salting, spreading each key across tasks in proportion to its share of ``left``."""
    return join_groups(
        *_add_salt(left, right, keys, "_salt"), [*keys, "_salt"], how
    ).drop("_salt")


def join_many_to_many(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join with skew on either side: broadcast the already materialized ``right`` if it fits, else salt both."""
    if fits_broadcast(right):
        return join_groups(left, broadcast(right), keys)
    left, right = _add_salt(left, right, keys, "_salt")
    right, left = _add_salt(right, left, [*keys, "_salt"], "_other_salt")
    return join_groups(left, right, [*keys, "_salt", "_other_salt"]).drop(
        "_salt", "_other_salt"
    )


def _add_salt(
    left: DataFrame, right: DataFrame, keys: Sequence[str], salt_col: str
) -> tuple[DataFrame, DataFrame]:
    """Assign one salt to each row of ``left``, and replicate each row of ``right`` for every salt of its key.

    An initial scan counts the rows of ``left`` in a fixed number of key buckets. Only the rows of
    ``right`` in skewed buckets are replicated.
    """
    total_salts = SALTS_PER_TASK * int(
        left.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    # Cast to the same types before hashing, so that equal keys on both sides get the same bucket.
    bucket = pmod(
        xxhash64(*(named(key).cast(left.schema[key].dataType) for key in keys)),
        lit(KEY_BUCKETS),
    )
    counts = left.groupBy(bucket.alias("_bucket")).count()
    share = col("count") / counts.agg(F.sum("count")).scalar()
    salts = broadcast(
        materialize(
            counts.select(
                "_bucket", ceil(share * total_salts).alias("_salts")
            ).coalesce(1)
        )
    )

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.withColumn("_bucket", bucket)
            .join(salts, "_bucket")
            .withColumn(salt_col, salt)
            .drop(*salts.columns)
        )

    # Hash the row and its partition id: a key's rows may share one partition, and duplicates differ only by partition.
    hashable_cols = [
        named(name)
        for name, dtype in left.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    row_salt = pmod(xxhash64(spark_partition_id(), *hashable_cols), "_salts")
    return with_salt(left, row_salt), with_salt(
        right, explode(sequence(lit(0), col("_salts") - 1))
    )
