"""Write partitioned, Z-ordered Parquet tables to enable data skipping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, get, lit, spark_partition_id

from siftwell.functions.columns import named
from siftwell.operators.quantiles import with_buckets

BITS_PER_COLUMN = 6
ROW_GROUP_BYTES = 16 * 1024 * 1024


def write_clustered(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    cluster_by: Sequence[str],
    row_group_bytes: int = ROW_GROUP_BYTES,
) -> DataFrame:
    """Overwrite ``path`` with a partitioned, Z-ordered table and read it back.

    The ``partition_by`` columns should have low cardinality. Within each partition, rows are
    sorted in Z-order (Morton, 1966) on the numeric ``cluster_by`` columns. Each row group then
    covers a narrow range of each column, so lookups can skip most of them using Parquet statistics.
    """
    (
        # Break ties by source partition id so that a skewed value can span several files.
        _with_z_order(df, cluster_by)
        .withColumn("_origin", spark_partition_id())
        .orderBy(*partition_by, "_curve", *cluster_by, "_origin")
        .drop("_curve", "_origin")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("parquet.block.size", row_group_bytes)
        .partitionBy(*partition_by)
        .parquet(path)
    )
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(path)
        .select(*map(named, df.columns))
    )


def _with_z_order(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add the Z-order key ``_curve`` by interleaving the bits of each column's quantile rank."""
    num_buckets = 2**BITS_PER_COLUMN
    quantiles = df.approxQuantile(
        list(columns),
        [i / num_buckets for i in range(1, num_buckets)],
        0.1 / num_buckets,
    )
    bucket_specs = {
        f"_band_{col_idx}": (named(name), quantiles[col_idx])
        for col_idx, name in enumerate(columns)
    }
    z_value = lit(0).cast("long")
    for col_idx, (bucket_col, boundaries) in enumerate(zip(bucket_specs, quantiles)):
        # A skewed value spans several quantiles but only one bucket, leaving a gap in the ranks.
        ranks = [*map(boundaries.index, sorted(set(boundaries))), len(boundaries)]
        rank_bits = lit([_spread_bits(rank, len(columns)) << col_idx for rank in ranks])
        z_value += coalesce(get(rank_bits, bucket_col), lit(0))
    return (
        with_buckets(df, bucket_specs).withColumn("_curve", z_value).drop(*bucket_specs)
    )


def _spread_bits(value: int, stride: int) -> int:
    return sum((value >> bit & 1) << bit * stride for bit in range(BITS_PER_COLUMN))
