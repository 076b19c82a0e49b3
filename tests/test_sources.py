import csv
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, xxhash64
from siftwell.plans.passenger_files import read_passengers
from siftwell.sources.clustered import write_clustered
from siftwell.sources.tables import write_table
from tests.brute_force import parse_manifest
from tests.helpers import assert_rows

HEADER = "ticket,pclass,sex,age,sibsp,parch,fare,embarked,alone,remark"

# Synthetic manifests, most of them deliberately malformed.
EDGE_CASE_MANIFESTS = {
    "only header.csv": HEADER,
    "header+crlf%20.csv": HEADER + "\r\n\r\n",
    "mixed ends.csv": f"{HEADER}\r\nA,1,f,2,0,0,3.5,K,True,x\nB,1,f,2,0,0,.5,K,False,\r\n\r\n\nC,1,f,2.,0,0,3,K,,z",
    "quotes.csv": (
        f'{HEADER}\r\n"D,1",1,"",2,0,0,3,K,True,"two\r\nlines"\r\n E ,1,f,2,0,0,3,K,True,"say ""hi"" \\"\r\n'
        '#F,1,f,2,0,0,3,K,True,""\r\nG,1,f,2,0,0,3,K,True, a\\b \r\nG,1,f,2,0,0,3,K,True, a\\b \r\n'
        'H,1,f,2,0,0,3,K,True,"\n\nblank lines"\r\n,,,,,,,,,\r\n'
    ),
    "_late.csv": f'{HEADER}\nI,1,f,2,0,0,3,K,True,"x\r"\nJ,1,f,2,0,0,3,K,True,"x\r"\r\nK,1,f,2,0,0,3,K,True,5" tall\n',
    ".h.csv": f"{HEADER}\nL,1,f,2,0,0,3,K,True,\n",
    "m 10:30.csv": HEADER
    + '\nM,1,f,2,0,0,3,K,True,"'
    + 'long ""text"", ' * 2_000
    + '"',
    "bad.csv": (
        f"{HEADER}\nshort,1,f\nlong,1,f,2,0,0,3,K,True,x,\nword,2nd,f,2,0,0,3,K,True,\n"
        'comma,1,f,2,0,0,"3,5",K,True,\npadded, 1,f,2,0,0,3,K,True,\npoint,1.0,f,2,0,0,3,K,True,\n'
        f"nan,1,f,NaN,0,0,3,K,True,\nlower,1,f,2,0,0,3,K,true,\nnine,1,f,2,0,0,3,K,True\n{HEADER}\n"
    ),
}


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("pclass,sex,age,sibsp,parch,embarked\n", "lacks the column.* fare, survived"),
        (
            "survived,pclass,sex,age,sibsp,parch,fare,embarked\n1,first,f,2,0,0,3,K\n",
            "pclass must hold only numbers",
        ),
    ],
)
def test_read_passengers_rejects_csv_with_invalid_schema(
    spark, tmp_path, text, complaint
):
    (tmp_path / "own.csv").write_text(text)
    with pytest.raises(ValueError, match=complaint):
        read_passengers(spark, str(tmp_path / "own.csv"), str(tmp_path))


def test_write_table_overwrites_or_appends(spark, tmp_path):
    write_table(spark.range(5), str(tmp_path))
    assert write_table(spark.range(2), str(tmp_path)).count() == 2
    assert_rows(
        write_table(spark.range(1), str(tmp_path), append=True), [(0,), (0,), (1,)]
    )


def test_clustering_enables_data_skipping_on_either_column(spark, tmp_path):
    total_rows = 300_000
    df = spark.range(total_rows).select(
        (col("id") % 2 == 0).alias("in_stock"),
        pmod(F.hash("id"), 400).alias("category_id"),
        (pmod(xxhash64("id"), 600_000) / 100).alias("price"),
    )
    clustered_df = write_clustered(
        df,
        str(tmp_path),
        ["in_stock"],
        ["category_id", "price"],
        row_group_bytes=16_384,
    )
    assert clustered_df.count() == total_rows

    footers = [pq.read_metadata(path) for path in tmp_path.glob("in_stock=*/*.parquet")]
    row_groups = [
        footer.row_group(i) for footer in footers for i in range(footer.num_row_groups)
    ]
    for column_index, lookup_value in enumerate([123, 4321.0]):
        group_stats = [
            (group.column(column_index).statistics, group.num_rows)
            for group in row_groups
        ]
        assert (
            0
            < sum(
                count
                for stats, count in group_stats
                if stats.min <= lookup_value <= stats.max
            )
            < total_rows / 3
        )
