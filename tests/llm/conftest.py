import pytest


@pytest.fixture(autouse=True)
def few_partitions(configure):
    """Use fewer partitions, since these operators run many small jobs dominated by task startup overhead."""
    configure("spark.sql.shuffle.partitions", 3)
    configure("spark.sql.leafNodeDefaultParallelism", 3)
