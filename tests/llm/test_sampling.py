import pytest
from pyspark.sql.functions import xxhash64

from tidebook.llm.sampling import sample_by_hash


@pytest.mark.parametrize("n_available", [0, 5, 50_000])
def test_prefiltering_does_not_change_sample(spark, n_available):
    df = spark.range(n_available)
    assert sample_by_hash(df, "id", 20).collect() == df.orderBy(xxhash64("id")).take(20)
