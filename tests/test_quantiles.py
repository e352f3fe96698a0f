"""Exact medians agree with pandas, also when one group spans several partitions."""

import random

import pandas as pd
from hypothesis import HealthCheck, given, settings, strategies as st

from cubewright.operators.quantiles import exact_median


def pandas_medians(rows):
    frame = pd.DataFrame(rows, columns=["g", "v"]).dropna(subset=["v"])
    out = {}
    for key, part in frame.groupby("g", dropna=False):
        out[None if pd.isna(key) else key] = (len(part), float(part.v.median()))
    return out


def spark_medians(spark, rows, partitions):
    df = spark.createDataFrame(rows, "g string, v int")
    return {r["g"]: (r["priced"], r["median"]) for r in exact_median(df, ["g"], "v", partitions=partitions).collect()}


def test_hot_group_split_across_partitions(spark):
    rng = random.Random(3)
    rows = [("hot", rng.randint(0, 500)) for _ in range(3000)]
    rows += [(f"g{i % 7}", rng.randint(0, 50)) for i in range(400)]
    rows += [(None, 5), (None, 8), ("hot", None), ("even", 1), ("even", 2)]
    assert spark_medians(spark, rows, 6) == pandas_medians(rows)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.sampled_from(["a", "b", None]),
                               st.one_of(st.none(), st.integers(min_value=-5, max_value=5))), max_size=60),
       partitions=st.integers(min_value=1, max_value=7))
def test_medians_match_pandas(spark, rows, partitions):
    assert spark_medians(spark, rows, partitions) == pandas_medians(rows)
