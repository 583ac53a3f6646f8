"""Each row gets the correct group totals, whether or not its key is a hot (skewed) key."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from billfold.operators import groups
from billfold.operators.groups import TotalsSpec, with_totals


@pytest.mark.parametrize("hot_share", [0.0, 0.1, 1.0])
def test_group_totals_are_independent_of_hot_key_threshold(
    spark, monkeypatch, hot_share
):
    monkeypatch.setattr(groups, "HOT_KEY_SHARE", hot_share)
    rows = [(i, [None, 0, i % 50][i % 3], [None, "a"][i % 2]) for i in range(600)]
    result_df = with_totals(
        spark.createDataFrame(rows, "id int, key int, kind string"),
        "key",
        whole=TotalsSpec({"ids": F.sum("id")}),
        alike=TotalsSpec({"rows": count("*")}, within=["kind"]),
    )
    subgroup_counts = Counter(row[1:] for row in rows)
    assert sorted(result_df.select("id", "whole.ids", "alike.rows").collect()) == [
        (i, sum(row[0] for row in rows if row[1] == key), subgroup_counts[key, kind])
        for i, key, kind in rows
    ]
