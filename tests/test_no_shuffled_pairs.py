"""Jobs whose rows grow with pairs must not send those pairs, or copies of their input, through a shuffle."""

from __future__ import annotations

from ratewise.operators import ratings


def shuffles(df) -> list[str]:
    return [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange hashpartitioning" in line]


def test_unrated_items_shuffle_users_and_catalog_alone(spark):
    checked = spark.createDataFrame([(1, 7, "accepted"), (1, 8, "skipped"), (2, 99, "accepted"), (3, 7, "rejected")], "user_id long, item_id long, status string")
    catalog = spark.createDataFrame([(7,), (8,), (9,)], "item_id long")
    found = ratings.unrated_catalog_items(checked, catalog)
    assert sorted(map(tuple, found.collect())) == [(1, 8), (1, 9), (2, 7), (2, 8), (2, 9)]
    assert "LeftAnti" not in found._jdf.queryExecution().executedPlan().toString()


def _small_matrix(spark):
    return spark.createDataFrame([(u, i, 1.0 + (u + i) % 4) for u in range(12) for i in range(u % 3, 9, 2)], "user_id long, item_id long, rating double")
