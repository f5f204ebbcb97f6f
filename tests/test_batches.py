"""Picking the batches of a table that are written again."""

from forumlake.plans.lake import in_same_batches


def test_rows_of_a_large_batch_are_not_dealt_out_by_batch(spark):
    rows = spark.createDataFrame([("batch", i % 3, i) for i in range(9)] + [("stream", 1, 9)], "origin string, batch_id int, n long")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to be broadcast
    try:
        picked = in_same_batches(rows, rows.where("n in (1, 4)"))
        assert "SortMergeJoin" not in picked._jdf.queryExecution().executedPlan().toString()
        assert sorted(r["n"] for r in picked.collect()) == [1, 4, 7]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
