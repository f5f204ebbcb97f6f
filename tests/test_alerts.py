"""Activity alerts follow late and moved records."""

from pyspark.sql import functions as F

from forumlake.plans.lake import Lake
from forumlake.streaming import alerts
from tests.compare import rows_of_spark

ROWS = "kind string, id string, retrieved_on long, subreddit string, created_utc long"


def test_late_rows_add_and_withdraw_alerts(spark, tmp_path):
    # Records made up for the test: one an hour for eight days, then a busy hour.
    quiet = [("post", f"q{h}", 1, "s", h * 3600) for h in range(200)]
    busy = [("comment", f"b{i}", 5, "s", 200 * 3600 + i) for i in range(6)]
    batches = [quiet, busy[:4], busy, [("post", "q7", 0, "t", 0)]]
    lake, got = Lake(spark, str(tmp_path)), []
    for batch_id, rows in enumerate(batches):
        alerts.judge_batch(lake, spark.createDataFrame(rows, ROWS), batch_id)
        got.append([(r["subreddit"], r["activity"]) for r in alerts.standing_alerts(lake).collect()])
    assert got == [[], [], [("s", 6)], [("s", 6)]]
    # Earlier deliveries tell that some of the busy hour's records belong elsewhere, and the alert goes.
    alerts.judge_batch(lake, spark.createDataFrame([("comment", f"b{i}", 4, "t", 0) for i in range(2)], ROWS), 4)
    assert alerts.standing_alerts(lake).count() == 0
    every = spark.createDataFrame([x[3:] for x in quiet + busy], "subreddit string, created_utc long")
    row = alerts.activity_spikes(every).first()
    assert (row["usual"], row["deviation"]) == (1.0, 0.0) and rows_of_spark(alerts.activity_spikes(every.where(F.col("created_utc") > 3600 * 40))) == {}
