"""Safety alerts from a stream that stops and starts again. All submissions are made up for the test."""

import datetime

from pyspark.sql import functions as F

from trialworks.streaming.safety_alerts import alert_records, start_safety_alerts
from trialworks.streaming.wave_completion import SOURCE_SCHEMA

DAY = datetime.datetime(2023, 5, 1)


def _write(spark, rows: list[tuple], path: str) -> None:
    df = spark.createDataFrame([(i, e, a, DAY + datetime.timedelta(days=d)) for i, e, a, d in rows],
                               "submission_id long, email string, phq_09 int, received_at timestamp_ntz")
    df.select(*[(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in SOURCE_SCHEMA.fields]) \
        .coalesce(1).write.mode("append").parquet(path)


def _records(spark, work: str) -> set:
    return {(r.email, r.n_alerts, r.highest_answer, (r.first_alert_at - DAY).days, (r.last_alert_at - DAY).days) for r in alert_records(spark, work).collect()}


def test_a_restart_neither_loses_nor_repeats_alerts(spark, tmp_path):
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    _write(spark, [(1, " Ana@x ", 3, 0), (1, " Ana@x ", 3, 0), (2, "bo@x", 1, 0), (3, None, 2, 1), (4, "bo@x", 9, 1), (5, "bo@x", None, 1)], landing)
    for day in range(2, 8):
        _write(spark, [(10 + day, "ana@x", 2, day), (1, " Ana@x ", 3, 0)], landing)
    query = start_safety_alerts(spark, landing, work)
    while query.isActive and not query.recentProgress:
        pass
    query.stop()
    start_safety_alerts(spark, landing, work).awaitTermination()
    assert _records(spark, work) == {("ana@x", 7, 3, 0, 7), (None, 1, 2, 1, 1)}
    _write(spark, [(3, None, 2, 1), (30, "\t", 4, 9), (31, "bo@x", 4, -3)], landing)
    for _ in range(2):
        start_safety_alerts(spark, landing, work).awaitTermination()
    assert _records(spark, work) == {("ana@x", 7, 3, 0, 7), (None, 2, 4, 1, 9), ("bo@x", 1, 4, -3, -3)}
