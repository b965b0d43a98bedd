"""Group each user's events into sessions as they stream in.

A session goes on while each event follows the one before by at most ``GAP``.
Events may arrive up to ``LATENESS`` behind the newest one seen; they still count,
and may join two sessions into one.  A session is final, and its state is
dropped, once no event that counts can reach it.  It is then written with the
micro-batch that closed it; a batch that is retried overwrites its own folder, so
restarts neither lose nor repeat sessions.

Time only moves on with events.  Where these pause, or end, ``tick`` lands an event
of no user that closes what is due.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.streaming.deliveries import read_or_empty

GAP, LATENESS = "30 minutes", "1 hour"
EVENT_SCHEMA = "event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING"
SESSION_SCHEMA = "user_id BIGINT, session_start TIMESTAMP_NTZ, session_end TIMESTAMP_NTZ, events BIGINT, has_purchase BOOLEAN"


def user_sessions(events: DataFrame) -> DataFrame:
    """Sessions of a stream of events.  Repeated event ids in a session count once.

    Ticks form sessions of no user.  They are dropped after the stream: a filter
    here would be moved ahead of the clock and stop it.
    """
    # The clock of a stream needs instants; times without a zone are counted from 1970 so that no clock change moves them.
    instant = F.expr("timestamp_micros(timestampdiff(MICROSECOND, timestamp_ntz'1970-01-01', ts))")
    known = events.where("user_id is not null or event_id is null").withColumn("instant", instant).withWatermark("instant", LATENESS)
    grouped = known.groupBy("user_id", F.session_window("instant", GAP)).agg(
        F.min("ts").alias("session_start"), F.max("ts").alias("session_end"), F.size(F.collect_set("event_id")).cast("long").alias("events"),
        F.coalesce(F.max(F.col("event_type") == "purchase"), F.lit(False)).alias("has_purchase"),
    )
    return grouped.drop("session_window")


def tick(spark: SparkSession, landing_dir: str, now: dt.datetime) -> None:
    """Land an event of no user at ``now``."""
    spark.createDataFrame([(None, now, None, None)], EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(landing_dir)


def run_event_sessions(spark: SparkSession, landing_dir: str, output_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Process every landed file of events not yet processed, then stop."""
    reader = spark.readStream.schema(EVENT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def publish(closed: DataFrame, batch_id: int) -> None:
        closed.where("user_id is not null").write.mode("overwrite").parquet(f"{output_dir}/batch_id={batch_id}")

    sessions = user_sessions(reader.parquet(landing_dir))
    query = sessions.writeStream.outputMode("append").foreachBatch(publish).option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    query.awaitTermination()


def read_sessions(spark: SparkSession, output_dir: str) -> DataFrame:
    """All closed sessions."""
    return read_or_empty(spark, output_dir, SESSION_SCHEMA).select("user_id", "session_start", "session_end", "events", "has_purchase")


# All sessions of the events table, as a SQL statement.
EVENT_SESSIONS_SQL = """
WITH e AS (SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 30 MINUTE, true) AS opens
           FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
s AS (SELECT *, sum(CAST(opens AS INTEGER)) OVER (PARTITION BY user_id ORDER BY ts) AS n FROM e)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(DISTINCT event_id) AS events,
       coalesce(bool_or(event_type = 'purchase'), false) AS has_purchase
FROM s GROUP BY user_id, n
"""
