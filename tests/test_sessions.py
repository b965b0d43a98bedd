"""Streaming sessions against a statement over all events, with late events and restarts."""

from __future__ import annotations

import datetime as dt
import random

import duckdb

from strata.streaming import sessions
from tests.compare import assert_same_rows

START = dt.datetime(2024, 3, 1)


def _events() -> list[tuple]:
    pick = random.Random(4)
    minutes = sorted(pick.choice([0, 30, 30.5, 60, pick.random() * 2000]) + 90 * pick.randrange(20) for _ in range(600))
    rows = [(i, START + dt.timedelta(minutes=m), pick.choice([1, 2, 3, None, *range(4, 30)]), pick.choice(["view", "purchase", None])) for i, m in enumerate(minutes)]
    return rows + pick.sample(rows, 50) + [(9_000, None, 1, "view")]


def test_sessions_survive_restarts_and_late_events(spark, tmp_path):
    rows = _events()
    con = duckdb.connect()
    con.execute("CREATE TABLE events (event_id BIGINT, ts TIMESTAMP, user_id BIGINT, event_type VARCHAR)")
    con.executemany("INSERT INTO events VALUES (?, ?, ?, ?)", rows)

    # Each event arrives up to 59 minutes late.
    pick = random.Random(5)
    arrived = sorted(rows, key=lambda r: (r[1] or START) + dt.timedelta(minutes=59 * pick.random()))
    landing, out, progress = (str(tmp_path / n) for n in ("landing", "out", "progress"))
    for k in range(3):
        part = arrived[k * len(arrived) // 3 : (k + 1) * len(arrived) // 3]
        spark.createDataFrame(part, sessions.EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        sessions.run_event_sessions(spark, landing, out, progress)
    sessions.tick(spark, landing, START + dt.timedelta(days=30))
    for _ in range(2):  # the second run has nothing to do
        sessions.run_event_sessions(spark, landing, out, progress)
        assert_same_rows(sessions.read_sessions(spark, out), con, sessions.EVENT_SESSIONS_SQL)
