"""Popularity of periods from stored daily summaries."""

from __future__ import annotations

import datetime as dt
import os
from encore.operators import popularity as P
from encore.plans import activity
from encore.sources import sinks

PERIODS_SQL = f"""
WITH p AS (SELECT (DATE '2016-01-01' + INTERVAL (3 * i) MONTH)::DATE AS period_end FROM range(13) r(i)),
l AS (SELECT user_id, recording_msid, "timestamp" AS t FROM train_listens
      WHERE recording_msid IS NOT NULL AND user_id IN (SELECT user_id FROM ({activity.ACTIVE_USERS_SQL})))
SELECT period_end, recording_msid, count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM l JOIN p ON t >= period_end - INTERVAL 12 MONTH AND t < period_end GROUP BY ALL
"""


def listens(spark, rows):
    return spark.createDataFrame(rows, "user_id long, recording_msid string, timestamp timestamp")


def test_many_listeners_over_several_days_count_once(spark):
    day = lambda d, h=0: dt.datetime(2018, 3, d, h, tzinfo=dt.timezone.utc)
    rows = [(u, "t", day(d, u % 24)) for u in range(20_000) for d in (1, 2)] + [(1, "t", day(3)), (1, "t", None), (None, "t", day(1)), (1, None, day(1))]
    summaries = P.daily_summaries(listens(spark, rows))
    got = P.popularity_of_periods(summaries, [(dt.date(2018, 3, 1), dt.date(2018, 3, 3)), (dt.date(2018, 3, 3), dt.date(2018, 3, 4))])
    found = {r["period_end"].day: (r["plays"], r["listeners_est"]) for r in got.collect()}
    assert found[3][0] == 40_000 and abs(found[3][1] / 20_000 - 1) < 0.05 and found[4] == (1, 1)


def test_new_listens_change_only_their_own_days(spark, tmp_path):
    path = str(tmp_path / "days")
    at = lambda d: dt.datetime(2018, 3, d, 12, tzinfo=dt.timezone.utc)
    first = [(1, "a", at(1)), (2, "a", at(2))]
    sinks.replace_partitions(P.daily_summaries(listens(spark, first)), path, P.DAY)
    files = lambda day: {f: os.stat(f"{path}/day={day}/{f}").st_mtime_ns for f in os.listdir(f"{path}/day={day}")}
    before = files("2018-03-01")
    sinks.replace_partitions(P.daily_summaries(listens(spark, [*first[1:], (3, "a", at(2))])), path, P.DAY)
    assert files("2018-03-01") == before
    assert {str(r["day"]): r["plays"] for r in spark.read.parquet(path).collect()} == {"2018-03-01": 1, "2018-03-02": 2}
