"""Run-log folding, health, stuck runs and summaries on invented events."""

import datetime as dt

from frota.plans import runlog

T = dt.datetime(2025, 1, 1, 0, 0, 0)


def h(x):
    return T + dt.timedelta(hours=x)


# Made-up job events for the test.
EVENTS = [
    (1, "r1", "ingest", "RUNNING", h(0), None),
    (2, "r1", "ingest", "success", h(1), ""),
    (3, "r2", "ingest", "running", h(2), None),
    (4, "r2", "ingest", "error", h(3), "Traceback:\n boom"),
    (5, "r2", "ingest", "SUCCESS", h(3), None),
    (6, "r2", "ingest", "error", h(3), "Traceback:\n boom"),
    (7, "r3", "gold", "RUNNING", h(4), None),
    (9, "r4", "gold", "SUCCESS", h(5), None),
    (8, "r5", "gold", "RUNNING", h(40), None),
    (10, "r5", "gold", "FAILED", h(41), "  "),
]


def events(spark, rows=EVENTS):
    return spark.createDataFrame(rows, "event_id bigint, run_id string, job string, status string, "
                                       "ts timestamp, error_message string")


def test_run_log(spark):
    got = {r.run_id: tuple(r) for r in runlog.run_log(events(spark)).collect()}
    assert got["r1"] == ("r1", "ingest", "SUCCESS", h(0), h(1), None)
    assert got["r2"] == ("r2", "ingest", "FAILED", h(2), h(3), "Traceback:\n boom")
    assert got["r3"] == ("r3", "gold", "RUNNING", h(4), None, None)
    assert got["r4"] == ("r4", "gold", "SUCCESS", None, h(5), None)
    assert got["r5"] == ("r5", "gold", "FAILED", h(40), h(41), None)


def test_order_and_repeats_do_not_matter(spark):
    shuffled = list(reversed(EVENTS)) + EVENTS[:3]
    a = sorted(map(tuple, runlog.run_log(events(spark)).collect()), key=repr)
    b = sorted(map(tuple, runlog.run_log(events(spark, shuffled)).collect()), key=repr)
    assert a == b


def test_job_health_and_stuck(spark):
    health = {r.job: (r.run_id, r.health) for r in runlog.job_health(events(spark), as_of=h(42)).collect()}
    assert health == {"ingest": ("r2", "FAIL"), "gold": ("r5", "FAIL")}
    early = {r.job: (r.run_id, r.health) for r in runlog.job_health(events(spark), as_of=h(4.5)).collect()}
    assert early == {"ingest": ("r2", "FAIL"), "gold": ("r3", "WARN")}
    stuck = runlog.stuck_runs(events(spark), as_of=h(42)).collect()
    assert [(r.run_id, r.age_hours) for r in stuck] == [("r3", 38.0)]


def test_failure_summary_and_durations(spark):
    log = runlog.run_log(events(spark))
    summary = {(r.job, r.dia): tuple(r)[2:] for r in runlog.job_failure_summary(log).collect()}
    assert summary[("ingest", dt.date(2025, 1, 1))] == (2, 1, 0.5, "Traceback:")
    dur = {r.job: tuple(r)[1:] for r in runlog.job_duration_stats(log).collect()}
    assert dur == {"ingest": (1, 3600.0, 3600.0, 3600.0, 3600.0)}
