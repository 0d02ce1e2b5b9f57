"""Job run log: fold run events into one row per run, health and summaries.

Status words are compared case-insensitively; 'error' is a failure. A run's
final end event is the latest SUCCESS/FAILED event, FAILED winning a tie, so
repeated or late events and arrival order change nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frota.functions import text as tx
from frota.operators.relational import latest_per_key, nearest_rank_quantiles

RUN_LOG_COLUMNS = ["run_id", "job", "status", "started_at", "ended_at", "error_message"]


def normalized_status(c="status") -> Column:
    s = F.upper(tx.squash_edges(F.col(c) if isinstance(c, str) else c))
    return (F.when(s == "RUNNING", "RUNNING")
            .when(s == "SUCCESS", "SUCCESS")
            .when(s.isin("FAILED", "ERROR"), "FAILED"))


def run_partials(events: DataFrame) -> DataFrame:
    """One row per run with its start and its last end event; streams keep this as state."""
    st = normalized_status("status")
    is_end = st.isin("SUCCESS", "FAILED")
    end_struct = F.when(is_end, F.struct(
        F.col("ts").alias("ts"),
        (st == "FAILED").alias("failed"),
        st.alias("status"),
        F.col("error_message").alias("msg")))
    return events.groupBy("run_id").agg(
        F.min("job").alias("job"),
        F.min(F.when(st == "RUNNING", F.col("ts"))).alias("started_at"),
        F.max(end_struct).alias("_end"))


def finished_log(partials: DataFrame) -> DataFrame:
    status = F.coalesce(F.col("_end.status"), F.lit("RUNNING"))
    msg = F.col("_end.msg")
    error = F.when((status == "FAILED") & ~tx.is_blank(msg), msg)
    return partials.select("run_id", "job", status.alias("status"), "started_at",
                      F.col("_end.ts").alias("ended_at"), error.alias("error_message"))


def run_log(events: DataFrame) -> DataFrame:
    """One row per run: job, final status, start, end and error message."""
    return finished_log(run_partials(events))


def events_until(events: DataFrame, as_of=None) -> tuple[DataFrame, Column]:
    """Events with ts <= as_of and the as_of Column (default: newest event)."""
    if as_of is None:
        as_of_col = events.select(F.max("ts")).scalar()
    elif isinstance(as_of, Column):
        as_of_col = as_of
    else:
        as_of_col = F.lit(as_of).cast("timestamp")
    return events.where(F.col("ts") <= as_of_col), as_of_col


def job_health(events: DataFrame, as_of=None, max_age: dt.timedelta = dt.timedelta(hours=26)) -> DataFrame:
    """Health of each job from its last run: FAIL, WARN (running or stale) or OK."""
    evs, as_of_col = events_until(events, as_of)
    log = run_log(evs)
    last = latest_per_key(log, ["job"], [("started_at", "desc"), ("run_id", "desc")])
    limit = as_of_col - F.make_dt_interval(secs=F.lit(max_age.total_seconds()))
    health = (F.when(F.col("status") == "FAILED", "FAIL")
              .when((F.col("status") == "RUNNING") | F.col("started_at").isNull()
                    | (F.col("started_at") < limit), "WARN")
              .otherwise("OK"))
    return last.select("job", "run_id", "status", "started_at", "ended_at", health.alias("health"))


def stuck_runs(events: DataFrame, as_of=None, max_age: dt.timedelta = dt.timedelta(hours=6)) -> DataFrame:
    """Runs still RUNNING that started more than ``max_age`` before as_of."""
    evs, as_of_col = events_until(events, as_of)
    log = run_log(evs)
    limit = as_of_col - F.make_dt_interval(secs=F.lit(max_age.total_seconds()))
    age_h = (F.unix_micros(as_of_col) - F.unix_micros("started_at")) / 3.6e9
    return (log.where((F.col("status") == "RUNNING") & (F.col("started_at") < limit))
            .select("run_id", "job", "started_at", age_h.alias("age_hours")))


def job_failure_summary(log: DataFrame) -> DataFrame:
    """Runs, failures, failure rate and most frequent error per job and day."""
    base = (log.where(F.col("started_at").isNotNull())
            .select("job", F.to_date("started_at").alias("dia"), "status", "error_message"))
    counts = base.groupBy("job", "dia").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == "FAILED").alias("failed"))
    errors = (base.where((F.col("status") == "FAILED") & F.col("error_message").isNotNull())
              .select("job", "dia", tx.first_line("error_message").alias("line"))
              .groupBy("job", "dia", "line").agg(F.count(F.lit(1)).alias("c"))
              .groupBy("job", "dia")
              .agg(F.min(F.struct((-F.col("c")).alias("nc"), F.col("line").alias("line"))).alias("_top")))
    return (counts.join(errors, ["job", "dia"], "left")
            .select("job", "dia", "runs", "failed",
                    (F.col("failed") / F.col("runs")).alias("failure_rate"),
                    F.col("_top.line").alias("top_error")))


def job_duration_stats(log: DataFrame) -> DataFrame:
    """Count, mean, nearest-rank p50/p95 and max duration of successful runs."""
    dur = (F.unix_micros("ended_at") - F.unix_micros("started_at")) / 1e6
    ok = (log.where((F.col("status") == "SUCCESS") & F.col("started_at").isNotNull()
                    & F.col("ended_at").isNotNull())
          .select("job", dur.alias("d")))
    stats = ok.groupBy("job").agg(F.avg("d").alias("mean_s"), F.max("d").alias("max_s"))
    q = nearest_rank_quantiles(ok, ["job"], "d", [0.5, 0.95], ["p50_s", "p95_s"])
    return (q.join(stats, "job")
            .select("job", F.col("n").alias("runs"), "mean_s", "p50_s", "p95_s", "max_s"))
