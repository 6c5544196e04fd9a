"""Filter server traces to the finalists' events, and aggregate events into calls, transactions and sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadlens.distributed.substrings import SubstringMatcher
from loadlens.distributed.timeline import Timeline, nearest_non_null
from loadlens.functions.clock import (
    HOUR,
    MINUTE,
    micros_between,
    period_from_number,
    period_number,
)
from loadlens.settings import PeakHours

# Trace event classes used by the analyses.
CALL_COMPLETED = 10
CALL_STARTED = 11
BATCH_COMPLETED = 12
BEGIN_STARTED = 181
BEGIN_COMPLETED = 182
COMMIT_COMPLETED = 186
ROLLBACK_COMPLETED = 188
SAVEPOINT_COMPLETED = 192

# Event classes required for replay: the start and completion of calls and of transaction begin, promotion, commit,
# rollback and savepoint operations, plus assembly loads.
REPLAY_CLASSES = (10, 11, 181, 182, 183, 184, 185, 186, 187, 188, 191, 192, 196)

# Identifies the calls that control tracing. Replaying them would start another trace.
TRACER_CALL = "sp_trace"

REPLAY_COLUMNS = [
    "event_id",
    "event_ts",
    "session_id",
    "event_class",
    "database_name",
    "object_name",
    "text_data",
]

# A session's events are sorted in buckets of 2**16 consecutive event IDs.
_EVENT_SLICE_BITS = 16


def build_finalist_finder(finalists: DataFrame) -> SubstringMatcher:
    """Build a substring matcher for the finalists' names that can be reused across batches."""
    return SubstringMatcher(finalists.select(F.lower("procedure_name")))


def filter_replayable_events(events: DataFrame) -> DataFrame:
    """Return the events in :data:`REPLAY_CLASSES` that have an object name and are not trace control calls.

    Supports both batch and streaming DataFrames.
    """
    return events.select(REPLAY_COLUMNS).filter(
        F.col("event_class").isin(*REPLAY_CLASSES)
        & F.isnotnull("object_name")
        & (F.isnull("text_data") | ~F.lower("text_data").contains(TRACER_CALL))
    )


def filter_trace_events(
    events: DataFrame, finalist_matcher: SubstringMatcher
) -> DataFrame:
    """Return the deduplicated replayable events whose object name contains a finalist's name, ignoring case.

    ``finalist_matcher`` comes from :func:`build_finalist_finder`.
    """
    replayable = filter_replayable_events(events).withColumn(
        "lowered_name", F.lower("object_name")
    )
    return (
        finalist_matcher.containing(replayable, "lowered_name")
        .select(REPLAY_COLUMNS)
        .distinct()
    )


def session_timeline() -> Timeline:
    """Return a timeline partitioned by session and ordered by event ID."""
    return Timeline(
        ["session_id"], ["event_id"], F.shiftright("event_id", _EVENT_SLICE_BITS)
    )


def pair_call_events(events: DataFrame) -> DataFrame:
    """Match start and completion events into one row per call.

    A call is ``paired`` if its completion directly follows its start in the session. Unmatched events get the status
    ``start_only`` or ``completion_only``.
    """
    call_events = (
        events.filter(F.col("event_class").isin(CALL_STARTED, CALL_COMPLETED))
        .select("session_id", "event_id", "event_ts", "object_name", "event_class")
        .distinct()
    )
    is_start = F.col("event_class") == CALL_STARTED
    completes_previous = (
        ~is_start
        & (F.col("previous.event_class") == CALL_STARTED)
        & F.col("previous.object_name").eqNullSafe(F.col("object_name"))
    )
    first_event_id = F.when(completes_previous, F.col("previous.event_id")).otherwise(
        F.col("event_id")
    )
    status = (
        F.when(F.isnull("start_ts"), "completion_only")
        .when(F.isnull("end_ts"), "start_only")
        .otherwise("paired")
    )
    return (
        session_timeline()
        .before(
            call_events,
            previous=nearest_non_null(
                F.struct("event_id", "event_class", "object_name")
            ),
        )
        .groupBy(first_event_id.alias("first_event_id"), "session_id", "object_name")
        .agg(
            F.max(F.when(is_start, F.col("event_ts"))).alias("start_ts"),
            F.max(F.when(~is_start, F.col("event_ts"))).alias("end_ts"),
        )
        .select(
            "first_event_id",
            "session_id",
            "object_name",
            status.alias("status"),
            "start_ts",
            "end_ts",
        )
    )


def summarize_transactions(events: DataFrame) -> DataFrame:
    """Summarize each transaction's duration, calls and savepoints. The last commit or rollback sets the outcome."""
    event_class = F.col("event_class")
    end_event_id = F.when(
        event_class.isin(COMMIT_COMPLETED, ROLLBACK_COMPLETED), F.col("event_id")
    )
    begin_ts = F.min(
        F.when(event_class.isin(BEGIN_STARTED, BEGIN_COMPLETED), F.col("event_ts"))
    )
    end_ts = F.max_by("event_ts", end_event_id)
    committed = F.max_by(event_class, end_event_id) == COMMIT_COMPLETED
    return (
        events.filter(F.isnotnull("transaction_id"))
        .select("session_id", "transaction_id", "event_id", "event_ts", "event_class")
        .distinct()
        .groupBy("session_id", "transaction_id")
        .agg(
            begin_ts.alias("begin_ts"),
            end_ts.alias("end_ts"),
            F.when(committed, "committed")
            .when(~committed, "rolled_back")
            .otherwise("open")
            .alias("outcome"),
            micros_between(begin_ts, end_ts).alias("elapsed_us"),
            F.count_if(event_class.isin(CALL_COMPLETED, BATCH_COMPLETED)).alias(
                "calls"
            ),
            F.count_if(event_class == SAVEPOINT_COMPLETED).alias("savepoints"),
        )
    )


def _count_session_changes_per_minute(events: DataFrame) -> DataFrame:
    """Count each minute's sessions ``opened``, ``net`` change and peak ``rise`` above its starting session count."""
    boundaries = F.array(
        F.struct(
            F.min("event_ts").alias("moment"),
            F.lit(1).alias("opened"),
            F.lit(0).alias("closed"),
        ),
        F.struct(
            F.max("event_ts").alias("moment"),
            F.lit(0).alias("opened"),
            F.lit(1).alias("closed"),
        ),
    )
    net_change = F.col("opened") - F.col("closed")
    # A session still counts as open at the timestamp of its last event.
    rise = F.sum(net_change).over(
        Window.partitionBy("database_name", "minute").orderBy("moment")
    ) + F.col("closed")
    return (
        events.groupBy("database_name", "session_id")
        .agg(boundaries.alias("ends"))
        .select("database_name", F.inline("ends"))
        .groupBy("database_name", "moment")
        .agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
        .withColumn("minute", period_number("moment", MINUTE))
        .withColumn("rise", rise)
        .groupBy("database_name", "minute")
        .agg(
            F.sum("opened").alias("opened"),
            F.sum(net_change).alias("net"),
            F.max("rise").alias("rise"),
        )
    )


def compute_session_concurrency(events: DataFrame, peak_hours: PeakHours) -> DataFrame:
    """Compute the number of open sessions and the peak concurrency per database and hour.

    A sweep line over session starts and ends runs within each minute, then across each hour's minutes, then across
    hours. Only the last step puts a whole database in one window partition, at one row per hour.
    """
    minute_window = Window.partitionBy("database_name", "hour").orderBy("minute")
    hour_window = Window.partitionBy("database_name").orderBy("hour")
    open_at_end = F.col("left_open")
    open_at_start = F.col("left_open") - F.col("net")
    is_gap_hour = F.col("covered_hour") > F.col("hour")
    hour_start = period_from_number("covered_hour", HOUR)
    return (
        _count_session_changes_per_minute(events)
        .withColumn("hour", F.floor(F.col("minute") / (HOUR // MINUTE)))
        .withColumn(
            "rise", F.sum("net").over(minute_window) - F.col("net") + F.col("rise")
        )
        .groupBy("database_name", "hour")
        .agg(
            F.sum("opened").alias("opened"),
            F.sum("net").alias("net"),
            F.max("rise").alias("rise"),
        )
        .withColumns(
            {
                "left_open": F.sum("net").over(hour_window),
                "next_hour": F.lead("hour").over(hour_window),
            }
        )
        .withColumn(
            "until",
            F.when(open_at_end > 0, F.col("next_hour") - 1).otherwise(F.col("hour")),
        )
        .withColumn("covered_hour", F.explode(F.sequence("hour", "until")))
        .select(
            "database_name",
            hour_start.alias("hour_start"),
            peak_hours.cover(hour_start).alias("on_peak"),
            F.when(is_gap_hour, open_at_end)
            .otherwise(open_at_start + F.col("opened"))
            .alias("sessions"),
            F.when(is_gap_hour, open_at_end)
            .otherwise(open_at_start + F.col("rise"))
            .alias("peak_sessions"),
        )
    )


def sample_sessions(events: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Return the events of about ``fraction`` of the sessions. Sampling by session ID hash keeps sessions intact."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, not {fraction}")
    normalized_hash = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "session_id"), 11) / 2**53
    )
    return events.filter(normalized_hash < fraction).select(REPLAY_COLUMNS).distinct()
