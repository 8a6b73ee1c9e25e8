"""Streaming sessionization that handles arbitrarily late posts.

Spark finalizes session windows once the watermark passes them. This module uses the output table
as state instead: each batch merges its posts with the stored sessions that are close in time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, floor, lit, when
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import TimestampNTZType

from postweir.catalog import job
from postweir.functions.times import epoch_to_timestamp
from postweir.operators.pruning import covering_ranges
from postweir.operators.views import captures_with_valid_time
from postweir.schema import COUNT, TEXT, struct_of
from postweir.sources.scratch import materialize_with_metric, output_folder
from postweir.sources.versioned import DELETED_COLUMN, VersionedTable
from postweir.streaming.replay import StreamReplay
from postweir.streaming.state import deduplicate_stream, upsert_batches

SESSION_GAP_SECONDS = 30 * 60
SESSION_SCHEMA = struct_of(
    user_id=TEXT,
    session_start=TimestampNTZType(),
    session_end=TimestampNTZType(),
    posts=COUNT,
)


def get_or_create_sessions_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the sessions table at ``path``, creating an empty one if it does not exist."""
    table = VersionedTable(
        spark, path, ["user_id", "session_start"], sort_by=["session_start"]
    )
    table.create_if_missing(SESSION_SCHEMA)
    return table


def track_sessions(
    captures: DataFrame, sessions: VersionedTable, gap: int = SESSION_GAP_SECONDS
) -> DataStreamWriter:
    """Upsert each account's posting sessions, splitting at gaps of more than ``gap`` seconds."""
    events = captures_with_valid_time(
        captures, user_id="user.id_str", id_str="id_str"
    ).dropna()
    new_events = deduplicate_stream(events, events.columns)
    return upsert_batches(
        new_events,
        sessions,
        lambda batch_df: compute_session_changes(batch_df, sessions, gap),
    )


def compute_session_changes(
    events: DataFrame, sessions: VersionedTable, gap: int
) -> DataFrame:
    """Return new and extended sessions, plus tombstones for stored sessions merged into them."""
    # Posts in the same gap-sized time slot share a session. Pre-aggregating by slot bounds each
    # account's rows per day in the window functions below, regardless of how much it posts.
    slots, slot_bounds = materialize_with_metric(
        events.groupBy("user_id", floor(col("posted") / gap).alias("slot")).agg(
            epoch_to_timestamp(F.min("posted")).alias("session_start"),
            epoch_to_timestamp(F.max("posted")).alias("session_end"),
            count("*").alias("posts"),
        ),
        expr("struct(min(slot), max(slot))"),
    )
    is_near = _is_near_slots(covering_ranges(slots, "slot", *slot_bounds), gap)
    stored_sessions = sessions.read(
        matching=slots.select("user_id").distinct(), where=is_near
    )
    new_sessions = slots.selectExpr(*SESSION_SCHEMA.names, "true AS is_new")
    intervals = new_sessions.unionByName(
        stored_sessions.selectExpr("*", "false AS is_new")
    )

    user_window = Window.partitionBy("user_id").orderBy("session_start", "is_new")
    prev_max_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    within_gap = col("session_start") <= prev_max_end + expr(f"INTERVAL {gap} SECONDS")
    merged_sessions = (
        intervals.withColumn(
            "opens", when(within_gap, None).otherwise(col("session_start"))
        )
        .withColumn("start", F.max("opens").over(user_window))
        .groupBy("user_id", "start")
        .agg(
            F.max("session_end").alias("session_end"),
            F.sum("posts").alias("posts"),
            expr("any(is_new) AS changed"),
            expr(
                "collect_list(session_start) FILTER (WHERE NOT is_new) AS stored_starts"
            ),
        )
    )
    # Upsert each changed session by its start time and delete any other keys merged into it.
    return (
        merged_sessions.filter("changed")
        .withColumn(
            "session_start", expr("explode(array_union(stored_starts, array(start)))")
        )
        .selectExpr(
            *SESSION_SCHEMA.names, f"session_start != start AS {DELETED_COLUMN}"
        )
    )


def _is_near_slots(slot_ranges: list[tuple[int, int]], gap: int) -> Column:
    """Check if a session is within ``gap`` seconds of the slots. Stays true if it is extended."""
    is_near = lit(False)
    for first, last in slot_ranges:
        start, end = (
            epoch_to_timestamp(lit(slot * gap).cast("long"))
            for slot in (first - 1, last + 2)
        )
        is_near |= (col("session_end") >= start) & (col("session_start") <= end)
    return is_near


@job
def stream_posting_sessions(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Update each account's posting sessions as captures arrive.

    A gap of more than 30 minutes ends a session, and a late post can merge two sessions. Returns
    one row per session.
    """
    sessions = get_or_create_sessions_table(
        spark, f"{output_folder(spark, out)}/posting_sessions"
    )
    fields = ("capture_id", "id_str", "created_at", "user.id_str")
    replay = StreamReplay(spark, data_dir, sessions.path)
    replay.run(track_sessions(replay.stream("captures", fields), sessions))
    return sessions.read()
