"""Gap-based sessionization and ordered funnel matching, without shuffling a hot key's events to a single task.

Time is bucketed into slots too short to contain a session gap, and each task pre-aggregates its events per key and
slot. Only those summaries are sorted by key, and their number is bounded: 48 per key and day for a 30-minute gap.

Each slot maps the funnel depth before it to the depth after it. This mapping is stored as a small transition table,
and a session's depth is computed by applying the transitions of its slots in order, starting from 0.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketloom.functions.dates import interval, time_bucket
from basketloom.operators.skew import build_skew_safe_lookup
from basketloom.sources.storage import stage


def sessionize(
    events: DataFrame, keys: Sequence[str], gap: timedelta, num_steps: int
) -> DataFrame:
    """Return one row per session: a run of a key's events in which consecutive events are at most `gap` apart.

    Events have `event_id`, the local time `ts`, and `step`, from 1 to `num_steps` or null. A null key is treated like
    any other, and events without a timestamp are dropped. Row order and duplicate rows do not affect the output:

    - the `keys`, `started_at` and `ended_at`;
    - `event_count`, the number of distinct event IDs;
    - `depth`, the number of funnel steps completed in order, where equal timestamps count as in order;
    - `first_seen`, the timestamp of each step's first event, whether in order or not.
    """
    if gap <= timedelta(0):
        raise ValueError("the gap between sessions must be positive")
    bucketed_events = events.filter("ts IS NOT NULL").select(
        F.struct(*keys).alias("owner"),
        time_bucket("ts", gap).alias("slot"),
        "ts",
        "step",
        "event_id",
    )
    slots = stage(
        _with_session_start(_slot_summaries(bucketed_events, num_steps), gap),
        "session-slots",
    ).rows

    session_keys = ["owner", "started_at"]
    sorted_transitions = (
        "sort_array(collect_list(if(moves IS NULL, NULL, struct(slot, moves))))"
    )
    summaries = build_skew_safe_lookup(
        slots,
        session_keys,
        F.max("last_ts").alias("ended_at"),
        F.expr(
            f"aggregate({sorted_transitions}, 0, (depth, next) -> next.moves[depth]) AS depth"
        ),
        F.array(*(F.min(f"first_{step}") for step in range(1, num_steps + 1))).alias(
            "first_seen"
        ),
    )
    # An event ID may appear with several timestamps, so distinct IDs cannot be counted per slot.
    session_events = bucketed_events.join(
        slots.select("slot", *session_keys), ["owner", "slot"]
    )
    counts = build_skew_safe_lookup(
        session_events, session_keys, F.count_distinct("event_id").alias("event_count")
    )
    sessions = summaries.join(counts, session_keys)
    return sessions.select(
        "owner.*", "started_at", "ended_at", "event_count", "depth", "first_seen"
    )


def _slot_summaries(bucketed_events: DataFrame, num_steps: int) -> DataFrame:
    """Aggregate events per key and slot, collecting only one entry per distinct timestamp and step."""
    slots = build_skew_safe_lookup(
        bucketed_events,
        ["owner", "slot"],
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.expr(
            "sort_array(collect_set(if(step IS NULL, NULL, struct(ts, step)))) AS taken"
        ),
        *(
            F.expr(f"min(if(step = {step}, ts, NULL)) AS first_{step}")
            for step in range(1, num_steps + 1)
        ),
    )
    depth_after = "aggregate(taken, before, (depth, next) -> if(next.step = depth + 1, depth + 1, depth))"
    transitions = f"if(size(taken) > 0, transform(sequence(0, {num_steps}), before -> {depth_after}), NULL) AS moves"
    return slots.selectExpr("* EXCEPT (taken)", transitions)


def _with_session_start(slots: DataFrame, gap: timedelta) -> DataFrame:
    window = Window.partitionBy("owner").orderBy("slot")
    is_same_session = F.col("first_ts") - F.lag("last_ts").over(window) <= interval(gap)
    with_starts = slots.withColumn(
        "started_at", F.when(is_same_session, None).otherwise(F.col("first_ts"))
    )
    return with_starts.withColumn("started_at", F.max("started_at").over(window))
