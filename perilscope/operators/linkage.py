"""Link duplicate disaster records, and cluster states affected by the same disasters."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lag,
    max_by,
    struct,
    unix_date,
)

from perilscope.config import BUDGET_PROFILE, DAMAGE_COL, PAIR_KEYS
from perilscope.functions.building import quoted
from perilscope.functions.dates import start_date
from perilscope.functions.numbers import finite
from perilscope.operators.components import connected_components
from perilscope.operators.selection import hazard_label, tag_states
from perilscope.runtime import broadcast_if_small, materialize, stage

_MATCH_KEYS = (*PAIR_KEYS, "magnitude")


def find_duplicate_groups(
    events: DataFrame, states: DataFrame, max_days_apart: int = 2
) -> DataFrame:
    """Group event IDs that report the same hazard and magnitude in a shared state within `max_days_apart` days.

    To avoid pairwise comparison, reports are aggregated into one bucket per match key and day. Nearby
    buckets are sessionized into runs, and every ID in a run is linked to the run's minimum ID.
    """
    candidates = events.select(
        "event_id",
        "country",
        "location",
        hazard_label(BUDGET_PROFILE).alias("disaster_type"),
        finite(col("magnitude")).alias("magnitude"),
        unix_date(start_date()).alias("day"),
    ).where("disaster_type IS NOT NULL AND magnitude IS NOT NULL AND day IS NOT NULL")
    bucket_keys = [*_MATCH_KEYS, "day"]
    reports = stage(
        tag_states(candidates, states)
        .withColumn("state", explode("matched_states"))
        .select("event_id", *bucket_keys)
    )

    match_window = Window.partitionBy(*_MATCH_KEYS).orderBy("day")
    run_window = Window.partitionBy(*_MATCH_KEYS, "run")
    buckets = materialize(
        reports.groupBy(*bucket_keys)
        .agg(
            expr("min(event_id) AS first_id"),
            expr("min(event_id) < max(event_id) AS crowded"),
        )
        .withColumn(
            "after_gap", col("day") - lag("day").over(match_window) > max_days_apart
        )
        .withColumn("run", count_if("after_gap").over(match_window))
        .withColumn("hub", F.min("first_id").over(run_window))
        .where("crowded OR hub != first_id")
    )
    multi_id_edges = reports.join(
        broadcast_if_small(buckets.where("crowded")), bucket_keys
    ).select("event_id", "hub")
    edges = multi_id_edges.union(buckets.where("NOT crowded").select("first_id", "hub"))
    return connected_components(edges).toDF("event_id", "group_id", "group_size")


def deduplicate_disasters(
    selected_events: DataFrame, duplicate_groups: DataFrame
) -> DataFrame:
    """Keep one selected event per group from `find_duplicate_groups`, and one per ungrouped ID.

    Deduplicating after cleaning avoids dropping a disaster whose first report was invalid.
    The lowest ID in each group is kept, with ties broken by latest entry, then highest damage.
    """
    with_group_ids = selected_events.join(
        broadcast_if_small(stage(duplicate_groups.select("event_id", "group_id"))),
        "event_id",
        "left",
    )
    precedence = struct(
        bitwise_not("event_id"), "entered_at", DAMAGE_COL, "start_year", *PAIR_KEYS
    )
    canonical_event = max_by(
        struct(*map(quoted, selected_events.columns)), precedence
    ).alias("event")
    return (
        with_group_ids.groupBy(coalesce("group_id", "event_id"))
        .agg(canonical_event)
        .select("event.*")
    )


def _count_cooccurrences(state_sets: DataFrame, block_size: int = 1_000) -> DataFrame:
    """Count the events that mention each `state` and `partner` together.

    Each block of sets is encoded as an indicator matrix and multiplied by its transpose, which avoids
    exploding the sets into pairs.
    """

    def count_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in (
            batch[offset : offset + block_size]
            for batch in batches
            for offset in range(0, len(batch), block_size)
        ):
            state_names, state_indices = np.unique(
                np.concatenate(block.matched_states.tolist()), return_inverse=True
            )
            indicator_matrix = np.zeros((len(block), len(state_names)))
            indicator_matrix[
                np.repeat(np.arange(len(block)), block.matched_states.map(len)),
                state_indices,
            ] = 1
            counts = np.triu(
                (indicator_matrix.T * block.events.to_numpy()) @ indicator_matrix, k=1
            ).astype("int64")
            row_idx, col_idx = counts.nonzero()
            yield pd.DataFrame(
                {
                    "state": state_names[row_idx],
                    "partner": state_names[col_idx],
                    "events": counts[row_idx, col_idx],
                }
            )

    partial_counts = state_sets.where("size(matched_states) > 1").mapInPandas(
        count_pairs, "state string, partner string, events long"
    )
    return partial_counts.groupBy("state", "partner").agg(
        F.sum("events").alias("together")
    )


def find_shared_risk_regions(
    selected_events: DataFrame, min_events: int = 2, min_percent: float = 1.0
) -> DataFrame:
    """Cluster states into regions by their co-occurrence in events.

    Two states are linked if at least `min_events` events mention both and the Jaccard similarity of their
    events is at least `min_percent` percent. Events are first aggregated by their distinct sets of states.
    """
    state_sets = materialize(
        selected_events.groupBy("matched_states").agg(count("*").alias("events"))
    )
    exploded_states = state_sets.selectExpr(
        "events", "explode(matched_states) AS state"
    )
    state_counts = exploded_states.groupBy("state").agg(F.sum("events").alias("named"))
    edges = materialize(
        _count_cooccurrences(state_sets)
        .where(col("together") >= min_events)
        .join(state_counts, "state")
        .join(state_counts.toDF("partner", "partner_named"), "partner")
        .where(f"together * 100 >= {min_percent} * (named + partner_named - together)")
        .select("state", "partner")
    )
    degrees = (
        edges.selectExpr("explode(array(state, partner)) AS state", "1 AS links")
        .unionByName(exploded_states.selectExpr("state", "0 AS links"))
        .groupBy("state")
        .agg(F.sum("links").alias("link_count"))
    )
    return degrees.join(
        connected_components(edges), expr("node = state"), "left"
    ).selectExpr(
        "state",
        "coalesce(component, state) AS region_name",
        "coalesce(size, 1) AS region_size",
        "link_count",
    )
