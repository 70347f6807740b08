"""Event revisions: inserts, updates and deletes against the event log."""

from pyspark.sql import DataFrame

from perilscope.operators.ranking import latest_per_key


def latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision for each event, breaking ties by the highest `revision_id`."""
    return latest_per_key(revisions, "event_id", ["revised_at", "revision_id"])


def apply_revisions(events: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return the event log with the latest upserts and deletes applied, without writing it."""
    upserts = (
        latest_revisions(revisions)
        .filter("change_kind != 'delete'")
        .select(events.columns)
    )
    return upserts.unionByName(events.join(revisions, "event_id", "left_anti"))
