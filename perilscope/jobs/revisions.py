"""Keep a stored event log up to date by merging inserts, updates and deletes into it."""

from pyspark.sql import DataFrame, SparkSession

from perilscope.operators.revisions import latest_revisions
from perilscope.sources.schemas import EVENTS_SCHEMA, REVISIONS_SCHEMA
from perilscope.sources.versioned import VersionedTable


class EventLog:
    """An event table that tracks the latest revision applied to each event.

    Deleted events are kept as tombstones, so a late-arriving older revision cannot restore them.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = VersionedTable(
            spark, path, REVISIONS_SCHEMA, keys=("event_id",), compact_after=100
        )

    def load(self, events_df: DataFrame) -> None:
        """Initialize the log from unrevised events."""
        self.table.replace(events_df.to(REVISIONS_SCHEMA), "load")

    def merge(self, revisions_df: DataFrame) -> None:
        """Upsert a batch. Only revisions newer than the stored one apply, so batch order does not matter."""
        stored_df = (
            self.table.read()
            .filter("revision_id IS NOT NULL")
            .selectExpr("event_id", "struct(revised_at, revision_id) AS stored")
        )
        incoming_df = latest_revisions(revisions_df).join(stored_df, "event_id", "left")
        self.table.upsert(
            incoming_df.filter(
                "stored IS NULL OR struct(revised_at, revision_id) > stored"
            ),
            "merge",
        )

    def read(self) -> DataFrame:
        """Return the non-deleted events, each with its latest `revision_id`, if any."""
        active_df = self.table.read().filter("change_kind IS DISTINCT FROM 'delete'")
        return active_df.select(*EVENTS_SCHEMA.names, "revision_id")
