"""Test splitting large CSV files into records across multiple tasks, using synthetic edge-case data."""

import csv
import random

import pytest

from perilscope.sources.csv_exports import EXPORT_COLUMNS
from perilscope.sources.csv_records import read_records
from perilscope.sources.tables import read_events
from tests.support import assert_same_rows, session_settings

HEADER_COLUMNS = ["event_id", "note", *EXPORT_COLUMNS]
SMALL_PARTITION_CONF = {
    "spark.sql.files.maxPartitionBytes": 2000,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 17,
}


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_preserves_quoted_newlines_across_file_splits(spark, tmp_path, line_end):
    rng = random.Random(1)
    path = tmp_path / "events.csv"
    tokens = ["\n", "\n", '"', ",", "\r\n", "Assam", "é", " ", "\\"]
    notes = ["".join(rng.choices(tokens, k=rng.randint(1, 12))) for _ in range(500)] + [
        "a line\n" * 1000
    ]
    with path.open("w", newline="", encoding="utf-8-sig") as file:
        writer = csv.writer(file, lineterminator=line_end)
        writer.writerows(
            [
                HEADER_COLUMNS,
                *([event_id, note, "India"] for event_id, note in enumerate(notes)),
            ]
        )
        file.write(
            line_end.join(
                ["", '900,5" of rain,India', '901,hail of 2",India', '902,"last"']
            )
        )

    with session_settings(spark, SMALL_PARTITION_CONF):
        assert (
            read_records(spark, str(path)).select("place.offset").distinct().count() > 5
        )
        events = (
            read_events(spark, str(path))
            .select("event_id", "note", "country")
            .collect()
        )
    edge_case_rows = [
        (900, '5" of rain', "India"),
        (901, 'hail of 2"', "India"),
        (902, "last", None),
    ]
    assert_same_rows(
        events,
        [
            *((event_id, note, "India") for event_id, note in enumerate(notes)),
            *edge_case_rows,
        ],
    )


def test_skips_header_in_each_file_and_rejects_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text(",".join(HEADER_COLUMNS) + "\n1,one")
    (tmp_path / "b.csv").write_text('"' + '","'.join(HEADER_COLUMNS) + '"\n2,two\n')
    assert_same_rows(
        read_events(spark, f"{tmp_path}/*.csv").select("event_id", "note"),
        [(1, "one"), (2, "two")],
    )
    (tmp_path / "c.csv").write_text(",".join(reversed(HEADER_COLUMNS)))
    with pytest.raises(ValueError, match="different headers"):
        read_events(spark, f"{tmp_path}/*.csv")
