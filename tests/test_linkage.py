import random
from itertools import pairwise

import pytest

from perilscope.operators import components
from perilscope.operators.linkage import find_duplicate_groups, find_shared_risk_regions
from perilscope.sources.schemas import EVENTS_SCHEMA
from tests.support import assert_same_rows, event, make_df, session_settings, table


@pytest.mark.parametrize(
    "links_per_merge", [3, 10_000], ids=["rewired", "merged at once"]
)
def test_connected_components_handles_chains_stars_and_cycles(
    spark, monkeypatch, links_per_merge
):
    rng = random.Random(4)
    nodes = rng.sample(range(2**62, 2**62 + 1000), 260)
    chain = nodes[:100]
    star = nodes[100:200]
    cycle = nodes[200:259]
    isolated_node = nodes[259]
    edges = [
        *pairwise(chain),
        *((max(star), node) for node in star),
        *pairwise(cycle + cycle),
        (isolated_node, isolated_node),
    ]

    monkeypatch.setattr(components, "BATCHES_PER_MERGE", 1)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": links_per_merge}
    ):
        components_df = components.connected_components(
            table(spark, "a bigint, b bigint", edges)
        )
    assert_same_rows(
        components_df,
        [
            (node, min(group), len(group))
            for group in (chain, star, cycle)
            for node in group
        ],
    )


def test_duplicates_are_linked_transitively_by_date_state_and_id(spark, states):
    def make_report(event_id, day, location="Assam", magnitude=5.0, **overrides):
        return event(
            event_id,
            location=location,
            start_month=2,
            start_day=day,
            magnitude=magnitude,
            **overrides,
        )

    linked = [
        make_report(9, 1),
        make_report(8, 3, hazard=" FLOOD"),
        make_report(7, 5, "Assam, Odisha"),
        make_report(6, 7, "Odisha"),
    ]
    linked += [
        make_report(6, 20, magnitude=0.0),
        *(make_report(event_id, 20, magnitude=-0.0) for event_id in (3, 4, 5)),
    ]
    unlinked = [
        make_report(20, 8),
        make_report(20, 8),
        make_report(21, 1, magnitude=5.1),
        make_report(22, 1, hazard="Storm"),
    ]
    unlinked += [
        make_report(23, 30),
        make_report(24, 30),
        *(make_report(event_id, 1, magnitude=float("nan")) for event_id in (25, 26)),
    ]
    groups_df = find_duplicate_groups(
        make_df(spark, EVENTS_SCHEMA, linked + unlinked), states
    )
    assert_same_rows(groups_df, [(event_id, 3, 7) for event_id in range(3, 10)])


def test_risk_regions_require_two_shared_events_and_one_percent_overlap(spark):
    event_counts = {
        "AB": 1,
        "BA": 1,
        "BC": 2,
        "C": 196,
        "DE": 1,
        "FG": 2,
        "G": 199,
        "XYZ": 2,
    }
    events_df = table(
        spark,
        "matched_states array<string>",
        [(list(key),) for key in event_counts for _ in range(event_counts[key])],
    )
    expected = [("A", "A", 3, 1), ("B", "A", 3, 2), ("C", "A", 3, 1)]
    expected += [(name, name, 1, 0) for name in "DEFG"] + [
        (name, "X", 3, 2) for name in "XYZ"
    ]
    assert_same_rows(find_shared_risk_regions(events_df), expected)
