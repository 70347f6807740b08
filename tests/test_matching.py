"""Compare name matching with a brute-force reference, using a small alphabet so that names often overlap."""

import random
import re
from collections import Counter

import pytest

from perilscope.operators import matching
from perilscope.operators.locations import find_misspelled_states, resolve_by_gazetteer
from perilscope.operators.selection import tag_states
from perilscope.sources.schemas import EVENTS_SCHEMA, PLACES_SCHEMA, STATES_SCHEMA
from tests.support import assert_same_rows, event, make_df, state

ALPHABET = "aaabbAé É.(\\[^-&1\n𝒜"


def random_text(rng, min_length, max_length):
    return "".join(rng.choices(ALPHABET, k=rng.randint(min_length, max_length)))


def random_events(rng):
    texts = [
        None,
        "",
        *(random_text(rng, 1, 25) for _ in range(300)),
        random_text(rng, 3000, 3000),
    ]
    countries = ["India", "India", "Nepal", "india", None]
    return [
        event(event_id, location=text, country=rng.choice(countries))
        for event_id, text in enumerate(texts)
    ]


@pytest.fixture(params=["pattern", "join"])
def strategy(request, monkeypatch):
    if request.param == "join":
        monkeypatch.setattr(matching, "MAX_INLINE_NAMES", 3)


@pytest.mark.usefixtures("strategy")
@pytest.mark.parametrize("shortest_name", [0, 2])
def test_tag_states_returns_substring_matches_in_priority_order(spark, shortest_name):
    rng = random.Random(shortest_name)
    names = sorted({random_text(rng, shortest_name, 4) for _ in range(120)})
    state_rows = [
        state(name, rng.randrange(50), rng.choice(["India", "Nepal"])) for name in names
    ]
    events = random_events(rng)

    def match_states(row):
        candidates = (
            entry
            for entry in state_rows
            if entry["country"] == row["country"] and row["location"] is not None
        )
        matches = (
            entry
            for entry in candidates
            if entry["state"].lower() in row["location"].lower()
        )
        return [
            entry["state"]
            for entry in sorted(matches, key=lambda entry: entry["match_priority"])
        ]

    tagged_df = tag_states(
        make_df(spark, EVENTS_SCHEMA, events), make_df(spark, STATES_SCHEMA, state_rows)
    )
    assert tagged_df.columns == [*EVENTS_SCHEMA.names, "matched_states"]
    assert_same_rows(
        tagged_df.select("event_id", "matched_states"),
        [(row["event_id"], match_states(row)) for row in events],
    )


def test_empty_states_table_matches_nothing(spark):
    tagged_df = tag_states(
        make_df(spark, EVENTS_SCHEMA, [event(1)]), make_df(spark, STATES_SCHEMA, [])
    )
    assert tagged_df.first().matched_states == []


@pytest.mark.usefixtures("strategy")
def test_gazetteer_resolves_state_with_most_whole_word_matches(spark):
    rng = random.Random(7)
    state_rows = [
        state("North", 2),
        state("South", 1),
        state("West", 3),
        state("Hills", 0, "Nepal"),
    ]
    state_names = [entry["state"] for entry in state_rows] + ["Unlisted"]
    places = [
        {"place_name": random_text(rng, 0, 3), "state": rng.choice(state_names)}
        for _ in range(150)
    ]
    events = [row for row in random_events(rng) if row["location"] is not None]

    def resolve_state(row):
        candidates = []
        for entry in (
            entry for entry in state_rows if entry["country"] == row["country"]
        ):
            place_names = {
                place["place_name"].lower()
                for place in places
                if place["state"] == entry["state"]
            } - {""}
            patterns = (
                rf"(?<![^\W_]){re.escape(name)}(?![^\W_])" for name in place_names
            )
            if match_count := sum(
                bool(re.search(pattern, row["location"].lower()))
                for pattern in patterns
            ):
                candidates.append(
                    (match_count, -entry["match_priority"], entry["state"])
                )
        match_count, _, best_state = max(candidates, default=(0, 0, None))
        return row["event_id"], best_state, match_count, len(candidates)

    inputs = (
        make_df(spark, EVENTS_SCHEMA, events),
        make_df(spark, STATES_SCHEMA, state_rows),
        make_df(spark, PLACES_SCHEMA, places),
    )
    assert_same_rows(resolve_by_gazetteer(*inputs), map(resolve_state, events))


def is_one_edit_apart(first, second):
    shorter, longer = sorted([first, second], key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer, strict=True)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def test_find_misspelled_states_returns_all_phrases_at_edit_distance_one(spark):
    rng = random.Random(11)
    names = sorted({random_text(rng, 1, 6) for _ in range(80)})
    events = [row for row in random_events(rng) if row["location"] is not None]

    phrase_counts = Counter()
    for text in (
        row["location"].lower() for row in events if row["country"] == "India"
    ):
        words = list(re.finditer(r"[^\W\d_]+", text))
        spans = [
            (first.start(), last.end())
            for i, first in enumerate(words)
            for last in words[i : i + 3]
        ]
        phrase_counts.update({text[start:end] for start, end in spans})
    expected = [
        (phrase, name, phrase_counts[phrase])
        for phrase in phrase_counts
        for name in names
        if is_one_edit_apart(phrase, name.lower())
    ]

    misspellings_df = find_misspelled_states(
        make_df(spark, EVENTS_SCHEMA, events),
        make_df(spark, STATES_SCHEMA, list(map(state, names))),
    )
    assert len(expected) > 100
    assert_same_rows(misspellings_df, expected)
