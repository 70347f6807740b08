"""Diagnose locations that match no listed state, and resolve them where possible."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    count,
    explode,
    lit,
    lower,
    regexp_extract_all,
)

from perilscope.operators.matching import find_mentions
from perilscope.runtime import broadcast_if_small, materialize, stage


def resolve_by_gazetteer(
    unmatched_events: DataFrame, states: DataFrame, places: DataFrame
) -> DataFrame:
    """Assign each event the state with the most gazetteer matches in its location, breaking ties by priority."""
    name_lookup = (
        places.filter("place_name != ''")
        .join(states, "state")
        .selectExpr(
            "country",
            "place_name AS name",
            "struct(match_priority, state, lower(place_name) AS name) AS entry",
        )
    )
    best_match_sql = """
        array_min(transform(mentions, mention -> struct(
            size(array_remove(votes, mention.state)) AS other_votes, mention.match_priority, mention.state
        )))
    """
    return (
        find_mentions(unmatched_events, col("location"), name_lookup, whole_words=True)
        .selectExpr("event_id", "mentions", "mentions.state AS votes")
        .selectExpr("event_id", "votes", f"{best_match_sql} AS best")
        .selectExpr(
            "event_id",
            "best.state AS resolved_state",
            "coalesce(size(votes) - best.other_votes, 0) AS matched_names",
            "size(array_distinct(votes)) AS candidate_states",
        )
    )


def _split_halves_sql(text: str, lengths: list[str]) -> str:
    """Build a SQL generator that emits the prefix and suffix halves of `text` for each candidate length."""
    stack_args = ", ".join(
        f"{length}, true, left({text}, int(({length}) DIV 2)), "
        f"{length}, false, right({text}, int(({length} + 1) DIV 2))"
        for length in lengths
    )
    return f"stack({2 * len(lengths)}, {stack_args}) AS (name_length, is_opening, half)"


def fuzzy_match_states(phrases: DataFrame, states: DataFrame) -> DataFrame:
    """Match distinct rows of `country` and lower-case `phrase` to each `state` at Levenshtein distance 1.

    A single edit leaves one half of a name unchanged, so candidates come from an equi-join on halves.
    """
    name_halves = states.selectExpr(
        "country", "state", "lower(state) AS name"
    ).selectExpr("*", _split_halves_sql("name", ["length(name)"]))
    candidate_lengths = [f"length(phrase) + {delta}" for delta in (-1, 0, 1)]
    return (
        phrases.selectExpr("*", _split_halves_sql("phrase", candidate_lengths))
        .join(name_halves, ["country", "name_length", "is_opening", "half"])
        .filter("levenshtein(phrase, name) = 1")
        .select(*phrases.columns, "state")
        .distinct()
    )


def find_misspelled_states(
    unmatched_events: DataFrame, states: DataFrame, max_words: int = 3
) -> DataFrame:
    """Count the events whose location contains a phrase at edit distance 1 from a state name."""
    ngram_arrays = (
        regexp_extract_all(
            "text",
            lit(rf"(?=(\p{{L}}++(?:\P{{L}}++\p{{L}}++){{{extra_words}}}))\p{{L}}++"),
            1,
        )
        for extra_words in range(max_words)
    )
    phrase_counts = (
        unmatched_events.groupBy("country", lower("location").alias("text"))
        .agg(count("*").alias("events"))
        .withColumn("phrase", explode(array_distinct(concat(*ngram_arrays))))
        .groupBy("country", "phrase")
        .agg(F.sum("events").alias("event_count"))
    )
    return fuzzy_match_states(phrase_counts, states).select(
        "phrase", "state", "event_count"
    )


def find_frequent_locations(
    unmatched_events: DataFrame, inverse_support: int = 200
) -> DataFrame:
    """Return the lower-cased locations that occur in at least `1 / inverse_support` of the events.

    A bounded-size frequent-items sketch finds a superset of them. Only those candidates are counted exactly.
    """
    locations = stage(unmatched_events.select(lower("location").alias("location_text")))
    candidates = locations.freqItems(
        locations.columns, support=0.5 / inverse_support
    ).toDF("found")
    candidates = materialize(candidates.selectExpr("explode(found) AS location_text"))
    candidate_rows = locations.join(
        broadcast_if_small(candidates), "location_text", "left_semi"
    )
    counts = candidate_rows.groupBy("location_text").agg(
        count("*").alias("approx_count")
    )
    total_rows = lit(locations.count()).cast("long")
    return counts.withColumn("unmatched_rows", total_rows).filter(
        f"approx_count * {inverse_support} >= unmatched_rows"
    )
