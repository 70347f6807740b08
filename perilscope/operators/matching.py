"""Match free text against a lookup table of names."""

from collections import defaultdict

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    contains,
    explode,
    expr,
    flatten,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    rlike,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from perilscope.functions.building import with_pushdown_barrier, nested_literal, quoted
from perilscope.functions.patterns import WORD_CHARACTERS, build_longest_match_pattern
from perilscope.runtime import lookup_join, stage

# A lookup table within both limits is sent to the executors as literals in the query plan.
MAX_INLINE_NAMES = 10_000
MAX_INLINE_CHARACTERS = 250_000

_MAX_PREFIX_LENGTH = 6


def find_mentions(
    df: DataFrame,
    text: Column,
    name_lookup: DataFrame,
    whole_words: bool = False,
    into: str = "mentions",
) -> DataFrame:
    """Add a column with the sorted, distinct entries whose name occurs in `text`, ignoring case.

    A small lookup table is compiled into a single regex and matched without a shuffle. A larger one
    is joined to the distinct texts, with the same result.

    Args:
        df: Input rows with a `country` column. Only names from exactly that country match.
        text: The text to search; null yields no matches.
        name_lookup: Rows of `country`, `name` and the `entry` struct to return for a match.
        whole_words: Require that no letter or digit immediately precedes or follows the name.
        into: The name of the output column.
    """
    entry_type = name_lookup.schema["entry"].dataType.simpleString()
    name_lookup = name_lookup.selectExpr("country", "lower(name) AS name", "entry")
    text = concat(lit(" "), lower(text)) if whole_words else lower(text)

    name_rows = name_lookup.limit(MAX_INLINE_NAMES + 1).collect()
    total_characters = sum(len(row.name) for row in name_rows)
    if len(name_rows) <= MAX_INLINE_NAMES and total_characters <= MAX_INLINE_CHARACTERS:
        with_matches = _match_by_pattern(df, text, name_rows, entry_type, whole_words)
    else:
        with_matches = _match_by_join(df, text, name_lookup, whole_words)
    return with_matches.selectExpr(
        "* EXCEPT (_found)", f"coalesce(_found, array()) AS {into}"
    )


def _match_by_pattern(
    df: DataFrame,
    text: Column,
    name_rows: list[Row],
    entry_type: str,
    whole_words: bool,
) -> DataFrame:
    pattern = build_longest_match_pattern([row.name for row in name_rows], whole_words)
    index = nested_literal(
        _build_match_index(name_rows, whole_words),
        f"map<string, map<string, map<string, array<{entry_type}>>>>",
    )

    def look_up_entries(matched_name: Column) -> Column:
        return coalesce(
            index[substring(matched_name, 1, 1)][matched_name][col("country")], array()
        )

    # Most texts have a single match, whose entries are already sorted and distinct.
    merged_entries = flatten(transform("_hits", look_up_entries))
    mentions = when(expr("size(_hits) = 1"), look_up_entries(expr("_hits[0]"))).when(
        expr("size(_hits) > 1"), sort_array(array_distinct(merged_entries))
    )
    matched_names = with_pushdown_barrier(regexp_extract_all(text, lit(pattern), 1))
    return (
        df.withColumn("_hits", matched_names)
        .withColumn("_found", mentions)
        .drop("_hits")
    )


def _build_match_index(name_rows: list[Row], whole_words: bool) -> dict:
    """Build a nested map from first character, name and country to the sorted entries for a match.

    The regex returns only the longest name at each position, so a match also includes the names that
    are its prefixes. Spark map lookups are linear scans; bucketing by first character keeps them short.
    """
    entries_by_name = defaultdict(set)
    for row in name_rows:
        entries_by_name[row.name].add((row.country, row.entry))

    index = defaultdict(lambda: defaultdict(lambda: defaultdict(list)))
    for name in entries_by_name:
        matched_entries = set(entries_by_name[name])
        for prefix_length, next_char in enumerate(name):
            if not (whole_words and (next_char.isalpha() or next_char.isdecimal())):
                matched_entries.update(entries_by_name.get(name[:prefix_length], ()))
        for country, entry in sorted(matched_entries):
            index[name[:1]][name][country].append(entry.asDict())
    return index


def _match_by_join(
    df: DataFrame, text: Column, name_lookup: DataFrame, whole_words: bool
) -> DataFrame:
    """Join each distinct text's character n-grams to name prefixes, then verify the candidate matches."""
    prefix_length = min(
        _MAX_PREFIX_LENGTH, name_lookup.agg(F.min(length("name"))).first()[0]
    )
    columns = [quoted(name) for name in df.columns]
    df = df.withColumn("_searched", text)
    ngrams = expr(
        f"array_distinct(transform(sequence(1, greatest(length(_searched) - {prefix_length} + 1, 1)), "
        f"start -> substring(_searched, start, {prefix_length})))"
    )
    is_match = contains("_searched", "name")
    if whole_words:
        escaped_name = regexp_replace("name", r"\p{Punct}", r"\\$0")
        whole_word_pattern = concat(
            lit(f"[^{WORD_CHARACTERS}]"), escaped_name, lit(f"(?![{WORD_CHARACTERS}])")
        )
        is_match &= rlike("_searched", whole_word_pattern)
    matches = (
        df.select("country", "_searched")
        .distinct()
        .withColumn("anchor", explode(ngrams))
        .join(
            name_lookup.withColumn("anchor", substring("name", 1, prefix_length)),
            ["country", "anchor"],
        )
        .filter(is_match)
        .groupBy("country", "_searched")
        .agg(sort_array(collect_set("entry")).alias("_found"))
    )
    join_key = struct("country", "_searched").alias("_key")
    matches = stage(matches.select(join_key, "_found"))
    return lookup_join(
        df.select("*", join_key), matches, "_key", struct(*columns), "left"
    ).select(*columns, "_found")
