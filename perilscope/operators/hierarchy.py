"""Parse free-text locations into district and state entries.

A location is a sequence of clauses such as `A, B districts (S province)`: a list of places,
optionally followed by a second list in parentheses. Keywords and parentheses determine each place's
administrative level, so districts missing from the gazetteer are still detected. Ambiguous names
are classified by how they are used in the rest of the event log.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    btrim,
    coalesce,
    col,
    count_if,
    expr,
    lit,
    lower,
    max_by,
    md5,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    row_number,
    size,
    split,
    struct,
    to_json,
    translate,
    unhex,
    when,
)

from perilscope.functions.building import quoted
from perilscope.operators.locations import fuzzy_match_states
from perilscope.operators.matching import find_mentions
from perilscope.runtime import (
    broadcast_if_small,
    repartition_for_compute,
    lookup_join,
    materialize,
    stage,
)

# Keywords that give the administrative level of the preceding places.
DISTRICT_KEYWORDS = ("districts", "district")
STATE_KEYWORDS = ("provinces", "province", "states", "state")

# Words that mark a place as too vague or too small to be a district, unless it is in the gazetteer.
VAGUE_LOCATION_WORDS = (
    "all area areas border camp countrywide entire many multiple nationwide offshore other others parts region "
    "regions several some statewide unknown unspecified various village villages ward whole widespread"
).split()

# A name that appears under more states than this is not inferred to be a district.
MAX_PARENT_STATES = 3

# Location delimiters, and the control characters that mask them inside known names during splitting.
_DELIMITERS = " ,;()/&."
_DELIMITER_PLACEHOLDERS = "\x01\x02\x03\x04\x05\x06\x07\x08"

_LEVEL_KEYWORD_PATTERN = (
    rf"(?<![^ ])({'|'.join(DISTRICT_KEYWORDS + STATE_KEYWORDS)})(?![^ ,/&.])"
)
_CLAUSE_PATTERN = r"[^;()]*\([^;()]*\)?|[^;()]+"
_PLACE_LIST_PATTERN = rf".+?(?:{_LEVEL_KEYWORD_PATTERN}|$)"
_PLACE_SEPARATOR_PATTERN = r"[,/&]|(?<![^ ])and(?![^ ])"
_VAGUE_LOCATION_PATTERN = (
    rf"[0-9]|(?<![^ ])(?:{'|'.join(VAGUE_LOCATION_WORDS)})(?![^ ])"
)

# Entries are keyed by a hash of country and location rather than the full text.
_LOCATION_COLUMN = "_location"


def _build_name_lookup(states: DataFrame, places: DataFrame) -> DataFrame:
    state_names = states.selectExpr(
        "state", "state AS place_name", "'state' AS place_kind"
    )
    return (
        state_names.unionByName(places.select(state_names.columns))
        .join(states, "state")
        .selectExpr(
            "country",
            "place_name AS name",
            "struct(match_priority, state, place_kind AS kind, lower(place_name) AS name) AS entry",
        )
    )


def _split_places(locations: DataFrame) -> DataFrame:
    """Explode each `text` into one row per `place`, with its clause, side of the parenthesis and `kind_word`."""

    def mask_delimiters(text: Column, mention: Column) -> Column:
        return replace(
            text,
            mention["name"],
            translate(mention["name"], _DELIMITERS, _DELIMITER_PLACEHOLDERS),
        )

    def explode_matches(text: Column | str, pattern: str) -> Column:
        return posexplode(regexp_extract_all(text, lit(pattern), 0))

    places = split(
        regexp_replace("listing", _LEVEL_KEYWORD_PATTERN, ""), _PLACE_SEPARATOR_PATTERN
    )
    return (
        locations.select(
            "*",
            explode_matches(
                aggregate("mentions", "text", mask_delimiters), _CLAUSE_PATTERN
            ).alias("clause_no", "clause"),
        )
        .select("*", posexplode(split("clause", "[()]")).alias("side", "part"))
        .select(
            "*",
            explode_matches("part", _PLACE_LIST_PATTERN).alias("listing_no", "listing"),
        )
        .withColumn("kind_word", regexp_extract("listing", _LEVEL_KEYWORD_PATTERN, 1))
        .withColumn("listed_places", size(places))
        .select("*", posexplode(places).alias("place_no", "place"))
        .withColumn(
            "place",
            translate(btrim("place", lit(" .")), _DELIMITER_PLACEHOLDERS, _DELIMITERS),
        )
        .filter(col("place").rlike(r"\p{L}"))
    )


def _look_up_places(places: DataFrame) -> DataFrame:
    """Annotate each place with its best matches in the state list and the gazetteer."""

    def build_best_match_sql(condition: str, preference: str = "0") -> str:
        """Build SQL to pick the matching mention whose state agrees most with the location's other mentions."""
        return f"""
            array_min(transform(filter(mentions, known -> {condition}), known -> struct(
                {preference} AS preference,
                size(array_remove(mentions.state, known.state)) AS dissent,
                known AS known
            ))).known
        """

    place_contains_name = "contains(' ' || place || ' ', ' ' || known.name || ' ')"
    state_match_sql = build_best_match_sql(
        f"known.kind != 'district' AND {place_contains_name}",
        "struct(-length(known.name), known.kind != 'state')",
    )
    district_match_sql = build_best_match_sql(
        "known.kind = 'district' AND known.name = place"
    )
    return places.selectExpr(
        _LOCATION_COLUMN,
        "country",
        "struct(clause_no, side, listing_no, place_no) AS position",
        "place",
        f"kind_word IN {DISTRICT_KEYWORDS} AS called_district",
        f"kind_word IN {STATE_KEYWORDS} AS called_state",
        f"place RLIKE r'{_VAGUE_LOCATION_PATTERN}' AS is_vague",
        "kind_word = 'districts' AND listed_places = 1 AS describes_districts",
        f"{state_match_sql} AS as_state",
        f"{district_match_sql} AS as_district",
        "usual_state",
    )


def _with_matched_state(places: DataFrame, states: DataFrame) -> DataFrame:
    """Add `own_state` to places that match a listed state by its current, former or misspelled name."""
    unmatched = places.filter(
        "NOT called_district AND as_state IS NULL AND as_district IS NULL"
    )
    fuzzy_matches = materialize(
        fuzzy_match_states(
            unmatched.selectExpr("country", "place AS phrase").distinct(), states
        )
        .groupBy("country", col("phrase").alias("place"))
        .agg(F.min("state").alias("respelled"))
    )
    own_state_sql = """
        CASE
            WHEN called_district THEN NULL
            WHEN as_district IS NOT NULL AND NOT called_state AND NOT as_state.name <=> place THEN NULL
            ELSE coalesce(as_state.state, respelled)
        END
    """
    joined = places.join(
        broadcast_if_small(fuzzy_matches), ["country", "place"], "left"
    )
    return joined.withColumn("own_state", expr(own_state_sql))


def _with_context_state(places: DataFrame) -> DataFrame:
    """Add the state on the other side of a place's parenthesis, or else the clause's only state if it comes last."""
    clause_window = Window.partitionBy(_LOCATION_COLUMN, "position.clause_no")

    def get_unique_state(state_sql: str) -> Column:
        min_state = F.min(expr(state_sql)).over(clause_window)
        return when(min_state == F.max(expr(state_sql)).over(clause_window), min_state)

    state_by_side = [
        get_unique_state(f"IF(position.side = {side}, own_state, NULL)")
        for side in (0, 1)
    ]
    opposite_state = when(expr("position.side = 0"), state_by_side[1]).otherwise(
        state_by_side[0]
    )
    trailing_state = when(
        max_by("own_state", "position").over(clause_window).isNotNull(),
        get_unique_state("own_state"),
    )
    entry_no = row_number().over(
        Window.partitionBy(_LOCATION_COLUMN).orderBy("position")
    )
    return places.withColumn("entry_no", entry_no).withColumns(
        {
            "in_brackets": opposite_state.isNotNull(),
            "stated": coalesce(opposite_state, trailing_state),
        }
    )


def _with_name_usage_stats(places: DataFrame) -> DataFrame:
    """Add usage statistics across all locations for names that are neither a state nor in the gazetteer."""
    unmatched = places.filter(
        "own_state IS NULL AND as_district IS NULL AND NOT is_vague"
    )
    usage_stats = unmatched.groupBy("country", "place").agg(
        expr(
            "count_if((called_district OR in_brackets) AND NOT describes_districts) - count_if(called_state) votes"
        ),
        expr("size(collect_set(stated)) AS homes"),
        expr("mode(stated, true) AS usual_home"),
    )
    usually_district_sql = f"CASE WHEN votes < 0 OR homes > {MAX_PARENT_STATES} THEN false WHEN votes > 0 THEN true END"
    join_key_sql = "struct(country, place) AS name"
    usage_stats = stage(
        usage_stats.selectExpr(
            join_key_sql, f"{usually_district_sql} AS usually_district", "usual_home"
        )
    )
    return lookup_join(
        places.selectExpr("*", join_key_sql),
        usage_stats,
        "name",
        col(_LOCATION_COLUMN),
        "left",
    )


def _assign_levels(places: DataFrame) -> DataFrame:
    """Assign each place its administrative level and state."""
    level_sql = """
        CASE
            WHEN own_state IS NOT NULL THEN 'state'
            WHEN called_state THEN 'other'
            WHEN as_district IS NOT NULL OR usually_district THEN 'district'
            WHEN is_vague OR describes_districts THEN 'other'
            WHEN called_district OR in_brackets OR stated IS NOT NULL AND usually_district IS NULL THEN 'district'
            ELSE 'other'
        END
    """
    state_source_sql = """
        CASE
            WHEN level = 'other' THEN NULL
            WHEN level = 'state' AND as_state IS NULL THEN 'misspelling'
            WHEN level = 'state' THEN IF(as_state.kind = 'state', 'stated', as_state.kind)
            WHEN stated IS NOT NULL THEN 'stated'
            WHEN as_district IS NOT NULL THEN 'gazetteer'
            WHEN usual_state IS NOT NULL THEN 'neighbours'
            WHEN usually_district AND usual_home IS NOT NULL THEN 'log'
        END
    """
    parent_state_sql = "coalesce(stated, as_district.state, usual_state, IF(usually_district, usual_home, NULL))"
    return places.withColumn("level", expr(level_sql)).selectExpr(
        _LOCATION_COLUMN,
        "entry_no",
        "level",
        "place AS place_text",
        "IF(level = 'district', initcap(place), NULL) AS district",
        f"IF(level = 'district', {parent_state_sql}, own_state) AS state",
        f"{state_source_sql} AS state_source",
        "level = 'district' AND as_district IS NOT NULL AS in_gazetteer",
    )


def _with_district_shares(entries: DataFrame) -> DataFrame:
    """Split each location equally among its districts with a known state, setting `share` on the first mention."""
    is_first_mention = (
        row_number().over(
            Window.partitionBy(_LOCATION_COLUMN, "state", "district").orderBy(
                "entry_no"
            )
        )
        == 1
    )
    flagged = entries.withColumn(
        "counts", is_first_mention & expr("district IS NOT NULL AND state IS NOT NULL")
    )
    district_count = count_if("counts").over(Window.partitionBy(_LOCATION_COLUMN))
    return flagged.withColumn("share", when(col("counts"), 1 / district_count)).drop(
        "counts"
    )


def parse_locations(
    events: DataFrame, states: DataFrame, places: DataFrame
) -> DataFrame:
    """Return one row per event and place in its location. Each distinct location is parsed once.

    The added columns are:
        entry_no: The place's 1-based position in the text.
        level: `district`, `state`, or `other` for vague places and unlisted states.
        place_text: The place as written, in lower case.
        district: The district's name in title case, whether or not it is `in_gazetteer`.
        state: The listed state that the place matches or belongs to, if it can be determined.
        state_source: `stated`, `former name`, `misspelling`, `gazetteer`, `neighbours` when all
            other known places in the location are in that state, or `log` when inferred from other locations.
        share: The fraction of the event allocated to this district; null for other entries.
    """
    location_hash = unhex(md5(to_json(struct("country", "location"))))
    located_events = events.filter("location IS NOT NULL")
    locations = repartition_for_compute(
        located_events.select("country", "location").distinct(), "location"
    ).withColumn(_LOCATION_COLUMN, location_hash)
    normalized = locations.withColumn(
        "text", lower(regexp_replace("location", r'(?U)[\s"\\]+', " "))
    )
    with_mentions = find_mentions(
        normalized, col("text"), _build_name_lookup(states, places), whole_words=True
    )
    with_mentions = with_mentions.withColumn(
        "usual_state",
        expr("IF(size(array_distinct(mentions.state)) = 1, mentions[0].state, NULL)"),
    )
    annotated_places = stage(_look_up_places(_split_places(with_mentions)))
    with_states = stage(
        _with_context_state(_with_matched_state(annotated_places, states))
    )
    entries = stage(
        _with_district_shares(_assign_levels(_with_name_usage_stats(with_states)))
    )
    event_struct = struct(*map(quoted, events.columns))
    return lookup_join(
        located_events.withColumn(_LOCATION_COLUMN, location_hash),
        entries,
        _LOCATION_COLUMN,
        event_struct,
    ).drop(_LOCATION_COLUMN)
