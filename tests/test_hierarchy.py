from pyspark.sql.functions import col, collect_set, lower, pmod, xxhash64

from perilscope.operators.hierarchy import parse_locations
from perilscope.plans.locations import district_vulnerability
from perilscope.sources.schemas import EVENTS_SCHEMA, PLACES_SCHEMA, STATES_SCHEMA
from perilscope.sources.tables import Tables
from tests.support import assert_same_rows, event, make_df, state, write_parquet_rows

# Synthetic location string -> expected (district, state, state_source) for each parsed entry.
LOCATION_CASES = {
    "Assam": [(None, "Assam", "stated")],
    "coastal ODISHA State.": [(None, "Odisha", "stated")],
    "West Assam and Assam states": [
        (None, "West Assam", "stated"),
        (None, "Assam", "stated"),
    ],
    "Puri, Port Nova districts (Odisha province)": [
        ("Puri", "Odisha", "stated"),
        ("Port Nova", "Odisha", "stated"),
        (None, "Odisha", "stated"),
    ],
    "Nova (Coral (Isles)); Assamford (Orissa)": [
        ("Nova", "Coral (Isles)", "stated"),
        (None, "Coral (Isles)", "stated"),
        ("Assamford", "Odisha", "stated"),
        (None, "Odisha", "former name"),
    ],
    "Hill and Dale (Nova, Vetus)": [
        (None, "Hill and Dale", "stated"),
        ("Nova", "Hill and Dale", "stated"),
        ("Vetus", "Hill and Dale", "stated"),
    ],
    "\nNova,\xa0West\nAssam\t": [
        ("Nova", "West Assam", "stated"),
        (None, "West Assam", "stated"),
    ],
    "Twin, Puri districts": [
        ("Twin", "Odisha", "gazetteer"),
        ("Puri", "Odisha", "gazetteer"),
    ],
    "Nova and Puri districts": [
        ("Nova", "Odisha", "neighbours"),
        ("Puri", "Odisha", "gazetteer"),
    ],
    "Sola district": [("Sola", None, None)],
    "Port Nova": [("Port Nova", "Odisha", "log")],
    "Prima, Secunda, Assam": [
        ("Prima", "Assam", "stated"),
        ("Secunda", "Assam", "stated"),
        (None, "Assam", "stated"),
    ],
    "Several districts (Assam province)": [
        (None, None, None),
        (None, "Assam", "stated"),
    ],
    "Hilly districts (Assam)": [(None, None, None), (None, "Assam", "stated")],
    "Widespread, Odisha": [(None, None, None), (None, "Odisha", "stated")],
    "Ward 12, Odisha": [(None, None, None), (None, "Odisha", "stated")],
    "Bihar state": [(None, None, None)],
    "Bihar, Assam": [(None, None, None), (None, "Assam", "stated")],
    **{
        f"Lowlands, {name}": [(None, None, None), (None, name, "stated")]
        for name in ("Assam", "Odisha", "West Assam", "Hill and Dale")
    },
    "Asam, Odisha": [(None, "Assam", "misspelling"), (None, "Odisha", "stated")],
    "Assam, Bihar": [(None, "Assam", "stated"), (None, None, None)],
    "Several provinces": [(None, None, None)],
    " ": [],
    ")(;": [],
}


def test_parses_locations_into_districts_and_states(spark):
    state_names = ["Assam", "Odisha", "West Assam", "Coral (Isles)", "Hill and Dale"]
    states = make_df(
        spark,
        STATES_SCHEMA,
        [state(name, priority) for priority, name in enumerate(state_names)],
    )
    place_rows = [
        ("Puri", "district", "Odisha"),
        ("PURI", "district", "Odisha"),
        ("Orissa", "former name", "Odisha"),
    ]
    place_rows += [("Twin", "district", "Assam"), ("Twin", "district", "Odisha")]
    places = make_df(
        spark,
        PLACES_SCHEMA,
        [dict(zip(PLACES_SCHEMA.names[1:], row, strict=True)) for row in place_rows],
    )
    events = make_df(
        spark,
        EVENTS_SCHEMA,
        [event(1, location=location) for location in LOCATION_CASES],
    )

    actual = {location: [] for location in LOCATION_CASES}
    for entry in parse_locations(events, states, places).orderBy("entry_no").collect():
        actual[entry.location].append((entry.district, entry.state, entry.state_source))
    assert actual == LOCATION_CASES


def test_splits_event_impact_across_districts_and_scores_within_state(spark, tmp_path):
    def make_flood(location, year, damage, deaths):
        return event(
            1,
            location=location,
            year=year,
            damage=damage,
            total_deaths=deaths,
            total_affected="6",
        )

    rows = [
        make_flood("Nova, Vetus, NOVA districts (Assam province)", 2000, 100, "8"),
        make_flood("Nova district (Assam province)", 2000, 70, "2"),
        make_flood("Tertia, Assam", 2001, 90, "1"),
        make_flood("Nova (Odisha)", 2000, 7, "1"),
        make_flood("Assam", 2000, 1000, "9"),
    ]
    write_parquet_rows(tmp_path / "disaster_events.parquet", EVENTS_SCHEMA, rows)
    write_parquet_rows(
        tmp_path / "listed_states.parquet",
        STATES_SCHEMA,
        [state("Assam"), state("Odisha", 1)],
    )
    write_parquet_rows(tmp_path / "place_names.parquet", PLACES_SCHEMA, [])
    # Nova has the highest event frequency in Assam. Its min-max scaled damage, deaths and affected are 1/4, 2/3 and 1/2.
    expected = [
        (
            "Assam",
            "Nova",
            "Flood",
            2,
            60.0,
            3.0,
            4.5,
            2.0,
            100 * (0.6 / 4 + 0.2 * 2 / 3 + 0.2 / 2),
            1.0,
        ),
        ("Assam", "Vetus", "Flood", 1, 50.0, 4.0, 3.0, 1.0, 0.0, 2.0),
        ("Assam", "Tertia", "Flood", 1, 90.0, 1.0, 6.0, 1.0, 0.0, 2.0),
        ("Odisha", "Nova", "Flood", 1, 7.0, 1.0, 6.0, 1.0, 0.0, 1.0),
    ]
    assert_same_rows(district_vulnerability(spark, str(tmp_path)), expected)


def test_resolves_held_out_districts_with_few_false_positives(spark, data_dir):
    tables = Tables(spark, data_dir)
    is_held_out = (col("place_kind") == "district") & (
        pmod(xxhash64(lower("place_name")), 4) == 0
    )
    held_out_by_name = tables.places.filter(is_held_out).groupBy(
        lower("place_name").alias("place_text")
    )
    events = tables.events.filter("country = 'India'")
    entries = parse_locations(events, tables.states, tables.places.filter(~is_held_out))
    mention_count, district_count, correct_state_count = (
        entries.join(
            held_out_by_name.agg(collect_set("state").alias("homes")), "place_text"
        )
        .selectExpr(
            "count(*)",
            "count_if(level = 'district')",
            "count_if(array_contains(homes, state))",
        )
        .first()
    )
    assert mention_count > 100
    assert district_count >= 0.98 * mention_count
    assert correct_state_count >= 0.95 * mention_count

    # A district is a true positive if it is in the gazetteer or precedes the word "district" in any event location.
    known_names = {row.place_name.lower() for row in tables.places.collect()}
    for (location,) in (
        events.filter("location ILIKE '% district%'").select("location").collect()
    ):
        known_names.update(
            " ".join(location.lower().split()).split(" district")[0].split(", ")
        )
    districts = [
        row.place_text
        for row in entries.filter("level = 'district'").select("place_text").collect()
    ]
    assert sum(name not in known_names for name in districts) <= 0.005 * len(districts)
