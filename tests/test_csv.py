import math
import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from perilscope.functions.csv_fields import NULL_MARKERS
from perilscope.functions.text import snake_case
from perilscope.jobs.intake import scan_exports
from perilscope.plans import cleaning
from perilscope.sources.csv_exports import (
    EXPORT_COLUMNS,
    normalize_headers,
    parse_export_lines,
    read_export_lines,
)
from perilscope.sources.csv_files import read_csv, write_csv
from perilscope.sources.schemas import (
    CSV_LINES_SCHEMA,
    EVENTS_SCHEMA,
    MissingColumnsError,
)
from perilscope.sources.tables import read_events
from tests.support import (
    assert_same_rows,
    event,
    make_df,
    session_settings,
    parse_timestamp,
)

CSV_HEADER = ",".join(EXPORT_COLUMNS)
SAMPLE_RECORD = "India,Natural,Flood,Assam,1998.0,5,6,7"


def split(line):
    """Split a CSV line into fields, character by character. Return None if its quoting is malformed."""
    fields, state = [""], "start"
    for char in line:
        if char == "," and state != "quoted":
            fields, state = [*fields, ""], "start"
        elif char == '"' and state != "plain":
            fields[-1] += '"' * (state == "closed")
            state = "closed" if state == "quoted" else "quoted"
        elif char == '"' or state == "closed":
            return None
        else:
            fields[-1] += char
            state = "plain" if state == "start" else state
    return None if state == "quoted" else fields


def number(text):
    try:
        value = (
            float(text)
            if re.fullmatch(r"[-+.\deE\s]+", text or "", re.ASCII)
            else math.nan
        )
    except ValueError:
        return None
    return value if math.isfinite(value) else None


def get_headers_by_file(lines):
    header_lines = {
        line["file_name"]: line["line_text"].removeprefix("\N{BOM}")
        for line in lines
        if line["line_no"] == 0
    }
    return {
        file_name: split(text) or [] for file_name, text in header_lines.items() if text
    }


def reference_parse(lines):
    headers_by_file = get_headers_by_file(lines)
    for line in (line for line in lines if line["line_no"] > 0 and line["line_text"]):
        header, fields = headers_by_file.get(line["file_name"], []), split(
            line["line_text"]
        )
        status, values = "ok", [None] * 8
        if not set(EXPORT_COLUMNS) <= set(header):
            status = "bad_header"
        elif fields is None or len(fields) > len(header):
            status = "bad_record"
        else:
            raw_values = [
                dict(enumerate(fields)).get(header.index(name))
                for name in EXPORT_COLUMNS
            ]
            year, *measures = map(number, raw_values[4:])
            is_valid_int = year is not None and year.is_integer() and abs(year) < 2**31
            values = [None if text in NULL_MARKERS else text for text in raw_values[:4]]
            values += [int(year) if is_valid_int else None, *measures]
        yield line["line_id"], line["file_name"], status, *values


def reference_clean(lines):
    for file_name, header in get_headers_by_file(lines).items():
        clean_names = [
            snake_case(raw_name).replace("total_damage_000_us", "total_damage_usd")
            for raw_name in header
        ]
        for ordinal, (raw_name, clean_name) in enumerate(
            zip(header, clean_names, strict=True), start=1
        ):
            yield file_name, ordinal, raw_name, clean_name, Counter(clean_names)[
                clean_name
            ] > 1


def test_raw_exports_match_reference_parser(spark, data_dir):
    lines = pq.read_table(f"{data_dir}/event_csv_lines.parquet").to_pylist()
    assert_same_rows(cleaning.scan_raw_events(spark, data_dir), reference_parse(lines))
    assert_same_rows(
        cleaning.normalize_column_names(spark, data_dir), reference_clean(lines)
    )


def test_malformed_exports_match_reference_parser(spark):
    # The lines are synthetic, and most are deliberately malformed.
    rng = random.Random(1)
    tokens = [
        ",",
        ",",
        ",",
        ",",
        '"',
        '""',
        '"a,b"',
        '"NA"',
        "NA",
        " ",
        "\\",
        "12",
        "1998.5",
        "é",
    ]
    fuzzed_lines = [
        "".join(rng.choices(tokens, k=rng.randrange(14))) for _ in range(1500)
    ]
    files = {
        "noise": [
            CSV_HEADER,
            *fuzzed_lines,
            CSV_HEADER,
            '"' + 'x""' * 20_000 + '"',
            "," * 20_000 + '""',
        ],
        "marked": [
            '\N{BOM}"Location",' + CSV_HEADER + ",location ,",
            "first," + SAMPLE_RECORD,
        ],
        "incomplete": [CSV_HEADER.replace("Country", " Country"), SAMPLE_RECORD],
        "broken": [CSV_HEADER + ',"', SAMPLE_RECORD],
        "blank": ["\N{BOM}", SAMPLE_RECORD],
    }
    rows = [
        (file_name, line_no, text)
        for file_name, file_lines in files.items()
        for line_no, text in enumerate(file_lines)
    ]
    rows.append(("headless", 1, SAMPLE_RECORD))
    lines = [
        dict(zip(CSV_LINES_SCHEMA.names, (line_id, *row), strict=True))
        for line_id, row in enumerate(rows)
    ]
    lines_df = make_df(spark, CSV_LINES_SCHEMA, lines)
    assert_same_rows(
        parse_export_lines(lines_df).drop("line_no", "line_text"),
        reference_parse(lines),
    )
    assert_same_rows(normalize_headers(lines_df), reference_clean(lines))


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    lines = [
        CSV_HEADER,
        *(f"India,Natural,Flood,Place {i}" for i in range(300)),
        "",
        'cut,"off',
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text("\r\n".join(lines))
    (tmp_path / "in" / "b.csv").write_text("\n".join(lines[:2]))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines_df = read_export_lines(spark, f"{tmp_path}/in")
    assert_same_rows(
        lines_df.select("line_no", "line_text"),
        [*enumerate(lines), *enumerate(lines[:2])],
    )

    assert scan_exports(spark, f"{tmp_path}/in", f"{tmp_path}/out").count() == 302
    [rejected] = spark.read.parquet(f"{tmp_path}/out").collect()
    assert rejected.file_name.endswith("a.csv")
    assert rejected[1:] == (302, 'cut,"off', "bad_record")


def test_scan_exports_raises_on_missing_directory(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        scan_exports(spark, f"{tmp_path}/absent", f"{tmp_path}/out")


def test_read_events_preserves_all_columns(spark, tmp_path):
    path = tmp_path / "events.csv"
    path.write_text(
        f'Dis No.,{CSV_HEADER}\nx\\1,India,Natural,NA,"Assam,\n""upper""",1998.0, 5 ,,N/A\n'
    )
    events = read_events(spark, str(path))
    assert events.columns[:2] == ["dis_no", "country"]
    assert events.collect() == [
        ("x\\1", "India", "Natural", None, 'Assam,\n"upper"', 1998, " 5 ", None, None)
    ]


@pytest.mark.parametrize(
    ("header", "error"),
    [
        ("Country,Location", MissingColumnsError),
        (CSV_HEADER + ",Start-Year", ValueError),
    ],
)
def test_read_events_raises_on_invalid_header(spark, tmp_path, header, error):
    (tmp_path / "events.csv").write_text(header)
    with pytest.raises(error, match="start_year"):
        read_events(spark, f"{tmp_path}/events.csv")


def test_csv_round_trip_is_lossless(spark, tmp_path):
    locations = [None, "", " ", " padded\t", "a,b", '"', '""', 'say "hi"']
    locations += ["back\\slash\\", '\\"', "a\nb", "a\r\nb", "\r", "#é𝒜", "null"]
    magnitudes = [0.1 + 0.2, 1e-300, -1.5e22, math.inf, None]
    rows = [
        event(
            2**62 + i,
            location=text,
            magnitude=magnitudes[i % 5],
            entered_at=parse_timestamp("2026-03-08 02:30:01.000007"),
        )
        for i, text in enumerate(locations)
    ]
    events = make_df(spark, EVENTS_SCHEMA, rows).selectExpr(
        "location AS first", "*", "location AS last"
    )
    write_csv(events, str(tmp_path))
    assert (
        read_csv(spark, str(tmp_path), events.schema).orderBy("event_id").collect()
        == events.collect()
    )
