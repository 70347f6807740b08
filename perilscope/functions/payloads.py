"""Extract the list of 3-hour entries from a forecast response.

Nearly all payloads conform to a fixed schema and are parsed with it. The rest are reparsed field by
field, which is slower but prevents one malformed entry from invalidating the others.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, from_json

# Both parsers stop after the first JSON value. To detect trailing content, wrap the payload in an array
# followed by its hash as a sentinel: the payload is exactly one value if the hash is the second element.
_WRAPPED_PAYLOAD_SQL = (
    """concat('{"parts":[', payload, ',{"seal":', xxhash64(payload), '}]}')"""
)

_ENTRY_SCHEMA = "struct<dt: double, main: struct<temp: double>, wind: struct<speed: double>, rain: struct<`3h`: double>>"
_PAYLOAD_SCHEMA = (
    f"parts array<struct<list: array<{_ENTRY_SCHEMA}>, seal: bigint>>, misfit string"
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}
_STRICT_JSON_OPTIONS_SQL = f"map{sum(_STRICT_JSON_OPTIONS.items(), ())}"


def _json_value_sql(path: str, ddl_type: str = "double") -> str:
    """Build SQL that extracts `path` from the JSON string `entry`, or null if it is not of type `ddl_type`."""
    for field_name in reversed(path.split(".")):
        ddl_type = f"struct<{field_name}: {ddl_type}>"
    return f"from_json(entry, '{ddl_type}', {_STRICT_JSON_OPTIONS_SQL}).{path}"


_TYPED_ENTRIES_SQL = """
    transform(
        IF(get(parsed.parts, 1).seal = xxhash64(payload), get(parsed.parts, 0).list, NULL),
        entry -> struct(
            entry.dt AS dt,
            entry.main.temp AS temp_c,
            entry.wind.speed AS wind_speed,
            coalesce(entry.rain.`3h`, 0) AS rain_3h
        )
    )
"""
# Entries are read as strings. Replace escaped quotes first so that a JSON string is not mistaken for an object.
_SANITIZED_PAYLOAD_SQL = (
    rf"""regexp_replace({_WRAPPED_PAYLOAD_SQL}, r'\\(?:\\|"|u0022)', '_')"""
)
_LENIENT_SCHEMA = "parts array<struct<list: array<string>, seal: bigint>>"
_LENIENT_ENTRIES_SQL = f"""
    transform(
        transform(
            array(from_json({_SANITIZED_PAYLOAD_SQL}, '{_LENIENT_SCHEMA}', {_STRICT_JSON_OPTIONS_SQL}).parts),
            parts -> IF(get(parts, 1).seal = xxhash64(payload), get(parts, 0).list, NULL)
        )[0],
        entry -> struct(
            {_json_value_sql("dt")} AS dt,
            {_json_value_sql("main.temp")} AS temp_c,
            {_json_value_sql("wind.speed")} AS wind_speed,
            IF({_json_value_sql("rain.`3h`", "string")} IS NULL, 0, {_json_value_sql("rain.`3h`")}) AS rain_3h
        )
    )
"""


def parse_payload() -> Column:
    """Parse the `payload` column with the fixed schema. Alias it as `parsed` for `extract_payload_entries`."""
    return from_json(expr(_WRAPPED_PAYLOAD_SQL), _PAYLOAD_SCHEMA, _STRICT_JSON_OPTIONS)


def extract_payload_entries() -> Column:
    """Return the payload's entries, or null unless it is a single complete JSON object with a `list` array.

    Each entry has `dt`, `temp_c`, `wind_speed` and `rain_3h`. Values that are not JSON numbers
    become null, except that missing or null rain defaults to 0.
    """
    return expr(
        f"IF(parsed.misfit IS NULL, {_TYPED_ENTRIES_SQL}, {_LENIENT_ENTRIES_SQL})"
    )
