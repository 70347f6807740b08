"""Strict parsing of single-line CSV records.

`from_csv` silently repairs stray quotes and requires one schema for all rows. These expressions
detect malformed quoting instead, and let each file's header determine the column mapping.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    expr,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    when,
)

# Strings that represent a missing value in the CSV exports.
NULL_MARKERS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")

# Matches a quoted field (inner quotes doubled) or an unquoted field, followed by a comma.
_CSV_FIELD_PATTERN = r'\G("[^"]*+(?:""[^"]*+)*+"|[^",]*+),'


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes and stopping at the first malformed field."""
    matched_fields = regexp_extract_all(
        concat(line, lit(",")), lit(_CSV_FIELD_PATTERN), 1
    )
    return when(line.contains('"'), matched_fields).otherwise(split(line, ","))


def is_well_formed(line: Column, fields: Column) -> Column:
    """Check whether `split_fields` consumed the entire line."""
    return concat_ws(",", fields) == line


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a well-formed field and unescape doubled quotes."""
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def null_if_missing(col_name: str) -> Column:
    """Return the string column `col_name` with `NULL_MARKERS` values replaced by null."""
    markers_sql = ", ".join(f"'{marker}'" for marker in NULL_MARKERS)
    return expr(f"IF(`{col_name}` IN ({markers_sql}), NULL, `{col_name}`)")
