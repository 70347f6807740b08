"""Normalization of labels and column headers."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    initcap,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    when,
)

from perilscope.config import DAMAGE_COL, RAW_DAMAGE_COL


def normalize_label(label: Column) -> Column:
    """Lowercase a label and strip leading and trailing Unicode whitespace (`trim` would leave tabs)."""
    return lower(regexp_replace(label, r"(?U)^\s+|\s+\z", ""))


def title_case(label: Column) -> Column:
    """Capitalize every letter not preceded by a letter. `initcap` alone only splits words on spaces."""
    return array_join(
        transform(split(label, r"(?<=\P{L})"), lambda word: initcap(word)), ""
    )


def is_blank(text: Column) -> Column:
    """Check whether a string is null, empty or only Unicode whitespace."""
    return text.isNull() | ~text.rlike(r"(?U)\S")


def snake_case(heading: str) -> str:
    """Lowercase a column header and join its alphanumeric tokens with underscores."""
    return "_".join(re.findall(r"[^\W_]+", heading.lower()))


def clean_column_name(heading: Column) -> Column:
    """Map a raw header to its cleaned column name: convert to snake case and rename the damage column."""
    words = regexp_extract_all(lower(heading), lit(r"[\p{L}\p{N}]+"), 0)
    name = array_join(words, "_")
    return when(name == RAW_DAMAGE_COL, DAMAGE_COL).otherwise(name)
