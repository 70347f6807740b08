"""Numeric expressions that propagate nulls and never raise."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, lit, nanvl, rint, try_divide, when

# Optional sign, digits with an optional decimal point, optional exponent; allows surrounding ASCII whitespace.
# Plain digits are by far the most common form, so they are tried first.
NUMBER_PATTERN = r"^(?:\d+|\s*[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\s*)\z"


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    # `value % inf` equals `value` if it is finite and NaN otherwise. This references a potentially
    # expensive `value` expression only once.
    return nanvl(value % float("inf"), lit(None))


def parse_number(text: Column) -> Column:
    """Parse decimal or scientific notation as a double; return null for anything else.

    A cast alone is too lenient: it accepts `12d`, `NaN` and hexadecimal floats.
    """
    return finite(when(text.rlike(NUMBER_PATTERN), text.try_cast("double")))


def parse_whole_number(text: Column) -> Column:
    """Parse a whole number (including `1998.0`) that fits in an int; return null for anything else."""
    number = parse_number(text)
    return when(number == rint(number), number.try_cast("int"))


def clip(
    value: Column, lower: float = float("-inf"), upper: float = float("inf")
) -> Column:
    """Clamp a value to the given bounds. Unlike `least` and `greatest`, this preserves nulls."""
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def min_max_scale(
    value: Column, window: WindowSpec, if_constant: float | None
) -> Column:
    """Min-max scale to 0..1 over a window. If all values are equal, return `if_constant` for every row."""
    min_value = F.min(value).over(window)
    max_value = F.max(value).over(window)
    return when(max_value == min_value, if_constant).otherwise(
        try_divide(value - min_value, max_value - min_value)
    )


def poisson_occurrence_probability(rate: Column) -> Column:
    """Return the probability of at least one event for a Poisson process with the given `rate`."""
    return 1.0 - exp(-rate)
