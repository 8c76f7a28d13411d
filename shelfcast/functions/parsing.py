"""Parse and validate forecast parameters from user-supplied strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.parameters import Parameter

# A cast alone is too lenient: it also accepts "NaN", "0.5d" and surrounding tabs or newlines.
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?([0-9]++(\.[0-9]*+)?|\.[0-9]++)([eE][+-]?[0-9]++)?\z"


def parse_parameter(text: Column, parameter: Parameter) -> Column:
    """Parse a parameter, returning its default if missing and null if malformed or out of range."""
    pattern, data_type = (
        (_INTEGER_PATTERN, "int")
        if parameter.is_whole
        else (_DECIMAL_PATTERN, "double")
    )
    trimmed = F.trim(text)
    number = trimmed.try_cast("double")
    is_valid = trimmed.rlike(pattern) & number.between(
        parameter.lowest, parameter.highest
    )
    without_negative_zero = number + 0.0
    value = F.when(text.isNull(), parameter.default).when(
        is_valid, without_negative_zero
    )
    return value.cast(data_type)
