"""Strict parsing of dates and numbers in feed responses.

Spark's casts are lenient: they accept ``2024`` as a date and ``1d`` as a number. Values are
therefore validated against a regex before casting.
"""

from pyspark.sql import Column
from pyspark.sql.functions import trim, when

from curvewright.functions.numeric import ColumnOrName, as_column

ISO_DATE = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"
DECIMAL_NUMBER = r"\A[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?\z"
NON_FINITE_NUMBER = r"(?i)\A[+-]?(?:nan|inf|infinity)\z"


def parse_date(text: ColumnOrName) -> Column:
    """Parse a date in strict yyyy-MM-dd format, returning null if it is invalid."""
    text = as_column(text)
    return when(text.rlike(ISO_DATE), text.try_cast("date"))


def parse_number(text: ColumnOrName) -> Column:
    """Trim and parse a decimal number. Return NaN for non-finite literals and null if invalid."""
    text = trim(text)
    number = when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))
    return number.when(text.rlike(NON_FINITE_NUMBER), float("nan"))
