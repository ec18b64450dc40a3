"""Parse monetary amounts and ids from string columns."""

from pyspark.sql import Column
from pyspark.sql.functions import when
from pyspark.sql.types import DecimalType

from tallyhaul.functions import ColumnOrName, as_column

MONEY = DecimalType(19, 4)

# Decimal places to round to.
WHOLE_UNITS = 0
CENTS = 2

# A plain signed decimal with up to 15 integer digits and optional surrounding spaces. A cast alone
# would also accept exponents and tabs. In Java, \d is equivalent to [0-9] but faster.
_NUMERIC_PATTERN = r"\A *[+-]?(?:\d{1,15}(?:\.\d*)?|\.\d+) *\z"

# A canonical integer, as produced by a cast to string, with optional trailing spaces.
_ID_PATTERN = r"\A(?:0|-?[1-9]\d{0,18}) *\z"


def is_numeric(text: ColumnOrName) -> Column:
    """Check whether a string is a parseable amount. Null input returns null."""
    return as_column(text).rlike(_NUMERIC_PATTERN)


def round_amount(numeric_text: ColumnOrName, scale: int) -> Column:
    """Cast an already validated numeric string to a decimal, rounding half away from zero."""
    return as_column(numeric_text).try_cast(DecimalType(18, scale))


def parse_amount(text: ColumnOrName, scale: int = CENTS) -> Column:
    """Parse a string as a rounded decimal, returning null if it is not numeric."""
    return when(is_numeric(text), round_amount(text, scale))


def parse_id(text: ColumnOrName) -> Column:
    """Parse a canonical integer string as an id. Values like '007', ' 7' and '7.0' return null.

    Joining on the result matches the same rows as casting the ids to string, with a narrower key.
    """
    text = as_column(text)
    return when(text.rlike(_ID_PATTERN), text.try_cast("bigint"))
