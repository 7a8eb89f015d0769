"""Parse machine tags, numbers and timestamps from strings. Malformed input becomes null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from millwright.functions.values import column, finite

_TRAILING_DIGITS = r"[0-9]++\z"
_DECIMAL = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
_DATE_AND_TIME = (
    r"\A(?!0000)\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?\z"
)


def machine_number(tag: Column | str) -> Column:
    """Extract a tag's trailing digits as an integer, so ``MX-010023`` and ``mx10023`` map to the same machine."""
    return F.regexp_substr(
        column(tag).cast("string"), F.lit(_TRAILING_DIGITS)
    ).try_cast("bigint")


def parse_number(text: Column | str) -> Column:
    """Parse a finite decimal number. Values with units, decimal commas or words such as ``inf`` become null."""
    text = column(text)
    return F.when(text.rlike(_DECIMAL), finite(text.try_cast("double")))


def parse_time(text: Column | str) -> Column:
    """Parse an ISO date with an optional time of day as ``timestamp_ntz``."""
    text = column(text)
    return F.when(text.rlike(_DATE_AND_TIME), text.try_cast("timestamp_ntz"))
