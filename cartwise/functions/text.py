"""Text cleaning expressions for the raw feeds.

The feeds arrive as free text: items are padded with spaces, tabs, carriage
returns and other control characters, and fields can be empty. Cleaning is
deliberately minimal -- only characters with code points 0 to 32 are removed
from both ends of a field. Case, inner white space and Unicode form are kept,
because names are matched to the taxonomy by exact comparison.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with code point 0 to 32 (NUL .. space): what a field is
# trimmed of at both ends.
CONTROL_AND_SPACE = "".join(chr(code) for code in range(33))

MICROS_PER_DAY = 86_400_000_000


def strip_controls(col: Column | str) -> Column:
    """Trim code points 0 to 32 from both ends of a string column."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(CONTROL_AND_SPACE))


def clean_items(items: Column | str) -> Column:
    """Trim every element of a string array and drop the empty ones.

    Order and repeats are kept.
    """
    arr = F.col(items) if isinstance(items, str) else items
    return F.filter(F.transform(arr, strip_controls), lambda x: x != F.lit(""))


def split_items(line: Column | str) -> Column:
    """Split a raw basket line on every comma into cleaned item names.

    There is no quoting: a comma always separates. A line with no non-empty
    field gives an empty array.
    """
    col = F.col(line) if isinstance(line, str) else line
    return clean_items(F.split(col, ",", -1))


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(MICROS_PER_DAY)).cast("int"))
