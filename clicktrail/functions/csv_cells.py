"""Line-level parsing for the CSV dialect of the user files."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Quotes inside a quoted field are escaped by doubling; backslashes are literal.
CSV_DIALECT = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}


def is_blank(line: Column | str) -> Column:
    """Return whether a line is empty or contains only spaces."""
    return F.trim(line) == ""


def parse_csv_line(line: Column | str, field_names: list[str]) -> Column:
    """Parse a CSV line into a struct of strings, with null for empty or missing fields.

    The corrupt record column ``misshapen`` holds the raw line if its field count doesn't match ``field_names``.
    """
    schema = ", ".join(f"`{name}` string" for name in [*field_names, "misshapen"])
    return F.from_csv(
        line, schema, {**CSV_DIALECT, "columnNameOfCorruptRecord": "misshapen"}
    )
