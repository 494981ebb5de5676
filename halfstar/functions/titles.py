"""Parsing of catalogue titles of the form ``Name (1999)``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches leading whitespace, the name, then the last parenthesized number preceded by whitespace.
# The anchor keeps matching time linear in the length of the title.
_TITLE_YEAR_PATTERN = r"(?s)\A\p{IsWhite_Space}*+(.*)\p{IsWhite_Space}\(([0-9]++)\)"


def strip_title_year(title: Column | str = "title") -> Column:
    """Remove the year and any text after it from a title. Return null if there is no year."""
    return F.nullif(F.regexp_extract(title, _TITLE_YEAR_PATTERN, 1), F.lit(""))


def extract_release_year(title: Column | str = "title") -> Column:
    """Extract the parenthesized year from a title, or null if it is missing or overflows an int."""
    return F.regexp_extract(title, _TITLE_YEAR_PATTERN, 2).try_cast("int")
