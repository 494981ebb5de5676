"""Field parsing for ``::``-delimited rating and catalogue lines. Quotes are treated as literals."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from halfstar.functions.ratings import is_valid_rating

SEPARATOR = "::"
MISSING_TIMESTAMP = "NA"
# Up to 18 digits always fit in a BIGINT.
_INTEGER_PATTERN = r"\A[0-9]{1,18}\z"
_DECIMAL_PATTERN = r"\A[0-9]++(?:\.[0-9]++)?\z"


def parse_unsigned_int(text: Column) -> Column:
    """Parse up to 18 ASCII digits as a BIGINT. Anything else, even a sign or padding, gives null."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("long"))


def split_fixed_fields(line: Column, num_fields: int) -> list[Column]:
    """Split a line into exactly ``num_fields`` fields.

    Missing fields are empty strings, and the last field contains the remainder of the line.
    """
    fields = F.split(line, SEPARATOR, num_fields)
    return [F.coalesce(F.get(fields, index), F.lit("")) for index in range(num_fields)]


def split_rating_fields(line: Column) -> Column:
    """Split a line on separators, spaces and tabs, dropping empty fields."""
    normalized = F.replace(
        F.replace(line, F.lit(SEPARATOR), F.lit(" ")), F.lit("\t"), F.lit(" ")
    )
    return F.array_remove(F.split(normalized, " "), "")


def rating_reject_reason(fields: Column) -> Column:
    """Return the first rule that the output of ``split_rating_fields`` violates, or null if valid."""
    user_id, movie_id, rating, timestamp = (F.get(fields, index) for index in range(4))
    return (
        F.when(F.size(fields) == 0, "blank")
        .when(F.size(fields) != 4, "field_count")
        .when(
            ~(user_id.rlike(_INTEGER_PATTERN) & movie_id.rlike(_INTEGER_PATTERN)),
            "bad_id",
        )
        .when(
            ~(
                rating.rlike(_DECIMAL_PATTERN)
                & is_valid_rating(rating.try_cast("double"))
            ),
            "bad_rating",
        )
        .when(
            ~(timestamp.rlike(_INTEGER_PATTERN) | (timestamp == MISSING_TIMESTAMP)),
            "bad_time",
        )
    )
