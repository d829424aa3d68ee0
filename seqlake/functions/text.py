"""String helpers. Only ASCII digits and whitespace are recognized."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat_ws,
    lit,
    regexp_replace,
    split,
    substr,
    when,
)

WHITE_SPACE = " \t\n\v\f\r"


def strip(text: Column) -> Column:
    return btrim(text, lit(WHITE_SPACE))


def is_digits(text: Column) -> Column:
    return text.rlike(r"^[0-9]+\z")


def drop_first_character(text: Column) -> Column:
    return substr(text, lit(2))


def strip_leading_zeros(digits: Column) -> Column:
    """Strip leading zeros ('0443' -> '443', '000' -> '0'). Return a string to avoid overflow."""
    return regexp_replace(digits, "^0+(?=[0-9])", "")


def split_lines(text: Column) -> Column:
    """Split on LF, dropping one trailing CR from each line."""
    return split(regexp_replace(text, r"\r(?=\n|\z)", ""), "\n")


def join_matching_names(conditions: dict[str, Column]) -> Column:
    """Return the comma-separated names whose condition is true, in the given order."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )
