"""Text rules for names, segments, phones and search words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def title_case(col: Column | str) -> Column:
    """Upper-case every letter that starts the text or follows a non-letter, lower-case the others.

    The text is cut after every non-letter, so each piece starts with the letter
    to capitalise; ``initcap`` then fixes the case of the piece.  White space
    and punctuation are kept as they are, and all Unicode letters count.
    """
    c = F.col(col) if isinstance(col, str) else col
    pieces = F.split(c, r"(?<=\P{L})")
    return F.when(c.isNotNull(), F.array_join(F.transform(pieces, lambda p: F.initcap(p)), ""))


def area_code(col: Column | str) -> Column:
    """The three digits inside the first parentheses of a phone number, else NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nullif(F.regexp_extract(c, r"\((\d{3})\)", 1), F.lit(""))


def words(col: Column | str) -> Column:
    """Lower-cased words: the text split at every character that is not a letter or digit."""
    c = F.col(col) if isinstance(col, str) else col
    return F.filter(F.split(F.lower(c), r"[^\p{L}\p{Nd}]+"), lambda w: F.length(w) > 0)


def json_field(name: str, col: str = "properties") -> Column:
    """A top-level field of a JSON object column as text; NULL when the text is not valid JSON."""
    return F.when(F.try_parse_json(F.col(col)).isNotNull(), F.get_json_object(F.col(col), f"$.{name}"))


WHOLE_NUMBER = r"^[+-]?[0-9]+$"
DECIMAL_NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"
SCIENTIFIC_NUMBER = DECIMAL_NUMBER[:-1] + "([eE][+-]?[0-9]+)?$"


def stripped(col: Column | str) -> Column:
    """Text without the white space around it: tabs, line breaks and Unicode spaces included."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, r"(?U)^\s+|\s+$", "")


def whole_number(col: Column | str) -> Column:
    """Text read as a whole number after trimming (digits with an optional sign), else NULL."""
    c = stripped(col)
    return F.when(c.rlike(WHOLE_NUMBER), c.try_cast("int"))


def decimal_number(col: Column | str) -> Column:
    """Text read as a plain decimal number after trimming (no exponent, NaN or infinity), else NULL."""
    c = stripped(col)
    return F.when(c.rlike(DECIMAL_NUMBER), c.try_cast("double"))


def json_number(field: str, col: str = "properties") -> Column:
    """A JSON field that is a finite number or a text that holds one, exponents included; anything else is NULL."""
    c = stripped(json_field(field, col))
    number = F.when(c.rlike(SCIENTIFIC_NUMBER), c.try_cast("double"))
    return F.when(F.abs(number) < float("inf"), number)
