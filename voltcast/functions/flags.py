"""Parsing of the exported day-off texts into booleans."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts read as true and as false; anything else (other spellings, white space, null) is unknown.
TRUE_WORDS = ("True", "true", "TRUE", "T")
FALSE_WORDS = ("False", "false", "FALSE", "F")


def parse_flag(text: str | Column) -> Column:
    """Exact-match a flag text to true, false or null."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.isin(*TRUE_WORDS), F.lit(True)).when(c.isin(*FALSE_WORDS), F.lit(False))


def flag_to_int(flag: str | Column) -> Column:
    """Boolean flag as 1, 0 or null."""
    c = F.col(flag) if isinstance(flag, str) else flag
    return c.cast("int")
