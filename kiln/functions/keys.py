"""Business key expressions: letters followed by digits, such as ``J1000``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_PATTERN = r"^([A-Za-z]+)([0-9]+)\z"


def key_prefix(col: Column) -> Column:
    """The letters of a well-formed key; null otherwise."""
    return F.when(col.rlike(KEY_PATTERN), F.regexp_extract(col, KEY_PATTERN, 1))


def key_digits(col: Column) -> Column:
    """The digit run of a well-formed key, as text; null otherwise."""
    return F.when(col.rlike(KEY_PATTERN), F.regexp_extract(col, KEY_PATTERN, 2))


def key_number(col: Column) -> Column:
    """The numeric value of a well-formed key's digits as a bigint."""
    return key_digits(col).try_cast("bigint")


def increment_key(prefix: Column, number: Column, width: Column, step: Column | int = 1) -> Column:
    """``prefix`` and ``number + step``, zero-padded to at least ``width``
    digits and never truncated: J009 gives J010 and J999 gives J1000."""
    step_col = step if isinstance(step, Column) else F.lit(step)
    digits = (number + step_col).cast("string")
    return F.concat(prefix, F.lpad(digits, F.greatest(width, F.length(digits)), "0"))


def next_key(key: Column, step: Column | int = 1) -> Column:
    """The key ``step`` places after a well-formed ``key``."""
    return increment_key(key_prefix(key), key_number(key), F.length(key_digits(key)), step)
