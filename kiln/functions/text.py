"""Text rendering and CSV field expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampNTZType, TimestampType

# A CSV field after a leading comma: either a quoted field where a doubled
# quote stands for one quote, or an unquoted run without commas or quotes.
# The repeats give nothing back, so a long field or line needs no stack.
_FIELD = r',("[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'
_LINE = "^(?:" + _FIELD + r")*+\z"


def strip_line_end(line: Column) -> Column:
    """Drop one trailing carriage return (CRLF files)."""
    return F.regexp_replace(line, r"\r\z", "")


def csv_fields(line: Column) -> Column:
    """Split one CSV line into its raw fields (quotes still on).

    Fields are separated by commas; a field may be enclosed in double quotes,
    and inside them a comma is data and ``""`` is one quote. Prefixing the
    line with a comma makes every field start at a comma, so an empty first
    field is found too.
    """
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)


def csv_well_formed(line: Column) -> Column:
    """True when the whole line is a sequence of valid fields."""
    return F.concat(F.lit(","), line).rlike(_LINE)


def csv_value(raw: Column) -> Column:
    """Value of one raw field: unquoted empty is null, ``""`` is the empty
    string, quotes are removed and doubled quotes become one."""
    quoted = raw.startswith('"')
    inner = raw.substr(F.lit(2), F.length(raw) - 2)
    return (
        F.when(raw == "", F.lit(None).cast("string"))
        .when(quoted, F.replace(inner, F.lit('""'), F.lit('"')))
        .otherwise(raw)
    )


def render_timestamp(col: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` plus ``.ffffff`` only when the fraction is nonzero."""
    base = F.date_format(col, "yyyy-MM-dd HH:mm:ss")
    frac = F.date_format(col, "SSSSSS")
    return F.when(frac == "000000", base).otherwise(F.concat(base, F.lit("."), frac))


def render_text(col: Column, data_type: DataType) -> Column:
    """A value as text: strings unchanged, decimals at their scale, timestamps
    as :func:`render_timestamp`, others by their standard cast."""
    if isinstance(data_type, (TimestampNTZType, TimestampType)):
        return render_timestamp(col)
    return col.cast("string")
