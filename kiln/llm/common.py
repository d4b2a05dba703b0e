"""Word patterns, small literal tables and stored intermediate tables."""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.session import fresh_dir, materialize

# A word is a run of characters that are no ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"
SPACE_CHARS = " \t\n\x0b\x0c\r"


def word_count(text: Column) -> Column:
    """Number of words of ``text``; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the cluster's shared folder and read back, so that
    later passes and retries start from the stored rows."""
    return materialize(df, fresh_dir(df.sparkSession, "llm", name))


def literal_table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """A small table held in the plan itself; it needs no Python on executors."""
    data = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return spark.range(1).select(F.inline(data))


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def beside_other_columns(*used: str) -> Callable:
    """For functions of a table: hide all columns but ``used`` while they run, so
    that no other column can clash with theirs. The hidden ones return under
    their names, unless the function itself adds a column of that name."""

    def decorate(function: Callable) -> Callable:
        @wraps(function)
        def run(table: DataFrame, *args, **kwargs) -> DataFrame:
            others = [c for c in table.columns if c.lower() not in used]
            prefix = "other "
            while any(c.startswith(prefix) for c in table.columns):  # calls may be nested
                prefix = f"_{prefix}"
            hidden = {c: f"{prefix}{i}" for i, c in enumerate(others)}
            out = function(table.withColumnsRenamed(hidden), *args, **kwargs)
            added = {c.lower() for c in out.columns}
            back = {h: c for c, h in hidden.items()}
            lost = [h for h, c in back.items() if c.lower() in added]
            return out.drop(*lost).withColumnsRenamed(back)

        return run

    return decorate
