"""Table designs for CSV files that nobody has described.

Files of one folder with the same header form one dataset. Its columns get the
narrowest type that the values of all its files fit, and every column is checked
as a key. :func:`design_tables` returns the designs, :func:`designed_table` lays
out the rows of one dataset accordingly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from kiln.operators.keys import ensure_key
from kiln.sources.inferred import fitting_types

WAREHOUSE_TYPES = {"bigint": "NUMBER(38,0)", "double": "FLOAT", "boolean": "BOOLEAN", "timestamp_ntz": "TIMESTAMP_NTZ"}
SPARK_TYPES = {"NUMBER(38,0)": "decimal(38,0)", "FLOAT": "double", "BOOLEAN": "boolean", "TIMESTAMP_NTZ": "timestamp_ntz"}


def find_datasets(files: DataFrame) -> DataFrame:
    """``stage``, ``path`` and the ``dataset`` of each file with a readable header.

    ``files`` comes from :func:`kiln.sources.inferred.split_files`. A dataset is
    called after its least path; ``names`` are its columns.
    """
    headers = files.where("line_no = 1 AND fields IS NOT NULL").select("stage", "path", F.col("fields").alias("names"))
    layouts = headers.groupBy("stage", "names").agg(F.min("path").alias("dataset"), F.count(F.lit(1)).alias("file_count"))
    return headers.join(layouts, ["stage", "names"])


def dataset_rows(files: DataFrame, datasets: DataFrame) -> DataFrame:
    """Data lines that split into as many fields as their header."""
    return (
        files.where("line_no > 1")
        .join(datasets.select("stage", "path", "dataset", F.size("names").alias("width")), ["stage", "path"])
        .where(F.size("fields") == F.col("width"))
        .select("stage", "dataset", "path", "line_no", "fields")
    )


def design_tables(datasets: DataFrame, rows: DataFrame) -> DataFrame:
    """One row per dataset and column: its type, whether it misses values and
    whether it could be the key.

    A key has a value in every row and none twice; fractional numbers are
    measures, not keys. Only columns that pass the first pass over the data, with
    no missing value, have their texts compared.
    """
    column = ["stage", "dataset", "at"]
    values = rows.select("stage", "dataset", F.posexplode("fields").alias("at", "value"))
    fits = fitting_types(F.col("value"))
    counts = values.groupBy(*column).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("value").alias("values"),
        F.max(F.char_length("value")).alias("longest"),
        *[F.count_if(fit).alias(f"fit_{kind}") for kind, fit in fits.items()],
    )
    kind = F.when(F.coalesce("values", F.lit(0)) == 0, "VARCHAR(1)")
    for name in fits:
        kind = kind.when(F.col(f"fit_{name}") == F.col("values"), WAREHOUSE_TYPES[name])
    kind = kind.otherwise(F.concat(F.lit("VARCHAR("), F.col("longest").cast("string"), F.lit(")")))
    counts = counts.withColumn("recommended_type", kind)

    full = counts.where("values = lines AND recommended_type <> 'FLOAT'").select(*column)
    repeated = values.join(full, column, "left_semi").groupBy(*column, "value").count().where("count > 1")
    keys = full.join(repeated, column, "left_anti").withColumn("is_key", F.lit(True))
    layouts = datasets.where("path = dataset").select("stage", "dataset", "file_count", F.posexplode("names").alias("at", "column_name"))
    return (
        layouts.join(counts, column, "left")
        .join(keys, column, "left")
        .select(
            "stage",
            F.col("dataset").alias("path"),
            (F.col("at") + 1).alias("position"),
            "column_name",
            F.coalesce("recommended_type", F.lit("VARCHAR(1)")).alias("recommended_type"),
            F.coalesce(F.col("values") < F.col("lines"), F.lit(False)).alias("nullable"),
            F.coalesce("is_key", F.lit(False)).alias("is_key_candidate"),
            "file_count",
            F.coalesce("lines", F.lit(0)).cast("long").alias("row_count"),
        )
    )


def table_name(stage: str, path: str) -> str:
    """Name of the stored table of a dataset: its file's name in plain letters, and
    a few digits that tell apart files of one name."""
    stem = path.rpartition("/")[2].rpartition(".")[0]
    return f"{re.sub(r'[^a-z0-9]+', '_', stem.lower())}_{hashlib.sha256(f'{stage}/{path}'.encode()).hexdigest()[:8]}"


def column_names(headers: Sequence[str]) -> list[str]:
    """Header names as a table can hold them: an empty one becomes ``column_<n>``,
    one that is there already, in any letter case, gets a number."""
    used: set[str] = set()
    names = []
    for position, header in enumerate(headers, 1):
        base = name = header or f"column_{position}"
        copy = 1
        while name.lower() in used:
            copy += 1
            name = f"{base}_{copy}"
        used.add(name.lower())
        names.append(name)
    return names


def designed_table(rows: DataFrame, columns: Sequence[Row]) -> DataFrame:
    """One dataset's rows under the columns and types of its design.

    ``columns`` are the design's rows in order of position. A table without a key
    candidate gets ``row_key``, the row's number in order of file and line, in front.
    """
    names = [c.column_name for c in columns]
    keyed = any(c.is_key_candidate for c in columns)
    if not keyed:
        rows = ensure_key(rows.select("path", "line_no", "fields"), "row_key", "", ["path", "line_no"])
        names = ["row_key", *names]
    names = column_names(names)
    own = [F.get("fields", F.lit(c.position - 1)).try_cast(SPARK_TYPES.get(c.recommended_type, "string")) for c in columns]
    values = own if keyed else [F.col("row_key"), *own]
    return rows.select(*[value.alias(name) for value, name in zip(values, names)])
