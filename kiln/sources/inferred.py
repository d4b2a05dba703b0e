"""CSV files without a contract: names from the header, types from the values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.functions.text import csv_fields, csv_value, csv_well_formed, strip_line_end
from kiln.sources.landing import INTEGER_TEXT, NUMBER_TEXT, TIMESTAMP_TEXT, list_landing_files, read_versions

FILE = ["stage", "path"]

# Field texts that stand for a missing value, besides the empty text.
MISSING = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


def fitting_types(value: Column) -> dict[str, Column]:
    """Whether a present value is of a type, the narrowest type first."""
    return {
        "bigint": value.rlike(INTEGER_TEXT) & value.try_cast("bigint").isNotNull(),
        "double": value.rlike(NUMBER_TEXT),
        "boolean": value.rlike(r"^(?i:true|false)\z"),
        "timestamp_ntz": value.rlike(TIMESTAMP_TEXT) & value.try_cast("timestamp_ntz").isNotNull(),
    }


def split_files(lines: DataFrame) -> DataFrame:
    """Lines of each CSV file's latest version as ``fields``, missing values null.

    ``fields`` is null where a line breaks the quoting rules. The header (line 1)
    keeps its texts as they are, less a byte-order mark.
    """
    csv = lines.where(F.col("path").rlike(r"(?i)\.csv\z"))
    header = F.col("line_no") == 1
    text = strip_line_end(F.col("line"))
    text = F.when(header, F.regexp_replace(text, r"^\x{FEFF}", "")).otherwise(text)
    value = lambda raw: F.coalesce(csv_value(raw), F.lit(""))
    present = lambda v: F.when((v != "") & ~v.isin(*MISSING), v)
    return (
        read_versions(csv, list_landing_files(csv))
        .select(*FILE, "line_no", F.when(csv_well_formed(text), F.transform(csv_fields(text), value)).alias("fields"))
        .withColumn("fields", F.when(header, F.col("fields")).otherwise(F.transform("fields", present)))
    )


def file_schemas(files: DataFrame) -> DataFrame:
    """One row per file and header field: its name, type and numbers of values.

    ``files`` comes from :func:`split_files`. Data lines with another number of
    fields than the header count as ``skipped_lines``. Values are counted per
    width of line first, so the data is combined before it meets the headers.
    """
    width = F.coalesce(F.size("fields"), F.lit(0))
    # A line that doesn't split counts as one of width 0, with one empty field.
    fields = F.coalesce("fields", F.array(F.lit(None).cast("string")))
    values = files.where("line_no > 1").select(
        *FILE, F.when(F.col("fields").isNull(), 0).otherwise(width).alias("width"), F.posexplode(fields).alias("at", "value")
    )
    fits = fitting_types(F.col("value"))
    counts = values.groupBy(*FILE, "width", "at").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("value").alias("values"),
        *[F.count_if(fit).alias(f"fit_{kind}") for kind, fit in fits.items()],
    )
    data_lines = counts.where("at = 0").groupBy(*FILE).agg(F.sum("lines").alias("data_lines"))
    header = files.where("line_no = 1 AND fields IS NOT NULL").select(
        *FILE, F.size("fields").alias("width"), F.posexplode("fields").alias("at", "column_name")
    )
    kind = F.when(F.coalesce("values", F.lit(0)) == 0, "string")
    for name in fits:
        kind = kind.when(F.col(f"fit_{name}") == F.col("values"), name)
    number = lambda c: F.coalesce(c, F.lit(0))
    return (
        header.join(counts, [*FILE, "width", "at"], "left")
        .join(data_lines, FILE, "left")
        .select(
            *FILE,
            (F.col("at") + 1).alias("position"),
            "column_name",
            kind.otherwise("string").alias("data_type"),
            number("values").alias("value_count"),
            (number("lines") - number("values")).alias("missing_count"),
            (number("data_lines") - number("lines")).alias("skipped_lines"),
        )
    )


def typed_rows(files: DataFrame, schemas: DataFrame) -> DataFrame:
    """The files' data lines with each field under its name and inferred type.

    Files differ in their columns, so a row holds a list of ``name`` and
    ``value``, a variant of the column's type. :func:`file_table` lays out one
    file's rows as columns.
    """
    columns = schemas.groupBy(*FILE).agg(
        F.sort_array(F.collect_list(F.struct("position", "column_name", "data_type"))).alias("columns")
    )

    def typed(column: Column, value: Column) -> Column:
        as_type = lambda kind: value.try_cast(kind).cast("variant")
        kind = column["data_type"]
        out = F.when(kind == "string", value.cast("variant"))
        for name in ("bigint", "double", "boolean", "timestamp_ntz"):
            out = out.when(kind == name, as_type(name))
        return F.struct(column["column_name"].alias("name"), out.alias("value"))

    return (
        files.where("line_no > 1")
        .join(columns, FILE)
        .where(F.size("fields") == F.size("columns"))
        .select(*FILE, "line_no", F.zip_with("columns", "fields", typed).alias("fields"))
    )


def file_table(rows: DataFrame, schemas: DataFrame, stage: str, path: str) -> DataFrame:
    """One file's rows of :func:`typed_rows` as a table with its own columns."""
    own = (F.col("stage") == stage) & (F.col("path") == path)
    columns = schemas.where(own).orderBy("position").collect()  # one row per header field
    value = lambda c: F.variant_get(F.get("fields", c.position - 1)["value"], "$", c.data_type)
    return rows.where(own).select("line_no", *[value(c).alias(c.column_name) for c in columns])
