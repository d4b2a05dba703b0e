"""Removing boilerplate lines: those on too large a share of a site's pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.common import SPACE_CHARS, beside_other_columns, stored
from kiln.sources.tables import read_table

MAX_SHARE = 0.1
# Every site counts as having so many more pages without the line, so that a share
# found on few pages weighs less.
PRIOR_PAGES = 8
# Sites with more than one part in so many of all pages are split for the last join.
PARTS = 1000


def host_of(url: Column) -> Column:
    """Host of a URL in lower case, without user, port or a leading ``www.``."""
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    return F.when(host != "", F.regexp_replace(host, r"^www\.", ""))


def html_text(html: Column) -> Column:
    """Text of a page with a line per block; scripts, styles and comments go."""
    text = F.regexp_replace(html, r"(?is)<!--.*?-->|<(script|style)\b[^>]*>.*?</\1\s*>", "")
    text = F.regexp_replace(text, r"(?i)</?(?:p|div|li|ul|ol|h[1-6]|br|hr|tr|table|title|head|body|nav|article|section|header|footer)\b[^>]*>", "\n")
    text = F.regexp_replace(text, r"<[^>]*>", "")
    for name, char in (("lt", "<"), ("gt", ">"), ("quot", '"'), ("#39", "'"), ("nbsp", " "), ("amp", "&")):
        text = F.replace(text, F.lit(f"&{name};"), F.lit(char))
    return text


def _lines(text: Column) -> Column:
    """Lines that hold anything, without white space around them."""
    lines = F.transform(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACE_CHARS)))
    return F.filter(lines, lambda x: x != "")


@beside_other_columns("host", "text")
def drop_site_lines(pages: DataFrame, max_share: float = MAX_SHARE, prior_pages: int = PRIOR_PAGES) -> DataFrame:
    """Drop lines that more than ``max_share`` of their host's other pages contain.

    ``pages`` has host and text. A line counts once per page. Its share is that of the
    pages beside the one it is read on, ``prior_pages`` pages without it included. A
    line that only copies of one page hold stays.
    ``text`` becomes the lines kept, joined by newlines; ``n_lines`` and
    ``n_dropped`` are added. Null hosts form a host of their own. A null text
    stays null and has no lines. Repeated rows count as further pages.
    """
    lined = pages.withColumn("_host", F.coalesce(F.concat(F.lit("="), F.col("host")), F.lit("")))
    # Stored, because texts may be costly to extract and are read twice.
    lined = stored(lined.withColumn("_row", F.monotonically_increasing_id()), "page-texts")
    text_hash = F.xxhash64("text").alias("page")
    lines = F.array_distinct(F.transform(_lines(F.coalesce("text", F.lit(""))), lambda x: F.xxhash64(x)))
    # One pass counts pages per line and, under a null line, per host.
    counts = (
        lined.select("_host", text_hash, F.explode(F.concat(F.array(F.lit(None).cast("long")), lines)).alias("line"))
        .groupBy("_host", "line")
        .agg(F.count(F.lit(1)).alias("n"), (F.min("page") != F.max("page")).alias("differ"))
        .filter("line IS NULL OR (n > 1 AND differ)")
        .drop("differ")
    )
    counts = stored(counts, "line-counts")
    total = counts.filter("line IS NULL").select("_host", F.col("n").alias("pages"))
    frequent = counts.filter(F.col("line").isNotNull()).join(total, "_host")
    share = (F.col("n") - 1) / (F.col("pages") - 1 + prior_pages)
    # A host has at most about (lines per page / max_share) such lines, whatever its size.
    dropped = frequent.filter(share > max_share).groupBy("_host", "pages").agg(F.collect_list("line").alias("_drop"))
    # Fewer than PARTS hosts are large; their pages are dealt over several parts.
    part_pages = (total.agg(F.sum("pages")).first()[0] or 0) / PARTS
    parts = F.ceil(F.col("pages") / F.lit(max(part_pages, 1.0))).cast("int")
    large = F.broadcast(total.filter(F.col("pages") > part_pages).select("_host", parts.alias("_parts")))
    dropped = dropped.select("_host", "_drop", F.explode(F.sequence(F.lit(0), parts - 1)).alias("_part"))
    lined = lined.join(large, "_host", "left")
    lined = lined.withColumn("_part", F.pmod(F.xxhash64("_row"), F.coalesce("_parts", F.lit(1))).cast("int"))
    kept = F.when(F.col("_drop").isNull(), F.col("_lines")).otherwise(
        F.filter("_lines", lambda x: ~F.array_contains("_drop", F.xxhash64(x)))
    )
    return (
        lined.join(dropped, ["_host", "_part"], "left")
        .withColumn("_lines", _lines(F.coalesce("text", F.lit(""))))
        .withColumn("_kept", kept)
        .withColumns(
            {
                "n_lines": F.size("_lines"),
                "n_dropped": F.size("_lines") - F.size("_kept"),
                "text": F.when(F.col("text").isNotNull(), F.array_join("_kept", "\n")),
            }
        )
        .select(*pages.columns, "n_lines", "n_dropped")
    )


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Text of every web page without its site's boilerplate lines."""
    pages = read_table(spark, root, "pages")
    return drop_site_lines(pages.select("page_id", host_of(F.col("url")).alias("host"), html_text(F.col("html")).alias("text")))
