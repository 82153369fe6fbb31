"""Remove boilerplate lines that a site repeats on many of its pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendwise.llm.shared import hot_values, join_salted, stored

RATIO = 0.3  # a line on more than this share of a site's pages is boilerplate
LEAST_PAGES = 2  # on a single page it never is

NO_TEXT = "(?is)<script\\b.*?</script\\s*>|<style\\b.*?</style\\s*>|<!--.*?-->"
# The rest of a tag after its name.  A quoted value may hold any character; elsewhere a '<' shows that this is no tag.
TAG_END = "[^<>=]*+(?:=\\s*+(?:\"[^\"]*+\"|'[^']*+')?+[^<>=]*+){0,200}+>"
BLOCK_TAG = (
    "(?i)</?(?:address|article|aside|blockquote|body|br|dd|div|dl|dt|footer|form|h[1-6]|head|header|hr|html|li|main|nav|ol|"
    "option|p|pre|section|table|td|th|title|tr|ul)\\b" + TAG_END
)
OTHER_TAG = "<(?:/?[A-Za-z]|[!?])" + TAG_END  # a '<' before anything else is text, as in 'a < b'


def text_lines(html: Column) -> Column:
    """The visible lines of a page: text between block tags, without markup or outer spaces."""
    text = F.regexp_replace(F.coalesce(html, F.lit("")), NO_TEXT, " ")
    text = F.regexp_replace(F.regexp_replace(text, BLOCK_TAG, "\n"), OTHER_TAG, "")
    return F.array_remove(F.split(F.regexp_replace(text, "^\\s+|\\s+$", ""), "\\s*\\n\\s*"), "")


def host(url: Column) -> Column:
    """The lower-cased host of ``url``, empty if there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), "^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))


def digest(line: Column) -> Column:
    return F.unhex(F.md5(line))


def drop_boilerplate(pages: DataFrame, ratio: float = RATIO, least_pages: int = LEAST_PAGES) -> DataFrame:
    """The text of each page without the lines that more than ``ratio`` of its host's pages contain.

    Returns ``page_id``, ``host``, ``lines``, ``dropped`` (numbers of lines)
    and ``text``.  A line counts once for each page however often the page
    repeats it, but all its repetitions go.  Pages without a host keep all
    lines; null and empty pages have none.  Repeated rows count as pages of
    their own.  An empty table gives no rows; other columns are not looked at.
    """
    pages = stored(pages.select("page_id", host(F.col("url")).alias("host"), text_lines(F.col("html")).alias("line")), "page-lines")
    totals = pages.where("host != ''").groupBy("host").agg(F.count("*").alias("pages"))
    counts = (
        pages.where("host != ''")
        .select("host", F.explode(F.array_distinct(F.transform("line", digest))).alias("digest"))
        .groupBy("host", "digest")
        .agg(F.count("*").alias("found"))
        .where(F.col("found") >= least_pages)
    )
    # A host has at most (lines on a page / ratio) such lines, so one row can hold them.
    repeated = (
        counts.join(totals, "host")
        .where(F.col("found") > ratio * F.col("pages"))
        .groupBy("host")
        .agg(F.collect_list("digest").alias("boilerplate"))
    )
    marked = join_salted(pages, repeated, "host", "page_id", hot_values(pages, "host"))
    kept = F.when(F.col("boilerplate").isNull(), F.col("line")).otherwise(
        F.filter("line", lambda x: ~F.array_contains("boilerplate", digest(x)))
    )
    return marked.withColumn("kept", kept).select(
        "page_id",
        "host",
        F.size("line").alias("lines"),
        (F.size("line") - F.size("kept")).alias("dropped"),
        F.concat_ws("\n", "kept").alias("text"),
    )
