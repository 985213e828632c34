"""Boilerplate lines of a site: menus, footers and notices that a large part of its pages repeat.

A line is judged by its site alone: the pages of the site that hold it, divided by all pages of the site. The fewer
pages there are, the further this share must lie above the limit, so that sites of every size are judged by one rule.
Lines are counted by a 64-bit hash with map-side partial counts, so a line on every page of a huge site
costs one row per task. A site's boilerplate is short by construction (at most the mean number of lines per
page divided by ``max_share``), so it travels as one array per site and the texts are cleaned where the join
puts them, without regrouping lines into pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordweave.llm.columns import free_name
from recordweave.session import cut_lineage

MAX_SHARE = 0.05
# One-sided 95 % confidence that a line's share is above the limit, in standard deviations.
CONFIDENCE = 1.645

# Elements that start a new line of text when a page is shown.
BLOCK_TAGS = ("address|article|aside|blockquote|body|br|dd|div|dl|dt|figcaption|figure|footer|form|h[1-6]|head|header"
              "|hr|html|li|main|nav|ol|option|p|pre|section|table|td|th|title|tr|ul")
ENTITIES = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&#39;": "'", "&nbsp;": " ", "&amp;": "&"}


def html_lines(html: Column) -> Column:
    """The text of a web page with one line per block element; scripts, styles and comments are left out.

    One that is never closed goes on to the end of the page.
    """
    # What is added at the end closes whatever is open and is taken out with it, or by itself.
    closed = F.concat(html, F.lit("<script></script><style></style><!---->"))
    text = F.regexp_replace(closed, r"(?is)<!--.*?-->|<(script|style)\b.*?</\1\s*>", "")
    for line_break in "\n\r":
        text = F.replace(text, F.lit(line_break), F.lit(" "))
    text = F.regexp_replace(text, rf"(?i)</?(?:{BLOCK_TAGS})\b[^>]*>", "\n")
    text = F.regexp_replace(text, r"<[^>]*>", "")
    for entity, character in ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(character))
    return F.trim(F.regexp_replace(text, r" ?\n[ \n]*", "\n"), F.lit("\n "))


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def boilerplate(pages: DataFrame, site_col: str, text_col: str, max_share: float) -> DataFrame:
    """``(site, lines)``: the hashes of each site's boilerplate lines; sites without any are absent."""
    lines = F.filter(F.split(F.col(text_col), "\n"), lambda line: F.trim(line) != "")
    # The null entry stands for the page itself, so that one count gives the pages per line and per site.
    keys = F.concat(F.array(F.lit(None).cast("long")), F.array_distinct(F.transform(
        F.coalesce(lines, F.array().cast("array<string>")), _line_key)))
    # Copies of a page count once; otherwise a text with many copies would itself look like boilerplate.
    different = pages.select(F.col(site_col).alias("site"), keys.alias("lines")).distinct()
    counts = cut_lineage(different.select("site", F.explode("lines").alias("line"))
                         .groupBy("site", "line").agg(F.count(F.lit(1)).alias("pages"))
                         .filter(F.col("line").isNull() | (F.col("pages") > 1)))
    totals = counts.filter("line is null").select(F.col("site").alias("of"), F.col("pages").alias("all_pages"))
    shared = counts.filter("line is not null")
    # The lower end of Wilson's interval for the share is above the limit.
    chance = CONFIDENCE * F.sqrt(max_share * (1 - max_share) * F.col("all_pages"))
    return (shared.join(totals, F.col("site").eqNullSafe(F.col("of")))
            .filter(F.col("pages") - max_share * F.col("all_pages") > chance)
            .groupBy("site").agg(F.collect_set("line").alias("lines")))


def drop_boilerplate(pages: DataFrame, site_col: str, text_col: str = "text", max_share: float = MAX_SHARE,
                     dropped_col: str | None = None) -> DataFrame:
    """``pages`` with its boilerplate lines taken out of ``text_col``; every row stays.

    A line goes when at least two different pages of the site hold it and, with 95 % confidence, more than
    ``max_share`` of its pages do: 2 of 10, 5 of 29 or 62 of 1000 pages at 5 %. Pages with the same lines count as one
    page. Lines are compared
    without outer spaces, a page counts once however often it repeats a line, and blank lines stay. Rows with a null site form one site; a null text
    stays null and a page of nothing but boilerplate ends up empty. ``dropped_col`` adds the number of lines
    taken out. Two lines of a site share a 64-bit hash with a chance of about one in 10^19 per pair.
    """
    found = cut_lineage(boilerplate(pages, site_col, text_col, max_share))
    of, known = free_name(pages, "site_of_lines"), free_name(pages, "boilerplate_lines")
    found = found.select(F.col("site").alias(of), F.col("lines").alias(known))
    joined = pages.join(found, pages[site_col].eqNullSafe(found[of]), "left")
    lines = F.split(F.col(text_col), "\n")
    kept = F.filter(lines, lambda line: ~F.array_contains(F.col(known), _line_key(line)) | (F.trim(line) == ""))
    changes = F.col(known).isNotNull() & F.col(text_col).isNotNull()
    out = {text_col: F.when(changes, F.array_join(kept, "\n")).otherwise(F.col(text_col))}
    if dropped_col:
        out[dropped_col] = F.when(changes, F.size(lines) - F.size(kept)).otherwise(F.lit(0))
    return joined.withColumns(out).drop(of, known)
