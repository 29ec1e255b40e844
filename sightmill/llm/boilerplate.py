"""Remove the lines that a site repeats on many of its own pages, such as menus and footers.

Frequency is relative to the site, so a small site's footer is found as surely as a large one's, and a line that is
boilerplate on one site survives where another merely quotes it. Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    array_remove,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    nullif,
    split,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from sightmill.llm.joins import annotate_documents, join_lookup
from sightmill.llm.workspace import checkpoint_and_free_shuffles

MAX_RATIO = 0.02
MIN_PAGES = 3


def _site_join_key(host: Column | str) -> Column:
    """A join key in which a null host equals a null host."""
    return struct(coalesce(host).alias("host"))


def _trim_line(line: Column) -> Column:
    return btrim(line, lit(" \t\r"))


def find_boilerplate_lines(
    pages: DataFrame,
    host: Column | str = "source",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """The ``site``, ``line_hash``, ``pages`` and ``site_pages`` of the lines that ``remove_boilerplate`` drops.

    Only 8-byte hashes are shuffled, counted beforehand in each task and dealt out by site and line, so neither a
    large site nor a frequent line falls to one task.
    """
    pages = pages.select(_site_join_key(host).alias("site"), "text")
    lines = array_remove(transform(split("text", "\n"), _trim_line), "")
    hashes = array_distinct(transform(lines, lambda line: xxhash64(line)))
    repeated = checkpoint_and_free_shuffles(
        pages.select("site", explode(hashes).alias("line_hash"))
        .groupBy("site", "line_hash")
        .agg(count("*").alias("pages"))
        .where(col("pages") >= min_pages)
    )
    totals = checkpoint_and_free_shuffles(
        pages.groupBy("site").agg(count("*").alias("site_pages"))
    )
    return join_lookup(repeated, totals, "site", "line_hash").where(
        col("pages") / col("site_pages") > max_ratio
    )


def remove_boilerplate(
    pages: DataFrame,
    host: Column | str = "source",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Every page with its site's boilerplate cut out of ``text``, and ``n_lines`` before and ``n_removed_lines``.

    A line is boilerplate if it is on more than ``max_ratio`` of its host's pages, and on at least ``min_pages``,
    which protects the content of tiny sites. A line exactly at the ratio stays. Spaces, tabs and carriage returns
    around a line are ignored, and blank lines always stay. For URLs, pass ``F.try_parse_url(url, F.lit("HOST"))``.

    Each row is a page, repeated or not, and a line counts once per page. Pages with a null host form one site. A
    null text stays null, has no lines and still counts as a page. A page that loses every line stays, with an empty
    text. No rows give no rows.

    A site has fewer boilerplate lines than its mean number of lines per page over ``max_ratio``, however many pages
    it has. So one row per site holds them, and each page is rewritten in place, without being taken apart.
    """
    per_site = checkpoint_and_free_shuffles(
        find_boilerplate_lines(pages, host, max_ratio, min_pages)
        .groupBy(col("site").alias("key"))
        .agg(collect_list("line_hash").alias("hashes"))
    )

    def rewritten(site: Column) -> dict[str, Column]:
        lines = split(nullif("text", lit("")), "\n")

        def is_boilerplate(line: Column) -> Column:
            return site.isNotNull() & array_contains(
                site["hashes"], xxhash64(_trim_line(line))
            )

        return {
            "text": coalesce(
                array_join(F.filter(lines, lambda line: ~is_boilerplate(line)), "\n"),
                "text",
            ),
            "n_lines": zeroifnull(array_size(lines)),
            "n_removed_lines": zeroifnull(array_size(F.filter(lines, is_boilerplate))),
        }

    return annotate_documents(
        pages,
        _site_join_key(host),
        per_site,
        rewritten,
        spread_by=xxhash64("doc_id", "text"),
    )
