"""Remove boilerplate lines that repeat across a site's pages, using only Spark SQL expressions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayhouse.llm.corpus import normalize_documents, restore_null_id, store
from stayhouse.llm.groups import aggregate_with_salts, salted_join_totals

BOILERPLATE_RATIO = 0.1
MIN_PAGES = 3

# HTML elements that start a new line.
BLOCK_ELEMENTS = "article|aside|blockquote|br|div|footer|h[1-6]|header|hr|li|main|nav|ol|p|pre|section|table|title|tr|ul"
# Common HTML entities. `&amp;` must come last to avoid double decoding.
ENTITIES = {
    "&nbsp;": " ",
    "&copy;": "©",
    "&middot;": "·",
    "&quot;": '"',
    "&#39;": "'",
    "&lt;": "<",
    "&gt;": ">",
    "&amp;": "&",
}


def extract_host(url: Column) -> Column:
    """Return the lowercased hostname, or null if the URL has none."""
    host = F.regexp_extract(
        url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)", 1
    )
    return F.nullif(F.lower(host), F.lit(""))


def extract_visible_text(html: Column) -> Column:
    """Extract text from HTML with one line per block element, removing scripts, styles, comments and tags."""
    block_tag = rf"/?(?:{BLOCK_ELEMENTS})\b"
    markup_pattern = rf"(?is)<(?:(script|style)\b.*?(?:</\1\s*>|\z)|!--.*?(?:-->|\z)|(?!{block_tag})[/!a-z][^<>]*+>)"
    blocks = F.split(
        F.regexp_replace(html, markup_pattern, ""), rf"(?i)<{block_tag}[^<>]*+>"
    )
    text = F.array_join(F.array_remove(blocks, ""), "\n")
    return reduce(
        lambda acc, entity: F.replace(acc, F.lit(entity), F.lit(ENTITIES[entity])),
        ENTITIES,
        text,
    )


def drop_boilerplate_lines(
    pages: DataFrame, ratio: float = BOILERPLATE_RATIO, min_pages: int = MIN_PAGES
) -> DataFrame:
    """Return each page's `doc_id`, `host`, cleaned `text`, original `n_lines` and `n_dropped`.

    Reads `doc_id`, `host` and `text`. A line is boilerplate for a host if it appears on more than
    `ratio` of that host's pages and on at least `min_pages` pages. The minimum keeps very small sites
    from losing all their content. Every occurrence of the line on that host is removed.

    Text is split on line feeds, and lines are compared by a 64-bit hash after trimming spaces, tabs
    and carriage returns. Counting shuffles only the hashes, and the positions to drop are joined back
    to the text on `doc_id`, so hot hosts and hot lines don't cause skew.

    Blank lines and all lines of pages with a null host are kept. Null text is treated as empty: it has
    no lines but still counts as a page. Rows are deduplicated by id, including null ids, keeping the
    lexicographically greatest text. Empty input returns an empty result.
    """
    lines_col = (
        F.when(F.col("text") != "", F.split("text", "\n"))
        .otherwise(F.array())
        .alias("lines")
    )
    page_lines = store(
        normalize_documents(pages, "host").select("doc_id", "host", lines_col),
        "page-lines",
    )
    pages_with_host = page_lines.filter("host IS NOT NULL")
    occurrences = store(_line_occurrences(pages_with_host), "line-hashes")

    boilerplate = compute_line_frequencies(
        pages_with_host, occurrences, min_pages
    ).filter(F.col("share") > ratio)
    dropped_positions = (
        salted_join_totals(occurrences, boilerplate, ["host", "line"])
        .groupBy("doc_id")
        .agg(F.collect_list("position").alias("dropped"))
    )

    kept_positions = F.expr(
        "array_except(transform(lines, (line, position) -> position), dropped)"
    )
    return (
        page_lines.join(dropped_positions, "doc_id", "left")
        .withColumn("dropped", F.coalesce("dropped", F.array()))
        .select(
            restore_null_id(),
            "host",
            F.array_join(
                F.transform(kept_positions, lambda position: F.col("lines")[position]),
                "\n",
            ).alias("text"),
            F.size("lines").cast("bigint").alias("n_lines"),
            F.size("dropped").cast("bigint").alias("n_dropped"),
        )
    )


def compute_line_frequencies(
    pages: DataFrame, occurrences: DataFrame, min_pages: int
) -> DataFrame:
    """Compute the `share` of a `host`'s pages containing each `line`, for lines on at least `min_pages` pages.

    The result has the same format as the output of `aggregate_with_salts`. Each line is joined to its
    host's page count using the salt of one of its pages, which spreads a hot host across partitions.
    """
    sample_doc_id = F.min_by("doc_id", F.xxhash64("doc_id", "line")).alias("doc_id")
    line_counts = aggregate_with_salts(
        occurrences,
        ["host", "line"],
        F.count_if("first_on_page").alias("pages"),
        sample_doc_id,
    )
    host_counts = aggregate_with_salts(
        pages, ["host"], F.count("*").alias("host_pages")
    )
    return salted_join_totals(
        line_counts.filter(F.col("pages") >= min_pages), host_counts, ["host"]
    ).selectExpr("* EXCEPT (doc_id, pages, host_pages)", "pages / host_pages AS share")


def _line_occurrences(pages: DataFrame) -> DataFrame:
    """Return the hash and position of each non-blank line, sorting each page's hashes to detect duplicates."""

    def hash_line(line: Column, position: Column) -> Column:
        return F.struct(
            F.xxhash64(F.btrim(line, F.lit(" \t\r"))).alias("line"),
            position.alias("position"),
        )

    def flag_first_occurrence(entry: Column, index: Column) -> Column:
        return entry.withField(
            "first_on_page",
            ~entry["line"].eqNullSafe(F.get("entries", index - 1)["line"]),
        )

    return (
        pages.select(
            "doc_id",
            "host",
            F.sort_array(F.transform("lines", hash_line)).alias("entries"),
        )
        .select(
            "doc_id", "host", F.inline(F.transform("entries", flag_first_occurrence))
        )
        .filter(F.col("line") != F.xxhash64(F.lit("")))
    )
