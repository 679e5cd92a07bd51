"""Extract the main text of web pages by removing each site's template.

Every element subtree is hashed, and Spark counts how many pages of a host contain each hash.
Recurring subtrees make up the host's template and are removed. Frequency cannot detect boilerplate
on a single-page host, or comments and ads that differ on every page, so elements that the page's
own markup identifies as boilerplate are removed as well.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    struct,
    when,
)
from xxhash import xxh3_64_intdigest

from pixelferry.llm.frames import (
    lookup_join,
    salted_lookup_join,
    unique_column_name,
    sanitize_text,
)
from pixelferry.llm.page import Page
from pixelferry.llm.urls import url_host
from pixelferry.llm.words import apply_text_udf
from pixelferry.session import scratch_folder
from pixelferry.sinks.tables import materialize, save_table


@dataclass(frozen=True)
class RecurrenceThreshold:
    """Minimum count and fraction of a host's pages that must contain a recurring subtree."""

    pages: int
    share: float

    def __post_init__(self) -> None:
        if self.share <= 0:
            raise ValueError(
                "the share must be positive, since it bounds the size of a template"
            )


def site_templates(
    pages: DataFrame,
    *,
    recurring: RecurrenceThreshold = RecurrenceThreshold(pages=3, share=0.01),
    site_wide: RecurrenceThreshold = RecurrenceThreshold(pages=8, share=0.6),
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Return ``n_rows`` and the ``recurring`` and ``site_wide`` subtree hashes for each ``host``.

    Pages are deduplicated by article, so mirrors and duplicate rows cannot cause an article to be
    classified as template. Each hash list holds at most 1 / share times as many subtrees as an
    average page. Pages without a host are grouped under null, which has no template.
    """
    outline = apply_text_udf(
        _extract_outlines,
        "struct<article: long, subtrees: array<long>>",
        sanitize_text(html),
    )
    outlines = (
        pages.select(url_host(col(url)).alias("host"), outline.alias("outline"))
        .groupBy("host", "outline.article")
        .agg(F.max("outline.subtrees").alias("subtrees"), count("*").alias("n_rows"))
    )
    join_keys = {"host": col("host")}

    def collect_subtrees(threshold: RecurrenceThreshold) -> Column:
        min_count = greatest(
            lit(threshold.pages), threshold.share * col("site.n_articles")
        )
        return collect_list(when(col("count") >= min_count, col("subtree")))

    with scratch_folder(pages.sparkSession, "outlines") as scratch_dir:
        outlines = save_table(outlines, f"{scratch_dir}/outlines")
        host_stats = outlines.groupBy("host").agg(
            F.sum("n_rows").alias("n_rows"), count("*").alias("n_articles")
        )
        subtree_counts = (
            outlines.where(col("host").isNotNull())
            .select("host", explode("subtrees").alias("subtree"))
            .groupBy("host", "subtree")
            .count()
            .where(col("count") >= min(recurring.pages, site_wide.pages))
        )
        subtree_counts = save_table(subtree_counts, f"{scratch_dir}/counts")
        host_lookup = subtree_counts.groupBy("host").agg(count("*").alias("n_rows"))
        host_lookup = host_lookup.join(host_stats.drop("n_rows"), "host")
        hash_lists = (
            salted_lookup_join(
                subtree_counts, host_lookup, join_keys, "site", col("subtree")
            )
            .groupBy("host")
            .agg(
                collect_subtrees(recurring).alias("recurring"),
                collect_subtrees(site_wide).alias("site_wide"),
            )
        )
        templates = lookup_join(host_stats, hash_lists, join_keys, "lists")
        return materialize(
            templates.select("host", "n_rows", "lists.recurring", "lists.site_wide"),
            "templates",
        )


def extract_main_text(
    pages: DataFrame,
    templates: DataFrame | None = None,
    *,
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Add each page's main ``text`` and its recurring subtree count, ``template_subtrees``.

    The text is the article without menus, headers, footers, sidebars, notices, ads, forms,
    scripts, styles and comments. Character references are decoded, whitespace within a block is
    collapsed to a single space, and blocks are joined with newlines.

    All rows are preserved, including duplicates, and pages are never truncated. A null, empty or
    textless page yields an empty string. A page without a usable URL is cleaned using only its
    markup. Existing columns with either output name are overwritten; all others pass through.

    Args:
        templates: Output of :func:`site_templates`. Computed from ``pages`` by default.
    """
    if templates is None:
        templates = site_templates(pages, url=url, html=html)
    template_col = unique_column_name(pages, "site")
    result_col = unique_column_name(pages, "found")
    join_keys = {"host": url_host(col(url))}
    joined = salted_lookup_join(
        pages, templates, join_keys, template_col, struct(url, html)
    )
    extract_udf = arrow_udf(
        _extract_main_text_batch, "struct<text: string, template_subtrees: int>"
    )
    hash_lists = (
        coalesce(col(template_col)[name], array())
        for name in ("recurring", "site_wide")
    )
    extracted = joined.withColumn(
        result_col, extract_udf(sanitize_text(html), *hash_lists)
    )
    output_columns = {
        name: col(result_col)[name] for name in ("text", "template_subtrees")
    }
    return extracted.withColumns(output_columns).drop(template_col, result_col)


def _extract_outlines(htmls: pa.Array) -> pa.Array:
    outline_type = pa.struct({"article": pa.int64(), "subtrees": pa.list_(pa.int64())})
    rows = [
        (xxh3_64_intdigest(page.declared_text().encode()) >> 1, page.subtree_hashes())
        for page in map(Page, htmls.to_pylist())
    ]
    return pa.array(rows, outline_type)


def _extract_main_text_batch(
    htmls: pa.Array, recurring: pa.Array, site_wide: pa.Array
) -> pa.Array:
    rows = []
    for html, *hash_lists in zip(htmls, recurring, site_wide):
        page = Page(html.as_py())
        page_hashes = set(page.subtree_hashes())
        matched_hashes = [
            page_hashes.intersection(hashes.values.to_numpy().tolist())
            for hashes in hash_lists
        ]
        rows.append((page.main_text(*matched_hashes), len(matched_hashes[0])))
    return pa.array(
        rows, pa.struct({"text": pa.string(), "template_subtrees": pa.int32()})
    )
