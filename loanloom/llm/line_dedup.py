"""Boilerplate removal: drop lines that appear on too large a fraction of a site's pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.llm.columns import let, evaluate_once, unique_column_name, expand_struct
from loanloom.llm.jaccard_join import find_text_components
from loanloom.llm.parity_sketch import Similarity
from loanloom.llm.workspace import Workspace, materialize

MAX_RATIO = 0.01
MIN_PAGES = 3

_TRIM_CHARS = " \t\x0b\x0c\r"


def extract_host(url: Column | str) -> Column:
    """Return the URL's lowercase host without a leading `www.`, or null if it has no host."""
    return F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")


def remove_boilerplate(
    docs: DataFrame,
    site: Column | str = "source",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Remove lines from `text` that appear on more than `max_ratio` of their site's pages.

    A line must also appear on at least `min_pages` pages, so small sites are not emptied. Lines
    are split on line feeds and trimmed for comparison. Blank lines and lines exactly at the ratio
    are kept. All rows are returned, with `n_lines` and `n_lines_dropped` added.

    Rows with the same site and text count as one page regardless of ID, so duplicating a text
    never makes it boilerplate. Each line counts once per page. Rows with a null site are grouped
    as one site. Null text stays null and has zero lines; empty text stays empty.

    Only line hashes are counted, using partial aggregation. Removals are joined back to the texts
    by page, which avoids skew from large sites or very frequent lines.
    """
    annotated, cleaned_col = _with_cleaned_text(docs, site, max_ratio, min_pages)
    return expand_struct(annotated, F.col(cleaned_col)).drop(cleaned_col)


def strip_boilerplate(
    docs: DataFrame,
    site: Column | str = "source",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Like `remove_boilerplate`, but add no columns and drop boilerplate-only pages."""
    annotated, cleaned_col = _with_cleaned_text(docs, site, max_ratio, min_pages)
    cleaned = F.col(cleaned_col)
    has_content = (cleaned.n_lines_dropped == 0) | cleaned.text.rlike(r"\S")
    return (
        annotated.filter(has_content).withColumn("text", cleaned.text).drop(cleaned_col)
    )


def strip_boilerplate_before_dedup(
    docs: DataFrame,
    site: Column | str = "source",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
    similarity: Similarity = Similarity(),
) -> DataFrame:
    """Strip boilerplate while keeping near-duplicate groups intact for `drop_near_duplicates`.

    Near-duplicates within a site count as one page; otherwise only their differing lines would
    remain. Finding them requires a Jaccard join, which also runs in Spark SQL. Boilerplate-only
    pages are left unchanged, so all rows are returned, with no added columns.
    """
    annotated, cleaned_col = _with_cleaned_text(
        docs, site, max_ratio, min_pages, similarity
    )
    cleaned_text = F.col(cleaned_col).text
    text = F.when(cleaned_text.rlike(r"\S"), cleaned_text).otherwise(F.col("text"))
    return annotated.withColumn("text", text).drop(cleaned_col)


def _with_cleaned_text(
    docs: DataFrame,
    site: Column | str,
    max_ratio: float,
    min_pages: int,
    similarity: Similarity | None = None,
) -> tuple[DataFrame, str]:
    """Add a struct of cleaned text and line counts; return the DataFrame and the column name."""
    site = F.col(site) if isinstance(site, str) else site
    site_hash = F.xxhash64(site, site.isNull())
    page_key = F.struct("doc_id", F.xxhash64(site_hash, "text").alias("content"))
    with Workspace(docs.sparkSession, "lines") as workspace:
        pages = workspace.store(
            docs.select(
                page_key.alias("page"),
                site_hash.alias("site"),
                F.transform(_split_lines(), _line_hash).alias("lines"),
                *([F.xxhash64("text").alias("text_hash")] if similarity else []),
            )
        )
        grouped_pages = pages.withColumn("original", F.col("page.content"))
        if similarity is not None:
            texts = docs.select(F.xxhash64(page_key).alias("doc_id"), "text")
            grouped_pages = _group_near_duplicates(
                grouped_pages, texts, similarity, workspace
            )
        boilerplate = _find_boilerplate_lines(
            grouped_pages, max_ratio, min_pages, workspace
        )
        page_lines = pages.select(
            "page", "site", F.posexplode("lines").alias("line_no", "line")
        )
        matched_lines = page_lines.join(boilerplate, ["site", "line"], "left_semi")
        removals = materialize(
            matched_lines.groupBy("page").agg(F.collect_set("line_no").alias("nos")),
            "drops",
        )

    key_col, dropped_col, cleaned_col = (
        unique_column_name(docs, name) for name in ("page", "dropped", "cleaned")
    )
    # Removals grow with the corpus, so they are never broadcast; a hash join avoids sorting texts.
    removals = removals.toDF(key_col, dropped_col).hint("shuffle_hash")
    joined = docs.withColumn(key_col, page_key).join(removals, key_col, "left")
    cleaned = let(
        _split_lines(), lambda lines: _remove_lines(lines, F.col(dropped_col))
    )
    return (
        joined.withColumn(cleaned_col, evaluate_once(cleaned)).drop(
            key_col, dropped_col
        ),
        cleaned_col,
    )


def _group_near_duplicates(
    pages: DataFrame, texts: DataFrame, similarity: Similarity, workspace: Workspace
) -> DataFrame:
    """Return each page's `site` and `lines`, with its near-duplicate group ID as `original`."""
    components = find_text_components(texts, similarity, workspace)
    joined = pages.join(components.hint("shuffle_hash"), "text_hash", "left")
    group_id = F.coalesce("component", "original").alias("original")
    return workspace.store(joined.select("site", "lines", group_id))


def _find_boilerplate_lines(
    pages: DataFrame, max_ratio: float, min_pages: int, workspace: Workspace
) -> DataFrame:
    """Return the (`site`, `line`) pairs that are boilerplate, counting each `original` once."""
    n_pages = F.count_distinct("original")
    site_sizes = workspace.store(pages.groupBy("site").agg(n_pages.alias("site_pages")))
    lines = pages.select(
        "site", "original", F.explode(F.array_distinct("lines")).alias("line")
    )
    line_counts = (
        lines.dropna().groupBy("site", "line").agg(n_pages.alias("line_pages"))
    )
    frequent_lines = workspace.store(
        line_counts.filter(F.col("line_pages") >= min_pages)
    )
    boilerplate = frequent_lines.join(site_sizes, "site").filter(
        F.expr("line_pages / site_pages") > max_ratio
    )
    return workspace.store(boilerplate.select("site", "line"))


def _split_lines() -> Column:
    return F.split("text", "\n")


def _line_hash(line: Column) -> Column:
    """Return the hash of the trimmed line, or null if it is blank."""
    trimmed = F.btrim(line, F.lit(_TRIM_CHARS))
    return F.when(trimmed != "", F.xxhash64(trimmed))


def _remove_lines(lines: Column, dropped_indices: Column) -> Column:
    kept_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), dropped_indices
    )
    cleaned_text = F.array_join(F.transform(kept_indices, lambda i: lines[i]), "\n")
    return F.struct(
        F.when(dropped_indices.isNull(), F.col("text"))
        .otherwise(cleaned_text)
        .alias("text"),
        F.coalesce(F.array_size(lines), F.lit(0)).cast("bigint").alias("n_lines"),
        F.coalesce(F.array_size(dropped_indices), F.lit(0))
        .cast("bigint")
        .alias("n_lines_dropped"),
    )
