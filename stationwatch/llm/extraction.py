"""Extract the main text of web pages using per-host template consensus.

Single-page extraction can pick the wrong container, such as a long comment thread under a short article.
Pages from the same host share templates, so each page votes for the DOM path (tags and classes) of its
best container. Spark aggregates the votes per host, and each page is re-extracted at its host's top path.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationwatch.llm.batches import map_rows
from stationwatch.llm.markup import Page
from stationwatch.llm.tables import join_lookup
from stationwatch.llm.words import null_to_empty
from stationwatch.operators.ordering import keep_top_n_per_key


def extract_main_text(
    pages: DataFrame, max_templates: int = 8, min_votes: int = 2
) -> DataFrame:
    """Return one row per input row: page_id, url, text, n_chars, by_consensus.

    The text excludes menus, headers, footers, sidebars, notices, adverts, forms, scripts and comments.
    Character references are decoded, and runs of ASCII whitespace and block boundaries collapse to one
    space. A page with no host, or with none of its host's top paths, falls back to its own best container
    and has `by_consensus` set to false.

    Null and empty pages produce an empty string. There is no limit on page length or nesting depth.
    Duplicate rows each vote and each get a result, null ids and URLs are passed through, and empty input
    gives an empty result.
    """
    host = F.lower(F.regexp_extract("url", r"://([^/?#]*)", 1))
    pages = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("binary").alias("address"),
        null_to_empty("html").cast("binary").alias("html"),
        F.when(host != "", F.xxhash64(host)).alias("host"),
    )
    pages_with_paths = join_lookup(
        pages, _select_top_paths(pages, max_templates, min_votes), ["host"]
    )
    schema = "page_id long, url binary, text string, n_chars long, by_consensus boolean"
    texts = map_rows(
        pages_with_paths.select("page_id", "address", "html", "paths"),
        _extract_partition,
        schema,
    )
    return texts.withColumn("url", F.col("url").cast("string"))


def _select_top_paths(
    pages: DataFrame, max_templates: int, min_votes: int
) -> DataFrame:
    """Return each host's top `max_templates` paths by votes, breaking ties by higher score, then lower hash."""
    pages_with_host = pages.filter("host IS NOT NULL").select("host", "html")
    votes = map_rows(
        pages_with_host, _emit_path_votes, "host long, path long, score long"
    )
    vote_counts = votes.groupBy("host", "path").agg(
        F.count("*").alias("votes"), F.sum("score").alias("score")
    )
    sort_key = F.struct(
        (-F.col("votes")).alias("votes"), (-F.col("score")).alias("score"), "path"
    )
    candidates = vote_counts.filter(F.col("votes") >= min_votes).select(
        "host", sort_key.alias("standing")
    )
    top_paths = keep_top_n_per_key(
        candidates, ["host"], ["standing"], count=max_templates
    )
    return top_paths.groupBy("host").agg(
        F.sort_array(F.collect_list("standing"))["path"].alias("paths")
    )


def _emit_path_votes(pages: Iterator[tuple]) -> Iterator[tuple]:
    for host, html in pages:
        container = Page(html.decode("utf-8-sig", "replace")).best_container()
        if container.score > 0:
            yield host, container.path, round(container.score)


def _extract_partition(pages: Iterator[tuple]) -> Iterator[tuple]:
    for page_id, url, html, paths in pages:
        page = Page(html.decode("utf-8-sig", "replace"))
        consensus_container = page.container_at(paths or ())
        text = page.text(consensus_container or page.best_container())
        yield page_id, url, text, len(text), consensus_container is not None
