"""Extract the main text of web pages using a per-host consensus on its DOM path.

Scoring a page in isolation is unreliable: a long comment thread can outscore a short article.
Pages on the same host share a template, so each page votes for the path of its best container.
Votes are aggregated per host, and each page is then extracted at the top-ranked path it contains.
All containers at that path are concatenated in document order, excluding boilerplate.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    first,
    lower,
    make_valid_utf8,
    regexp_extract,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from rillwatch.llm.batches import (
    Batches,
    Columns,
    batch_to_columns,
    map_batches,
    map_texts,
    slice_text_batches,
)
from rillwatch.llm.corpus import broadcast_if_small, sanitize_text
from rillwatch.llm.html_page import Element, Page

HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)
EXTRACTED_SCHEMA = (
    "page_id long, url string, text string, path string, by_consensus boolean"
)
# Minimum votes a runner-up path needs, as a fraction of the votes for its host's top path.
MIN_RUNNER_UP_RATIO = 0.1


def extract_main_text(
    pages: DataFrame, min_votes: int = 2, max_paths: int = 3
) -> DataFrame:
    """Return ``page_id``, ``url``, ``text``, ``path`` and ``by_consensus`` for each input row.

    The text excludes menus, headers, footers, sidebars, notices, adverts, forms, scripts and
    reader comments. Character references are decoded and whitespace is collapsed to single spaces.

    A page with no host, or with none of its host's consensus paths, falls back to its own best
    container. Null ``html`` yields an empty string. Duplicate rows each vote and are each returned.
    Other columns are ignored.
    """
    host_paths_df = (
        rank_paths_by_host(pages, min_votes, max_paths)
        .groupBy("host_key")
        .agg(
            sort_array(collect_list(struct("rank", "path_key")))["path_key"].alias(
                "paths"
            )
        )
    )
    joined_df = _prepare_pages(pages).join(
        broadcast_if_small(host_paths_df), "host_key", "left"
    )
    return map_batches(
        joined_df.drop("host", "host_key"), _extract_text_batches, EXTRACTED_SCHEMA
    )


def rank_paths_by_host(
    pages: DataFrame, min_votes: int = 2, max_paths: int = 3
) -> DataFrame:
    """Return each host's top paths with their ``votes`` and ``rank``, breaking ties by path.

    Votes are partially aggregated before the shuffle, so even a host with a third of all pages
    shuffles only a few rows.
    """
    rank_window = Window.partitionBy("host_key").orderBy(desc("votes"), "path")
    pages_with_host_df = (
        _prepare_pages(pages)
        .filter(col("host") != "")
        .select("host", "host_key", "text")
    )
    return (
        map_texts(pages_with_host_df, _compute_path_votes, "path string, path_key long")
        .filter(col("path").isNotNull())
        .groupBy("host", "host_key", "path", "path_key")
        .agg(count("*").alias("votes"))
        .filter(col("votes") >= min_votes)
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= max_paths)
        .withColumn("leading", first("votes").over(rank_window))
        .filter(col("votes") >= MIN_RUNNER_UP_RATIO * col("leading"))
        .drop("leading")
    )


def _prepare_pages(pages: DataFrame) -> DataFrame:
    host = lower(regexp_extract(sanitize_text(col("url")), HOST_PATTERN, 1))
    return pages.select(
        col("page_id").cast("long"),
        make_valid_utf8(col("url").cast("string")).alias("url"),
        sanitize_text(col("html")).alias("text"),
        host.alias("host"),
    ).withColumn("host_key", xxhash64("host"))


def _best_container(containers: list[Element]) -> Element:
    """Return the highest-scoring container. Ties go to the first, which is the outermost."""
    return max(containers, key=lambda container: container.score)


def _compute_path_votes(htmls: pa.Array) -> Columns:
    votes = {"path": [], "path_key": []}
    for html in htmls.to_pylist():
        best = _best_container(Page(html).containers())
        votes["path"].append(best.path if best.score else None)
        votes["path_key"].append(best.path_key)
    return votes


def _extract_text_batches(batches: Batches) -> Iterator[Columns]:
    for batch in slice_text_batches(batches):
        extracted = {"text": [], "path": [], "by_consensus": []}
        for html, path_keys in zip(
            batch["text"].to_pylist(), batch["paths"].to_pylist()
        ):
            page = Page(html)
            containers = page.containers()
            matches_per_path = (
                [c for c in containers if c.path_key == key] for key in path_keys or ()
            )
            consensus_containers = next(filter(None, matches_per_path), None)
            best = _best_container(consensus_containers or containers)
            texts = (
                page.text(container)
                for container in containers
                if container.continues(best)
            )
            extracted["text"].append(" ".join(filter(None, texts)))
            extracted["path"].append(best.path)
            extracted["by_consensus"].append(consensus_containers is not None)
        yield batch_to_columns(batch) | extracted
