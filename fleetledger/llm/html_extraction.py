"""Extract the main text of web pages using per-host consensus on DOM paths.

Scoring a page in isolation is unreliable: a long teaser box can outscore a short article. Pages on the same host
share templates, however. Each page therefore scores its containers and votes for the path of the best one, Spark
aggregates the votes per host, and a second pass extracts each page using its host's consensus paths.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import accumulate, groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    lit,
    lower,
    nullif,
    regexp_extract,
    xxhash64,
)

from fleetledger.llm.html_blocks import Element, Page
from fleetledger.llm.tasks import (
    flat_map,
    store,
    unique_column_name,
    to_utf8_bytes,
    with_row_results,
)
from fleetledger.operators.joins import lookup_join
from fleetledger.sources.scratch import release

# A page votes for its innermost container with at least this score. The score is the container's share of the
# page's non-link text, plus a bonus for each signal that it is the article.
MIN_CONTAINER_SCORE = 0.5
SEMANTIC_BONUS = 0.25
HEADLINE_BONUS = 0.3
# A container that adds the headline to the text, and at most this many other characters, is part of the article.
BYLINE_CHARACTERS = 100
# A consensus path must win on at least this share of the pages that contain it, regardless of its vote count.
MIN_WIN_RATE = 1 / 3
# Outside paragraphs and headings, a block with at least this link density is treated as a menu entry.
MENU_LINK_DENSITY = 0.9


def extract_main_text(
    pages_df: DataFrame, min_votes: int = 2, min_share: float = 0.02
) -> DataFrame:
    """Add `text`, the article in each page's `html`, and `by_consensus`, whether its host's consensus path was used.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and comments are removed.
    Character references are decoded, whitespace is collapsed and blocks are joined with a single space.

    A page with no consensus path, or a null or hostless `url`, falls back to its own best container. Null or empty
    `html` gives empty text. Pages are not truncated. Duplicate rows each vote and are preserved, and other columns are
    kept unless they collide with an output column. See `select_consensus_paths` for the parameters and tie-breaking.
    """
    host = unique_column_name(pages_df, "_host")
    paths = unique_column_name(pages_df, "_paths")
    consensus_df = select_consensus_paths(pages_df, min_votes, min_share).toDF(
        host, paths
    )
    # Salt null hosts with a join key that never matches, so that these pages don't all land in one partition.
    keyed_df = pages_df.withColumn(
        host, coalesce(_host(), concat(lit("/"), xxhash64("url", "html")))
    )
    joined_df = keyed_df.join(consensus_df, host, "left").withColumn(
        paths, coalesce(paths, array())
    )
    return with_row_results(
        joined_df,
        "text string, by_consensus boolean",
        _extract_page_text,
        to_utf8_bytes("html"),
        paths,
    ).drop(host, paths)


def select_consensus_paths(
    pages_df: DataFrame, min_votes: int = 2, min_share: float = 0.02
) -> DataFrame:
    """Return, per `host`, the `paths` with at least `min_votes` and `min_share` of its votes (1/`min_share` at most).

    Paths are sorted by descending win rate on the pages where they occur, with ties broken by votes and then by path.
    The result is materialised, so Spark knows its size and broadcasts it only if it is small.
    """
    host_pages_df = pages_df.select(
        _host().alias("host"), to_utf8_bytes("html").alias("html")
    ).filter("host IS NOT NULL")
    vote_counts_df = store(
        flat_map(
            host_pages_df, "host string, path bigint, chosen boolean", _emit_path_votes
        )
        .groupBy("host", "path")
        .agg(count_if("chosen").alias("votes"), count("*").alias("offers"))
        .filter("votes > 0")
    )
    host_totals_df = vote_counts_df.groupBy("host").agg(F.sum("votes").alias("turnout"))
    consensus_df = store(
        lookup_join(vote_counts_df, host_totals_df, "host")
        .filter(
            (col("votes") >= min_votes) & (col("votes") >= min_share * col("turnout"))
        )
        .filter(col("votes") >= MIN_WIN_RATE * col("offers"))
        .groupBy("host")
        .agg(
            expr(
                "sort_array(collect_list(struct(votes / offers, votes, path)), false).path AS paths"
            )
        )
    )
    release(vote_counts_df)
    return consensus_df


def _host() -> Column:
    pattern = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?([^/?#:\s]+)"
    return nullif(regexp_extract(lower("url"), pattern, 1), lit(""))


def _emit_path_votes(host: str, html: bytes) -> Iterator[tuple[str, int, bool]]:
    candidates, best = _score_containers(_parse_html(html))
    for path in {container.path for container in candidates}:
        yield host, path, path == best.path


def _extract_page_text(html: bytes, winners: Sequence[int]) -> tuple[str, bool]:
    """Return the page's main text and whether a consensus path was used.

    The text comes from the best container on the first consensus path with content, and the others in its `family`.
    If the host's article container is present but empty, the page has no main text.
    """
    page = _parse_html(html)
    scores, best = _score_containers(page)
    candidate_paths = {container.path for container in scores}
    matched_paths = [path for path in winners if path in candidate_paths]
    if not matched_paths and any(
        container.path in winners for container in page.containers
    ):
        return "", True
    if matched_paths and best.path != matched_paths[0]:
        best = max(
            (container for container in scores if container.path == matched_paths[0]),
            key=scores.get,
        )
    parts = (container for container in scores if container.family == best.family)
    return " ".join(
        block for part in parts for block in _iter_text_blocks(page, part)
    ), bool(matched_paths)


def _parse_html(html: bytes) -> Page:
    return Page(html.decode("utf-8-sig", errors="replace"))


def _score_containers(page: Page) -> tuple[dict[Element, float], Element | None]:
    """Return the scores of all non-empty containers, in document order, and the page's best container.

    The search descends into nested containers, but not below an `article` or if that would only drop the headline.
    """
    offsets = [
        0,
        *accumulate(
            0 if run.linked and not run.prose else len(run.text.strip())
            for run in page.runs
        ),
    ]

    def text_len(element: Element) -> int:
        return offsets[element.end] - offsets[element.start]

    chars_by_family = Counter()
    chars_by_path = Counter()
    for container in page.containers:
        chars_by_family[container.family] += text_len(container)
        chars_by_path[container.path, container.classes] += text_len(container)
    headline = next(filter(text_len, page.headlines), None)
    scores = {}
    best = page.containers[0]
    is_confident = False
    for container in filter(text_len, page.containers):
        is_semantic = container.tag in ("article", "main")
        has_headline = container.holds(headline) and (
            is_semantic or text_len(container) > 2 * text_len(headline)
        )
        text_share = chars_by_family[container.family] / offsets[-1]
        score = scores[container] = (
            text_share + SEMANTIC_BONUS * is_semantic + HEADLINE_BONUS * has_headline
        )
        if best.holds(container):
            drops_headline = best.holds(headline) and not container.holds(headline)
            dropped_chars = (
                text_len(best) - chars_by_path[container.path, container.classes]
            )
            is_better = best.tag != "article" and not (
                drops_headline
                and dropped_chars <= text_len(headline) + BYLINE_CHARACTERS
            )
        else:
            is_better = not is_confident and (
                score > scores[best] or (is_semantic and has_headline)
            )
        if is_better and score >= MIN_CONTAINER_SCORE:
            best = container
            is_confident = is_confident or (is_semantic and has_headline)
    return scores, best if scores else None


def _iter_text_blocks(page: Page, container: Element) -> Iterator[str]:
    for _, group in groupby(
        page.runs[container.start : container.end], lambda run: run.block
    ):
        runs = list(group)
        text = " ".join("".join(run.text for run in runs).split())
        link_chars = sum(
            _count_alphanumeric(run.text)
            for run in runs
            if run.linked and not run.prose
        )
        if text and not (
            link_chars and link_chars >= MENU_LINK_DENSITY * _count_alphanumeric(text)
        ):
            yield text


def _count_alphanumeric(text: str) -> int:
    return sum(map(str.isalnum, text))
