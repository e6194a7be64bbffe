"""Extract a web page's main content using tag-path ratios (based on Wu, Li, Hu and Wu, 2013).

Article paragraphs share a tag path from the root, and are long and rich in punctuation. Menus and
notices are short blocks on other paths. Text length and punctuation counts are therefore aggregated
per path, combined into one score, smoothed over the path tree, and thresholded at a fraction of the
page's highest score. Each path is kept or dropped as a whole, so even a one-word article paragraph
is retained.
"""

from __future__ import annotations

import re
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame

from assaynet.llm.arrays import record
from assaynet.llm.expressions import text_of
from assaynet.llm.frames import map_texts, with_struct_fields
from assaynet.llm.html_blocks import HEADING_TAGS, Block, TagPath, parse_blocks

MIN_SHARE = 0.5

_PUNCTUATION_PATTERN = re.compile("[.,;:!?。，、；：！？،؟।]")
_CONTENT_TAGS = ("main", "article")
# Score multiplier for paths inside a content tag, applied again inside a headline's parent.
_CONTENT_BOOST = 8
# Outside an article these wrappers may hold anything, so they inherit only part of a parent's score.
_WRAPPERS = frozenset(("div", "section", "center", "td", "article"))
_WRAPPER_DECAY = 0.25


def with_main_text(
    pages: DataFrame, html_col: str = "html", min_score_ratio: float = MIN_SHARE
) -> DataFrame:
    """Add each page's main content as ``text``, along with ``n_chars`` and ``n_blocks``.

    Character references are decoded, whitespace is collapsed, and blocks are joined in page order
    with a single space. Null, empty and boilerplate-only pages produce an empty string. Paths are
    scored within each page, so no shuffle is needed.
    """

    def extract_batch(html_pages: pa.Array) -> pa.Array:
        articles = [
            extract_content_blocks(page, min_score_ratio)
            for page in html_pages.to_pylist()
        ]
        texts = list(map(" ".join, articles))
        return record(
            text=pa.array(texts, pa.string()),
            n_chars=pa.array(map(len, texts), pa.int64()),
            n_blocks=pa.array(map(len, articles), pa.int64()),
        )

    schema = "text string, n_chars bigint, n_blocks bigint"
    return with_struct_fields(
        pages, map_texts(lambda: extract_batch, text_of(html_col), schema)
    )


def extract_content_blocks(html: str, min_score_ratio: float = MIN_SHARE) -> list[str]:
    """Return the text of blocks whose path scores at least ``min_score_ratio`` of the top score.

    A headline immediately before the first such block is also included.
    """
    paths, blocks = parse_blocks(html)
    boilerplate_paths = _find_boilerplate_paths(paths)
    blocks = [block for block in blocks if block.path not in boilerplate_paths]
    raw_scores, link_density = _score_paths(blocks)
    boosts = _compute_boosts(paths, blocks)
    scores = _smooth_scores(
        paths, {path: score * boosts[path] for path, score in raw_scores.items()}
    )
    threshold = min_score_ratio * max(scores.values())
    content_mask = [
        threshold > 0
        and scores[block.path] >= threshold
        and (link_density[block.path] <= 0.8 or block.path.tag in HEADING_TAGS)
        for block in blocks
    ]
    first = content_mask.index(True) if any(content_mask) else 0
    if (
        first
        and blocks[first - 1].path.tag == "h1"
        and blocks[first].path.tag not in HEADING_TAGS
    ):
        content_mask[first - 1] = not blocks[first - 1].link_chars
    return [block.text for block, is_content in zip(blocks, content_mask) if is_content]


def _score_paths(
    blocks: list[Block],
) -> tuple[dict[TagPath, float], dict[TagPath, float]]:
    """Return each path's score and link density (the fraction of its text inside links).

    The score is the geometric mean of non-link text length and punctuation count, each taken both
    as a total and as a per-block average.
    """
    blocks_by_path = defaultdict(list)
    for block in blocks:
        blocks_by_path[block.path].append(block)
    scores, link_density = {}, {}
    for path, path_blocks in blocks_by_path.items():
        text = "".join(block.text for block in path_blocks)
        link_density[path] = min(
            sum(block.link_chars for block in path_blocks) / len(text), 1
        )
        n_chars = len(text) * (1 - link_density[path])
        n_punct = len(_PUNCTUATION_PATTERN.findall(text))
        scores[path] = (
            n_chars
            * (n_chars / len(path_blocks))
            * (1 + n_punct)
            * (1 + n_punct / len(path_blocks))
        ) ** 0.25
    return scores, link_density


def _smooth_scores(
    paths: list[TagPath], scores: dict[TagPath, float]
) -> dict[TagPath, float]:
    """Propagate each path's score up to its container, then down to the container's descendants.

    This retains the headings, lists and quotations between high-scoring paragraphs.
    """
    articles = _find_enclosing(paths, "article")
    smoothed = dict.fromkeys(paths, 0.0) | scores
    for path, score in scores.items():
        container = (
            articles[path] or (path if path.tag in _WRAPPERS else path.parent) or path
        )
        smoothed[container] = max(smoothed[container], score)
    for path in paths[1:]:
        should_decay = (
            path.tag in _WRAPPERS
            and not articles[path.parent]
            and path.parent.tag != "tr"
        )
        inherited = smoothed[path.parent] * (_WRAPPER_DECAY if should_decay else 1)
        smoothed[path] = max(smoothed[path], inherited)
    return smoothed


def _compute_boosts(paths: list[TagPath], blocks: list[Block]) -> dict[TagPath, int]:
    headline_parents = {block.path.parent for block in blocks if block.path.tag == "h1"}
    signals_by_path = {paths[0]: frozenset()}
    for path in paths[1:]:
        own_signals = {path.tag}.intersection(_CONTENT_TAGS)
        own_signals |= (
            {"headline"}
            if path in headline_parents and len(path.children) > 1
            else set()
        )
        signals_by_path[path] = signals_by_path[path.parent] | own_signals
    return {
        path: _CONTENT_BOOST ** len(signals)
        for path, signals in signals_by_path.items()
    }


def _find_enclosing(paths: list[TagPath], tag: str) -> dict[TagPath, TagPath | None]:
    """Map each path to its nearest ancestor-or-self with the given tag, or None."""
    enclosing: dict[TagPath, TagPath | None] = {paths[0]: None}
    for path in paths[1:]:
        enclosing[path] = path if path.tag == tag else enclosing[path.parent]
    return enclosing


def _find_boilerplate_paths(paths: list[TagPath]) -> set[TagPath]:
    """Return the paths inside elements marked as boilerplate.

    Markers are ignored on an article's own header, and on wrappers around the main element or
    around an article with a headline.
    """
    articles = _find_enclosing(paths, "article")
    content_ancestors = {path for path in paths if path.tag == "main"}
    content_ancestors |= {articles[path] for path in paths if path.tag == "h1"}
    for path in reversed(paths):
        if path in content_ancestors:
            content_ancestors.add(path.parent)
    boilerplate_paths = set()
    for path in paths[1:]:
        markers = path.marked - {"header"} if articles[path] else path.marked
        if (
            path.parent in boilerplate_paths
            or markers
            and path not in content_ancestors
        ):
            boilerplate_paths.add(path)
    return boilerplate_paths
