"""Extract the main text of web pages using tag-path ratios.

An article's blocks share a few root-to-leaf tag paths with high text and punctuation counts per
container. Both ratios are aggregated per path and smoothed over neighbouring paths to retain
headings and short list items. They are then combined and thresholded relative to the best score.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Collection, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from millrace.llm.batches import map_slices, sanitize_text
from millrace.llm.columns import with_struct_fields
from millrace.llm.html_blocks import PROSE_TAGS, ParsedPage, TagPath

DEFAULT_THRESHOLD = 0.45
# Weight of neighbouring paths in a path's smoothed ratio.
NEIGHBOUR_WEIGHT = 0.5
# Decay factor applied where a ratio does not propagate in full.
DECAY = 0.1
# Decay factor applied to a path's weight for each non-empty container closer to the title.
TITLE_DECAY = 0.3
# Weight of paths outside `article` and `main` when those elements contain text but no title.
OUTSIDE_WEIGHT = 0.1

_PUNCTUATION_PATTERN = re.compile("[.,;:!?¡¿…。、，；：！？،؟।]")


def _find_nested_comments(
    page: ParsedPage, subtree_chars: Mapping[TagPath, int]
) -> set[TagPath]:
    """Find nested articles that are shorter on average than the enclosing article's own text."""
    nearest_article: dict[TagPath | None, TagPath | None] = {None: None}
    article_chars: Counter[TagPath | None] = Counter()
    for path in page.paths:
        nearest_article[path] = (
            path if path.tag == "article" else nearest_article[path.parent]
        )
        article_chars[nearest_article[path]] += path.characters
    return {
        path
        for path in page.paths
        if path.tag == "article"
        and not path.holds_title
        and (outer := nearest_article[path.parent])
        if subtree_chars[path] < path.elements * article_chars[outer]
    }


def _find_article_wrappers(page: ParsedPage) -> set[TagPath]:
    """Find the `div` and `form` ancestors of the page's `article`, if it has exactly one."""
    articles = [path for path in page.paths if path.tag == "article" and path.elements]
    ancestors = set()
    if sum(path.elements for path in articles) == 1:
        path = articles[0]
        while path := path.parent:
            ancestors.add(path)
    return {path for path in ancestors if path.tag in ("div", "form")}


def _find_boilerplate_paths(
    page: ParsedPage, wrappers: Collection[TagPath]
) -> set[TagPath]:
    """Find paths that look like boilerplate, along with their descendants.

    The `wrappers`, and elements containing a title and most of the page's text, are treated as
    layout wrappers regardless of their names. A title in an article's own header counts as content.
    """
    subtree_chars = {path: path.characters for path in page.paths}
    title_paths = {path for path in page.paths if path.tag in ("h1", "main")}
    for path in reversed(page.paths[1:]):
        subtree_chars[path.parent] += subtree_chars[path]
        if path in title_paths:
            title_paths.add(path.parent)

    has_h1_title = any(path.tag == "h1" and path.region for path in page.paths)

    def is_title_candidate(path: TagPath) -> bool:
        if has_h1_title:
            return path.tag == "h1" and path.region is not None
        return (path.region, path.parent.tag, path.tag) == ("article", "header", "h2")

    boilerplate = _find_nested_comments(page, subtree_chars)
    for path in page.paths[1:]:
        is_wrapper = path in wrappers or (
            path in title_paths
            and path.tag != "header"
            and 2 * subtree_chars[path] > subtree_chars[page.paths[0]]
        )
        is_title = is_title_candidate(path) and path.parent.parent not in boilerplate
        if (path.looks_like_furniture and not is_wrapper) or (
            path.parent in boilerplate and not is_title
        ):
            boilerplate.add(path)
    return boilerplate


def _compute_path_weights(
    page: ParsedPage, wrappers: Collection[TagPath] = ()
) -> dict[TagPath, float]:
    """Weight candidate content paths by link density and whether they are in `article` or `main`."""
    boilerplate = _find_boilerplate_paths(page, wrappers)
    non_link_ratios = {
        path: 1 - path.link_characters / path.characters
        for path in page.paths
        if path.characters > path.link_characters and path not in boilerplate
    }
    region_paths = [path for path in non_link_ratios if path.region]
    outside_weight = (
        0.0
        if any(p.tag == "h1" for p in region_paths)
        else OUTSIDE_WEIGHT if region_paths else 1.0
    )
    weights = {
        path: ratio * (1.0 if path.region else outside_weight)
        for path, ratio in non_link_ratios.items()
    }
    return {path: weight for path, weight in weights.items() if weight}


def _is_part_of_article(path: TagPath) -> bool:
    return path.tag == "section" or (
        path.parent.region == "article" and path.tag != "article"
    )


def _compute_title_distances(
    page: ParsedPage, paths: Collection[TagPath]
) -> dict[TagPath, int]:
    """For each path, count the closer ancestors of a title that contain other `paths`."""
    height = {
        path: 0 if path.tag == "h1" and path in paths else math.inf
        for path in page.paths
    }
    for path in reversed(page.paths[1:]):
        step = 0 if _is_part_of_article(path) and path.tag != "h1" else 1
        height[path.parent] = min(height[path.parent], height[path] + step)
    for path in page.paths[1:]:
        height[path] = height[path.parent] if height[path] == math.inf else height[path]
    levels = sorted({height[path] for path in paths} - {0})
    return {path: bisect_left(levels, height[path]) for path in paths}


def _propagates_to_parent(path: TagPath) -> bool:
    """Return True for prose elements, article parts and repeated paragraph-like containers."""
    if path.tag == "td":
        return path.characters > 0
    is_paragraph_like = path.characters > 0 and path.elements > 1
    return path.tag in PROSE_TAGS or _is_part_of_article(path) or is_paragraph_like


def _propagates_from_parent(path: TagPath) -> bool:
    """Return True except for bare-text containers and record lists, such as ads and teasers."""
    is_plain_wrapper = path.elements <= 1 and not path.characters
    return path.tag in PROSE_TAGS or path.tag == "section" or is_plain_wrapper


def _smooth_ratios(
    page: ParsedPage, ratios: Mapping[TagPath, float]
) -> dict[TagPath, float]:
    """Blend each path's ratio with the maximum ratio propagated to it."""
    max_ratios = {path: ratios.get(path, 0.0) for path in page.paths}
    for path in reversed(page.paths[1:]):
        propagated = max_ratios[path] * (1.0 if _propagates_to_parent(path) else DECAY)
        max_ratios[path.parent] = max(max_ratios[path.parent], propagated)
    for path in page.paths[1:]:
        propagated = max_ratios[path.parent] * (
            1.0 if _propagates_from_parent(path) else DECAY
        )
        max_ratios[path] = max(max_ratios[path], propagated)
    return {
        p: ratio + NEIGHBOUR_WEIGHT * (max_ratios[p] - ratio)
        for p, ratio in ratios.items()
    }


def extract_page_text(markup: str, threshold: float = DEFAULT_THRESHOLD) -> str:
    """Extract a page's title and the blocks whose paths score at least `threshold` times the best."""
    page = ParsedPage(markup)
    for path, text in page.blocks:
        path.characters += len(text)
        path.punctuation += len(_PUNCTUATION_PATTERN.findall(text))
    if not (
        weights := _compute_path_weights(page)
        or _compute_path_weights(page, _find_article_wrappers(page))
    ):
        return ""

    title_distances = _compute_title_distances(page, weights)
    scales = {
        path: weight
        * TITLE_DECAY ** title_distances[path]
        / max((path.parent or path).elements, 1)
        for path, weight in weights.items()
    }
    text_ratios = _smooth_ratios(
        page, {path: scale * path.characters for path, scale in scales.items()}
    )
    punct_ratios = _smooth_ratios(
        page, {path: scale * (1 + path.punctuation) for path, scale in scales.items()}
    )
    scores = {
        path: math.sqrt(weight * text_ratios[path] * punct_ratios[path])
        for path, weight in weights.items()
    }
    best_path = max(scores, key=lambda path: (path.tag != "h1", scores[path]))
    content_paths = {
        path for path in scores if scores[path] >= threshold * scores[best_path]
    }
    content_indices = [
        i for i, (path, _) in enumerate(page.blocks) if path in content_paths
    ]

    # Handle titles separately: they are short and often outside the article body's container.
    title_indices = [
        i
        for i, (path, _) in enumerate(page.blocks)
        if path.tag == "h1" and path in weights
    ]
    if not set(title_indices) & set(content_indices):
        content_indices = [i for i in title_indices if i < content_indices[0]][
            -1:
        ] + content_indices
    return " ".join(page.blocks[i][1] for i in content_indices)


def extract_main_text(
    pages: DataFrame, threshold: float = DEFAULT_THRESHOLD, html_col: str = "html"
) -> DataFrame:
    """Add the article as a `text` column, excluding menus, notices, ads, forms, scripts and comments.

    Character references are decoded, whitespace is collapsed, and blocks are joined with spaces in
    document order. Null, empty and boilerplate-only pages produce an empty string. Pages are parsed
    in full and in linear time, even if they are truncated or deeply nested.

    All rows are preserved, including duplicates. An existing `text` column is overwritten.
    """

    def extract_batch(html_batch: pa.Array) -> pa.StringArray:
        return pa.array(
            [extract_page_text(page, threshold) for page in html_batch.to_pylist()],
            pa.string(),
        )

    text = map_slices(extract_batch, sanitize_text(html_col), "string")
    return with_struct_fields(pages, struct(text.alias("text")))
