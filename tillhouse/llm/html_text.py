"""Extract main text using tag-path ratios (Wu, Li, Hu and Wu, "Web News Extraction via Path Ratios", 2013).

An article's paragraphs share a tag path with high text length and punctuation count, both in total and per node.
These four features are combined into one score per path. Smoothing then propagates paragraph scores to nearby
headings, lists and quotes, and paths that score above a threshold are selected as content.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from functools import cache
from itertools import chain, islice, pairwise

import pyarrow as pa
from pyspark.sql import Column

from tillhouse.llm.html_blocks import Block, TagPath, parse_blocks
from tillhouse.llm.text import map_texts

# Sentence punctuation of the Latin, Chinese, Arabic and Devanagari scripts.
_PUNCTUATION_PATTERN = re.compile("[.,;:!?。，、；：！？،؛؟।]")
# Paths that differ in these elements belong to different regions of a page.
_REGION_TAGS = {"div", "article", "main", "td"}
# Score multipliers for each region boundary crossed, text outside an article or main element, boilerplate,
# and comment threads detected from their structure alone.
_CROSS_REGION_DECAY = 0.55
_OUTSIDE_ARTICLE_WEIGHT = 0.01
_BOILERPLATE_WEIGHT = 0.001
_THREAD_WEIGHT = 0.002
# A thread is a set of repeated elements that each start with a byline: short text that isn't a heading or sentence.
_POST_TAGS = {"div", "li", "article", "section"}
_MIN_THREAD_POSTS = 3
_MAX_BYLINE_LENGTH = 60
_HEADING_TAGS = {f"h{level}" for level in range(1, 7)}
# Gaussian kernel covering three blocks on either side.
_SMOOTHING_KERNEL = {
    distance: math.exp(-(distance**2) / 8) for distance in range(-3, 4)
}
_MAX_PATH_DISTANCE = 16


def extract_main_text(html_column: Column | str, threshold: float = 0.2) -> Column:
    """Extract the article text from each page's full HTML, joining its blocks in document order with single spaces.

    A path is content if it scores at least ``threshold`` times the best score. Null or empty HTML and pages with
    only links and boilerplate return an empty string. Malformed markup is parsed on a best-effort basis. Each page
    is processed independently in linear time, so no shuffle is needed.
    """

    def extract_batch(pages: pa.Array) -> pa.Array:
        articles = (
            select_content_blocks(list(parse_blocks(html)), threshold)
            for html in pages.to_pylist()
        )
        return pa.array(
            [" ".join(block.text for block in article) for article in articles],
            pa.string(),
        )

    return map_texts(extract_batch, html_column, "string")


def select_content_blocks(blocks: Sequence[Block], threshold: float) -> list[Block]:
    """Return the blocks whose smoothed path score is at least ``threshold`` times the best score."""
    blocks_by_path = defaultdict(list)
    for block in blocks:
        blocks_by_path[block.path].append(block)
    post_paths = _find_post_paths(blocks)
    priors = {path: _compute_path_prior(path, post_paths) for path in blocks_by_path}
    scores = {
        path: _compute_path_score(path_blocks) * priors[path]
        for path, path_blocks in blocks_by_path.items()
    }
    best_path = max(scores, key=scores.get, default=None)
    if (
        best_path is None
        or not scores[best_path]
        or (
            best_path.furniture
            and not best_path.in_article
            and len(blocks_by_path[best_path]) < 3
        )
    ):
        return []

    # The best path may be inside boilerplate, such as a form wrapping the whole page. Exclude all other boilerplate.
    candidates = [
        block
        for block in blocks
        if scores[block.path] and block.path.furniture is best_path.furniture
    ]
    similarity = cache(_path_similarity)
    smoothed = defaultdict(float)
    for i, (path, *_) in enumerate(candidates):
        neighbors = (
            (candidates[i + offset].path, weight)
            for offset, weight in _SMOOTHING_KERNEL.items()
            if 0 <= i + offset < len(candidates)
        )
        neighbor_score = max(
            weight * similarity(path, other) * scores[other]
            for other, weight in neighbors
        )
        smoothed[path] = max(
            smoothed[path],
            neighbor_score
            * similarity(path, best_path)
            * min(priors[path] / priors[best_path], 1),
        )
    return [
        block
        for block in candidates
        if smoothed[block.path] >= threshold * scores[best_path]
    ]


def _compute_path_score(blocks: Sequence[Block]) -> float:
    """Return the geometric mean of a path's non-link text length and punctuation count, in total and per block."""
    total_chars = sum(len(block.text) for block in blocks)
    link_chars = sum(block.linked for block in blocks)
    if 3 * link_chars > 2 * total_chars:
        return 0.0
    text_chars = total_chars - link_chars
    n_punctuation = 1 + sum(
        len(_PUNCTUATION_PATTERN.findall(block.text)) for block in blocks
    )
    return (
        math.prod(
            [
                text_chars,
                text_chars / len(blocks),
                n_punctuation,
                n_punctuation / len(blocks),
            ]
        )
        ** 0.25
    )


def _find_post_paths(blocks: Sequence[Block]) -> set[TagPath]:
    """Find the paths of comment thread posts. Anything inside an article element is treated as author content."""
    byline_counts = Counter()
    for block, next_block in pairwise(blocks):
        is_sentence = (
            len(block.text) > _MAX_BYLINE_LENGTH or block.text[-1] in ".!?。！？"
        )
        if not is_sentence and block.path.tag not in _HEADING_TAGS:
            # A list item's own text above a nested list is an outline, not a byline.
            opened_paths = islice(
                chain([block.path], block.path.ancestors()),
                block.path.tag == "li",
                block.opens,
            )
            byline_counts.update(
                path
                for path in opened_paths
                if path.depth <= next_block.path.depth - next_block.opens
            )
    repeated_paths = (
        path
        for path, count in byline_counts.items()
        if count == path.elements >= _MIN_THREAD_POSTS
    )
    return {
        path
        for path in repeated_paths
        if path.tag in _POST_TAGS and not path.parent.in_story
    }


def _compute_path_prior(path: TagPath, post_paths: set[TagPath]) -> float:
    in_thread = path in post_paths or not post_paths.isdisjoint(
        islice(path.ancestors(), _MAX_PATH_DISTANCE)
    )
    markup_weight = (
        1 if path.in_article else _OUTSIDE_ARTICLE_WEIGHT
    ) * _BOILERPLATE_WEIGHT**path.furniture_depth
    return markup_weight * (_THREAD_WEIGHT if in_thread else 1)


def _path_similarity(one: TagPath, other: TagPath) -> float:
    """Return 1 for paths in the same region, decaying toward 0 with each region up to their common ancestor."""
    similarity = 1.0
    for _ in range(_MAX_PATH_DISTANCE):
        if one is other:
            return similarity
        deeper, other = (one, other) if one.depth > other.depth else (other, one)
        one = deeper.parent
        if deeper.tag in _REGION_TAGS:
            similarity *= (
                math.sqrt(_CROSS_REGION_DECAY)
                if one.in_article
                else _CROSS_REGION_DECAY
            )
    return 0.0
