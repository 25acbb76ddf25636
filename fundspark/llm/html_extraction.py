"""Extract the main text of web pages using tag-path ratios (based on Wu et al., 2013).

An article's blocks share a few root-to-leaf tag paths, which concentrate text and punctuation in a
few containers. Menus, teasers and comments spread little text across many containers. Each path's
text length and punctuation count, in total and per container, are smoothed over related paths and
fused into one score. Paths that score close to the page's maximum are kept.

Pages are processed independently, so the corpus is scanned once and never shuffled.
"""

import re
from collections import defaultdict
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from fundspark.llm.batches import make_row_udf
from fundspark.llm.html_blocks import Block, Element, Page

_PUNCTUATION = re.compile("[.,;:!?。，、；：！？،؟।]")
# Elements that divide a page into regions, unlike lists or quotes, which structure a single text.
_CONTAINER_TAGS = set("article aside body center div footer form main nav".split())
_CONTAINER_TAGS_OUTSIDE_ARTICLES = {"header", "section"}
# The weight with which a region's features contribute to its parent and child regions.
_SMOOTHING = 0.15
_SMOOTHING_IN_ARTICLES = 0.6
# The share of text a headline's ancestor needs to be the article root, and the weight outside it.
_MIN_ARTICLE_SHARE = 0.25
_OUTSIDE_ARTICLE_WEIGHT = 0.2
_MIN_PROSE_SHARE = 0.2
_MAX_HEADLINE_DISTANCE = 3


class _TagPath(NamedTuple):
    """A tag path, with the path ids of its container and that container's parent container."""

    number: int
    region: int
    outer_region: int | None
    smoothing: float
    in_story: bool


def _is_prose(block: Block) -> bool:
    return (
        block.prose >= _MIN_PROSE_SHARE * len(block.text) or block.element.tag == "h1"
    )


def _flag_candidate_blocks(page: Page) -> list[bool]:
    """Return a mask of the blocks that are neither link-heavy nor inside boilerplate elements."""
    cum_prose = [0, *accumulate(block.prose for block in page.blocks)]
    cum_headlines = [0, *accumulate(block.element.tag == "h1" for block in page.blocks)]
    main = next(
        (el for el in page.elements if el.tag == "main" and el.start < el.end), None
    )

    def wraps_article(el: Element) -> bool:
        has_most_text = 2 * (cum_prose[el.end] - cum_prose[el.start]) > cum_prose[-1]
        has_headline = (
            cum_headlines[el.end] > cum_headlines[el.start] and el.end - el.start > 1
        )
        has_main = main is not None and el.start <= main.start and main.end <= el.end
        return has_main or el.tag != "header" and has_headline and has_most_text

    depth_deltas = [0] * (len(page.blocks) + 1)
    for element in page.elements:
        if element.is_furniture and not wraps_article(element):
            depth_deltas[element.start] += 1
            depth_deltas[element.end] -= 1
    return [
        not depth and _is_prose(block)
        for block, depth in zip(page.blocks, accumulate(depth_deltas))
    ]


def _get_outer_element(element: Element) -> Element | None:
    return element.parent and (element.parent.holder or element.parent)


def _find_article_root(page: Page, blocks: dict[int, Block]) -> Element:
    """Return the headline's nearest ancestor that is an article or contains enough of the text."""
    headlines = [block for block in blocks.values() if block.element.tag == "h1"]
    if not headlines:
        return next((el for el in page.elements if el.tag == "main"), page.elements[0])
    element = max(headlines, key=lambda block: block.prose).element
    body_lengths = {
        idx: block.prose for idx, block in blocks.items() if block.element.tag != "h1"
    }
    cum_prose = [
        0,
        *accumulate(body_lengths.get(idx, 0) for idx in range(len(page.blocks))),
    ]
    while element.tag not in ("article", "main", "body"):
        if (
            cum_prose[element.end] - cum_prose[element.start]
            > _MIN_ARTICLE_SHARE * cum_prose[-1]
        ):
            break
        element = _get_outer_element(element)
    return element


def _locate_blocks(
    page: Page, blocks: dict[int, Block]
) -> dict[int, tuple[_TagPath, Element]]:
    """Map each block index to its tag path and container."""
    root = page.elements[0]
    article_root = _find_article_root(page, blocks)
    containers = {root: root}
    in_article = {root: False}
    for element in page.elements[1:]:
        parent = _get_outer_element(element)
        in_article[element] = in_article[parent] or element.tag == "article"
        # Outside articles, treat a table cell with multiple blocks as a layout column.
        is_column = element.tag == "td" and element.end - element.start > 1
        is_layout = is_column or element.tag in _CONTAINER_TAGS_OUTSIDE_ARTICLES
        is_container = (
            element.tag in _CONTAINER_TAGS or is_layout and not in_article[element]
        )
        containers[element] = element if is_container else containers[parent]

    def locate_block(idx: int, element: Element) -> tuple[_TagPath, Element]:
        container = containers[element]
        outer_region = (
            None
            if container is root
            else containers[_get_outer_element(container)].path
        )
        # Text directly inside a container is as likely to be embedded content as article text.
        is_article_text = in_article[element] and element is not container
        smoothing = _SMOOTHING_IN_ARTICLES if is_article_text else _SMOOTHING
        in_article_root = article_root.start <= idx < article_root.end
        return (
            _TagPath(
                element.path, container.path, outer_region, smoothing, in_article_root
            ),
            container,
        )

    return {idx: locate_block(idx, block.element) for idx, block in blocks.items()}


def _aggregate_path_features(
    blocks: dict[int, Block], locations: dict[int, tuple[_TagPath, Element]]
) -> dict[_TagPath, np.ndarray]:
    """Compute each path's text length and punctuation count, in total and per container."""
    lengths = defaultdict(int)
    punct_counts = defaultdict(int)
    containers = defaultdict(set)
    for idx, (path, container) in locations.items():
        lengths[path] += blocks[idx].prose
        punct_counts[path] += len(_PUNCTUATION.findall(blocks[idx].text))
        containers[path].add(container)
    return {
        path: np.outer(
            [1, 1 / len(path_containers)], [lengths[path], punct_counts[path]]
        ).ravel()
        for path, path_containers in containers.items()
    }


def _smooth_features(
    features: dict[_TagPath, np.ndarray],
) -> dict[_TagPath, np.ndarray]:
    """Sum path features by region and add the weighted features of parent and child regions.

    This lets an article's headings, lists and tables score as high as its paragraphs.
    """
    totals = defaultdict(float)
    child_totals = defaultdict(float)
    for path, values in features.items():
        totals[path.region, path.in_story] += values
        child_totals[path.outer_region, path.in_story] += values

    def smooth_path(path: _TagPath) -> np.ndarray:
        key = (path.region, path.in_story)
        parent_key = (path.outer_region, path.in_story)
        return totals[key] + path.smoothing * (totals[parent_key] + child_totals[key])

    return {path: smooth_path(path) for path in features}


def _fuse_features(path: _TagPath, features: np.ndarray) -> float:
    """Score a path by its features' geometric mean. Unpunctuated text scores low but nonzero."""
    lengths = features[::2]
    punct_counts = features[1::2]
    score = np.prod(lengths * (punct_counts + lengths / 100)) ** (1 / len(features))
    return score if path.in_story else score * _OUTSIDE_ARTICLE_WEIGHT


def main_text(html: str | None, min_score: float = 0.5) -> str:
    """Return blocks whose path scores at least `min_score` times the page maximum, one per line."""
    page = Page(html or "")
    blocks = {
        idx: page.blocks[idx]
        for idx, is_candidate in enumerate(_flag_candidate_blocks(page))
        if is_candidate
    }
    if not blocks:
        return ""
    locations = _locate_blocks(page, blocks)
    scores = {
        path: _fuse_features(path, features)
        for path, features in _smooth_features(
            _aggregate_path_features(blocks, locations)
        ).items()
    }
    threshold = min_score * max(scores.values())
    selected = [
        idx for idx, (path, _) in locations.items() if scores[path] >= threshold
    ]

    # The headline is often in a separate container just above the body text.
    lookback = range(selected[0] - _MAX_HEADLINE_DISTANCE, selected[0] + 1)
    headline = [
        idx for idx in lookback if idx in blocks and blocks[idx].element.tag == "h1"
    ][-1:]
    return "\n".join(blocks[idx].text for idx in sorted({*headline, *selected}))


def extract_main_text(pages: DataFrame, *, min_score: float = 0.5) -> DataFrame:
    """Add the main `text` of each row's full `html`, and its length in code points as `n_chars`.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. Null, empty and boilerplate-only pages yield an empty string. Paths with equal
    scores are kept or dropped together. All rows are preserved, and existing `text` and `n_chars`
    columns are replaced.
    """
    if not 0 <= min_score <= 1:
        raise ValueError("min_score must be between 0 and 1")
    extract_udf = make_row_udf(partial(main_text, min_score=min_score), pa.string())
    extracted = pages.withColumn("text", extract_udf("html"))
    return extracted.withColumn("n_chars", length("text").cast("bigint"))
