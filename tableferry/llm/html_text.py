"""Extract the main text of web pages by text-to-tag ratio (based on Weninger, Hsu and Han, 2010).

Each line's ratio is smoothed with its neighbours', and two-means clustering finds the threshold above which lines are
content. The article is the element containing most of those lines' text, so its headings and short paragraphs are
retained too. Link text and anything the page itself marks as boilerplate count as markup.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from tableferry.llm.batches import as_bytes, map_texts, sizes_to_offsets
from tableferry.llm.html_lines import HEADING_TAGS, Element, Line, parse_html_lines

SMOOTHING_LINES = 1.0

# Minimum fraction of the high-density text that the article element must contain.
_ARTICLE_SHARE = 0.7
# Block tags that hold prose, and those that can contain a whole article.
_PROSE_TAGS = HEADING_TAGS | {"p", "pre", "blockquote"}
_CONTAINER_TAGS = frozenset(
    {"article", "main", "section", "div", "td", "center", "form"}
)


def extract_main_text(html: Column, smoothing: float = SMOOTHING_LINES) -> Column:
    """Extract the article from each full HTML page: one line per block, in document order, separated by blank lines.

    Character references are decoded, and whitespace within a block is collapsed. Null and boilerplate-only pages yield
    an empty string. Malformed HTML is parsed on a best-effort basis. Rows, including duplicates, are processed
    independently, and lines exactly at the threshold count as content. ``smoothing`` is the standard deviation of the
    Gaussian kernel, in lines.
    """
    return map_texts(partial(_extract_main_text_batch, smoothing), html, "string")


def extract(html: str, smoothing: float = SMOOTHING_LINES) -> str:
    """Extract the main text of a single page. See :func:`extract_main_text`."""
    lines, elements = parse_html_lines(html)
    text_lengths = np.array([len(line.text) - line.linked for line in lines], np.int64)
    is_boilerplate = _covered_lines_mask(
        _find_boilerplate_elements(lines, elements, text_lengths), len(lines)
    )
    text_lengths[is_boilerplate] = 0
    if not text_lengths.any():
        return ""
    ratios = np.log1p(text_lengths / np.maximum([line.tags for line in lines], 1))
    smoothed = gaussian_smooth(ratios, smoothing)
    is_dense = (smoothed >= two_means_threshold(smoothed)) & ~is_boilerplate
    is_dense[ratios.argmax()] = True
    content_range = _find_content_range(
        lines, elements, text_lengths * is_dense, text_lengths
    )
    return "\n\n".join(
        lines[i].text
        for i in content_range
        if not is_boilerplate[i] and not _is_menu_item(lines[i], is_dense[i])
    )


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Return the Gaussian-weighted moving average, with the weights renormalised to sum to 1 at the boundaries."""
    radius = math.ceil(3 * sigma)
    kernel = (
        np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
        if sigma
        else np.ones(1)
    )
    return (np.convolve(values, kernel) / np.convolve(np.ones(len(values)), kernel))[
        radius : radius + len(values)
    ]


def two_means_threshold(values: np.ndarray) -> float:
    """Return the lowest value of the upper cluster in the two-cluster split that minimises squared error."""
    sorted_values = np.sort(values)
    if sorted_values[0] == sorted_values[-1]:
        return sorted_values[0]
    lower_counts = np.arange(1, len(sorted_values))
    lower_sums = np.cumsum(sorted_values - sorted_values.mean())[:-1]
    return sorted_values[
        1 + np.argmax(lower_sums**2 / (lower_counts * lower_counts[::-1]))
    ]


def _extract_main_text_batch(smoothing: float, pages: pa.Array) -> pa.Array:
    return pa.array(
        [
            extract(page.decode("utf-8-sig", "replace"), smoothing)
            for page in as_bytes(pages)
        ],
        pa.string(),
    )


def _find_boilerplate_elements(
    lines: list[Line], elements: list[Element], text_lengths: np.ndarray
) -> Iterable[Element]:
    """Yield the boilerplate elements.

    Forms and elements flagged only by class or id are exempt if they wrap the content: they span multiple lines,
    contain an ``h1`` or ``main``, and either are an ``article`` or hold most of the text.
    """
    landmarks = np.array([line.block == "h1" for line in lines], bool)
    landmarks[[element.first for element in elements if element.tag == "main"]] = True
    text_offsets = sizes_to_offsets(text_lengths)
    landmark_offsets = sizes_to_offsets(landmarks)
    for element in elements:
        is_large = (
            element.tag == "article"
            or 2 * _sum_over_element(text_offsets, element) > text_offsets[-1]
        )
        is_wrapper = (
            is_large
            and _sum_over_element(landmark_offsets, element)
            and element.end - element.first > 1
        )
        if element.furniture or element.suspect and not is_wrapper:
            yield element


def _find_content_range(
    lines: list[Line],
    elements: list[Element],
    dense_lengths: np.ndarray,
    text_lengths: np.ndarray,
) -> range:
    """Return the line range of the element containing most of the dense text, falling back to the surrounding prose."""
    dense_offsets = sizes_to_offsets(dense_lengths)
    candidates = [
        e
        for e in elements
        if e.tag in _CONTAINER_TAGS
        and _sum_over_element(dense_offsets, e) >= _ARTICLE_SHARE * dense_offsets[-1]
    ]
    if semantic_element := next(
        (element for element in candidates if element.tag in ("article", "main")), None
    ):
        return range(semantic_element.first, semantic_element.end)
    if container := next(
        (element for element in candidates if element.end - element.first > 1), None
    ):
        start = container.first
        end = container.end
        leading_tags = HEADING_TAGS
        trailing_tags = frozenset()
    else:
        dense_indices = np.flatnonzero(dense_lengths)
        start = dense_indices[0]
        end = dense_indices[-1] + 1
        leading_tags = _PROSE_TAGS
        trailing_tags = _PROSE_TAGS
    while start and text_lengths[start - 1] and lines[start - 1].block in leading_tags:
        start -= 1
    while end < len(lines) and text_lengths[end] and lines[end].block in trailing_tags:
        end += 1
    return range(start, end)


def _is_menu_item(line: Line, is_dense: bool) -> bool:
    """Return whether a non-prose line is mostly link text, using a higher threshold for dense lines."""
    return line.block not in _PROSE_TAGS and line.linked > (
        0.8 if is_dense else 0.5
    ) * len(line.text)


def _sum_over_element(prefix_sums: np.ndarray, element: Element) -> int:
    return prefix_sums[element.end] - prefix_sums[element.first]


def _covered_lines_mask(elements: Iterable[Element], num_lines: int) -> np.ndarray:
    depth_deltas = np.zeros(num_lines + 1, np.int64)
    for element in elements:
        depth_deltas[element.first] += 1
        depth_deltas[element.end] -= 1
    return depth_deltas.cumsum()[:-1] > 0
