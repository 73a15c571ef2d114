"""Extract the main content of a web page using line-block text density."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, struct

from termsieve.llm.execution import prepare_for_udf, text_or_empty, with_struct_fields
from termsieve.llm.html_lines import Line, text_lines

WINDOW = 3
DENSITY_THRESHOLD = 0.5

_MIN_MAIN_CONTENT_FRACTION = 0.2


def extract_main_text(
    pages: DataFrame,
    html_col: str = "html",
    window: int = WINDOW,
    surge: float = DENSITY_THRESHOLD,
) -> DataFrame:
    """Add a ``text`` column with each page's main content, with blocks separated by a blank line.

    Markup is stripped, along with scripts and elements marked as boilerplate (menus, ads, comments
    and so on). Each text block becomes one line, and the layout between blocks becomes blank lines.
    Density is the rolling sum of text length over ``window`` lines. A span of non-zero density is
    kept if it reaches the fraction ``surge`` of the page's peak density, or contains the headline
    followed by text. Spans are kept in full, including short paragraphs, except for link-only list
    items.

    Character references are decoded, and whitespace within a block is collapsed to one space. Null
    or empty pages and pages without main content produce an empty string; truncated pages produce
    the text available. All rows are returned, including duplicates, and an existing ``text`` column
    is overwritten. There is no page length limit, tied peaks are all kept, and empty input
    produces empty output.
    """
    if window < 1 or not 0 < surge <= 1:
        raise ValueError(
            "The window must be at least 1, and the surge above 0 and at most 1."
        )

    @arrow_udf("string")
    def extract_texts(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(html, window, surge) for html in htmls.to_pylist()], pa.string()
        )

    text = extract_texts(text_or_empty(html_col))
    return with_struct_fields(prepare_for_udf(pages), struct(text.alias("text")))


def main_text(html: str, window: int = WINDOW, surge: float = DENSITY_THRESHOLD) -> str:
    """Extract the main text of a single page."""
    lines = _drop_form_lines(text_lines(html.removeprefix("\ufeff")))
    if not lines:
        return ""
    # A window can span the gap left by one container boundary, but not by two.
    positions = np.cumsum(
        [1 + min(line.distance * (window - 1), window) for line in lines]
    )
    lengths = np.zeros(positions[-1] + 1, np.int64)
    lengths[positions] = _line_weights(lines)
    headline_positions = [
        pos
        for pos, line, next_line in zip(positions, lines, lines[1:])
        if line.block == "h1" and next_line.length and next_line.distance < 2
    ]
    content_mask = np.zeros(len(lengths), bool)
    for start, end in _find_dense_spans(lengths, window, surge, headline_positions[:1]):
        content_mask[start:end] = True
    content_lines = (
        line for line, is_content in zip(lines, content_mask[positions]) if is_content
    )
    return "\n\n".join(
        line.text for line in content_lines if line.length or line.block != "li"
    )


def _drop_form_lines(lines: list[Line]) -> list[Line]:
    """Drop lines inside forms, unless a form wraps an entire page with multiple containers."""
    non_form_lines = [line for line in lines if not line.in_form]
    return (
        non_form_lines
        if non_form_lines or not any(line.distance for line in lines[1:])
        else lines
    )


def _line_weights(lines: list[Line]) -> list[int]:
    """Weight lines by non-link text length, with zero weight outside the main-content element.

    An ``<article>`` or ``<main>`` element is trusted only if it contains the headline or at least
    ``_MIN_MAIN_CONTENT_FRACTION`` of the text.
    """
    total_length = sum(line.length for line in lines)
    for priority in sorted(
        {line.claim for line in lines if line.length} - {0}, reverse=True
    ):
        content_lines = [line for line in lines if line.claim >= priority]
        has_headline = any(line.block == "h1" for line in content_lines)
        if (
            has_headline
            or sum(line.length for line in content_lines)
            >= _MIN_MAIN_CONTENT_FRACTION * total_length
        ):
            return [
                max(line.length, 1) if line.claim >= priority else 0 for line in lines
            ]
    return [line.length for line in lines]


def _find_dense_spans(
    lengths: np.ndarray, window: int, surge: float, headline_positions: list[int]
) -> Iterator[tuple[int, int]]:
    """Yield the spans of non-zero density that reach the threshold or contain a headline."""
    density = np.convolve(lengths, np.ones(window, np.int64))
    is_dense = density >= surge * density.max()
    is_dense[headline_positions] = True
    boundaries = np.flatnonzero(np.diff(density > 0, prepend=False, append=False))
    for start, end in boundaries.reshape(-1, 2):
        if is_dense[start:end].any():
            yield start, end - window + 1
