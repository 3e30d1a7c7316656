"""Extract the main text of web pages by labelling their blocks with a minimum cut.

A classifier predicts each block's log odds of being content, which set the capacity of its source
or sink edge. Smoothness edges penalise giving different labels to adjacent or sibling blocks.
Solving for the maximum flow gives the optimal labelling of the whole page, so a short line inside
the article is kept while a long one surrounded by links is dropped.
"""

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from marketgauge.llm.html_blocks import Element, Page
from marketgauge.llm.html_examples import generate_example_pages
from marketgauge.llm.html_features import Layout
from marketgauge.llm.min_cut import min_cut_source_side
from marketgauge.llm.optimize import fit_logistic
from marketgauge.llm.words import make_text_udf

# Edge capacities are integers, in units of 0.01 log odds.
CAPACITY_SCALE = 100
# Penalties for cutting between blocks that are adjacent, share a parent or share a grandparent.
ADJACENT_COST = 30
SIBLING_COST = 120
COUSIN_COST = 40
L2_PENALTY = 0.3


def main_text(markup: Column, weights: np.ndarray | None = None) -> Column:
    """Extract article text from full HTML pages, removing menus, ads, comments and other boilerplate.

    Character references are decoded, whitespace within each block is collapsed, and blocks are
    joined with newlines. A ``br`` tag also ends a block. Null or empty pages, and pages with no
    content, return an empty string. ``weights`` come from ``fit_block_classifier`` and default to
    weights trained on synthetic pages.
    """
    weights = default_weights() if weights is None else weights

    def extract_batch(pages: pa.Array) -> pa.Array:
        return pa.array(
            [extract_main_text(page or "", weights) for page in pages.to_pylist()],
            pa.string(),
        )

    return make_text_udf(extract_batch, "string")(markup)


def extract_main_text(markup: str, weights: np.ndarray) -> str:
    """Extract the main text from a single HTML page."""
    page = Page(markup)
    if not page.blocks:
        return ""
    layout = Layout(page)
    scores = (
        np.rint(CAPACITY_SCALE * (layout.features() @ weights)).astype(int).tolist()
    )
    content_mask = min_cut_source_side(scores, _smoothness_edges(layout))
    return "\n".join(
        block.text
        for block, is_content in zip(page.blocks, content_mask, strict=True)
        if is_content
    )


def fit_block_classifier(examples: Iterable[tuple[str, str]]) -> np.ndarray:
    """Fit a logistic regression to ``(markup, main_text)`` pairs. Use at most a few thousand."""
    features, labels = [], []
    for markup, text in examples:
        if (page := Page(markup)).blocks:
            content_lines = set(text.split("\n"))
            features.append(Layout(page).features())
            labels += (block.text in content_lines for block in page.blocks)
    matrix = np.concatenate(features)
    rows, columns = np.nonzero(matrix)
    penalties = np.full(matrix.shape[1], L2_PENALTY)
    return fit_logistic(
        rows, columns, matrix[rows, columns], np.array(labels, float), penalties
    )


@cache
def default_weights() -> np.ndarray:
    """Return classifier weights trained on the synthetic example pages."""
    return fit_block_classifier(generate_example_pages())


def _smoothness_edges(layout: Layout) -> Iterator[tuple[int, int, int]]:
    """Yield edges from each block's predecessor and its most recent same-zone sibling and cousin."""
    last_index_by_key: dict[tuple[Element, str | None], int] = {}
    for i, (block, zone) in enumerate(zip(layout.blocks, layout.zones, strict=True)):
        if i:
            yield i - 1, i, ADJACENT_COST
        parent = block.element.parent
        for ancestor, cost in (parent, SIBLING_COST), (
            parent and parent.parent,
            COUSIN_COST,
        ):
            if ancestor:
                if (key := (ancestor, zone.nearest)) in last_index_by_key:
                    yield last_index_by_key[key], i, cost
                last_index_by_key[key] = i
