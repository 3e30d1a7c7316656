"""Text, markup and position features for classifying HTML blocks as content or boilerplate."""

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from marketgauge.llm.html_blocks import (
    CLUTTER,
    COMMENTS,
    CONTENT,
    FRAME,
    Block,
    Element,
    Page,
)

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
MINOR_HEADING_TAGS = HEADING_TAGS - {"h1", "h2"}
NON_PROSE_TAGS = frozenset("blockquote dd dt figcaption li pre td th".split())
CONTENT_MARKERS = (CONTENT, "article")
SENTENCE_TERMINATORS = ".!?。"
# Exclusive character limit for labels such as names, dates and captions.
MAX_LABEL_LENGTH = 40
# Weight of prose in minor sections and threads when locating the article.
ASIDE_SHARE = 0.1


class Zone(NamedTuple):
    """An element's nearest hint, plus the hints and tags of all hinted elements enclosing it."""

    nearest: str | None = None
    around: frozenset[str] = frozenset()

    @property
    def is_plain(self) -> bool:
        """Whether the zone is not marked as boilerplate."""
        return self.nearest in (None, CONTENT) and COMMENTS not in self.around

    @property
    def is_masthead(self) -> bool:
        """Whether the zone is in the site header rather than an article header."""
        return FRAME in self.around and CONTENT not in self.around


class Section(NamedTuple):
    """Flags inferred from the structure of the enclosing elements, regardless of their hints.

    A ``minor`` section starts with a low-level heading. A ``thread`` entry is one of several
    siblings that each start with a short label, such as a commenter's name. Neither contains the
    headline.
    """

    minor: bool = False
    thread: bool = False


class Layout:
    """Page layout analysis: the headline, each block's zone and the location of the main text."""

    def __init__(self, page: Page) -> None:
        self.blocks = page.blocks
        self._titles = [
            len(text) > len(page.title) / 3 and text in page.title
            for text, _, _ in page.blocks
        ]
        self._headline = self._find_headline(
            page.title, self._inherit_zones(page.elements)
        )
        self._is_titled = self._headline is not None and self._titles[self._headline]
        self.zones = self._inherit_zones(
            page.elements, self._headline if self._is_titled else -1
        )
        self._sections = self._inherit_sections(page.elements)
        self._marks = self._content_marks()
        self._story, self._lead = self._find_story(self._weigh_prose())
        # Sections inside the article belong to it, regardless of their structure.
        for index in self._story:
            self._sections[index] = Section()

    def features(self) -> np.ndarray:
        """Return the feature matrix, with one row per block."""
        container_weights: Counter[Element] = Counter()
        path_weights: Counter[int] = Counter()
        for block, weight in zip(self.blocks, self._weigh_prose(), strict=True):
            container_weights[_find_container(block.element)] += weight
            path_weights[block.element.path] += weight
        (main_container, max_weight), (main_path, _) = container_weights.most_common(
            1
        ) + path_weights.most_common(1)
        article = self._story
        lead = self._lead
        start_index = _find_start_block(main_container)

        rows = []
        for index, (text, link_density, element) in enumerate(self.blocks):
            zone, is_plain = self.zones[index], self.zones[index].is_plain
            in_article = is_plain and index in article
            rows.append(
                (
                    1,
                    math.log(min(len(text), 1000) / 100),
                    link_density,
                    link_density > 0.8,
                    text[-1] in SENTENCE_TERMINATORS,
                    "©" in text[:20],
                    element.tag == "p",
                    element.tag in HEADING_TAGS,
                    element.tag in NON_PROSE_TAGS
                    and (in_article or main_container.holds(index)),
                    index == self._headline,
                    index == self._headline and self._is_titled,
                    *(zone.nearest == hint for hint in (CONTENT, FRAME, CLUTTER)),
                    *(hint in zone.around for hint in (CLUTTER, COMMENTS)),
                    *(
                        marker in self._marks - zone.around
                        for marker in CONTENT_MARKERS
                    ),
                    is_plain and "article" in zone.around,
                    is_plain and max_weight > 0 and main_container.holds(index),
                    is_plain
                    and container_weights[_find_container(element)]
                    / max(max_weight, 1),
                    in_article,
                    in_article and element.path == lead.path,
                    is_plain and element.path == main_path,
                    index
                    == main_container.first - 1
                    == (main_container.parent or main_container).first,
                    in_article and element.tag in HEADING_TAGS,
                    *self._sections[index],
                    zone.is_masthead,
                    zone.nearest == FRAME and not zone.is_masthead,
                    index == start_index and link_density < 0.5,
                    is_plain and index < (article.start if article else start_index),
                    is_plain
                    and index >= (article.stop if article else main_container.end),
                )
            )
        # Interaction terms let the same features have different weights when no article is found.
        matrix = np.array(rows, float)
        return np.hstack([matrix, matrix * (not article)])

    def _find_headline(self, title: str, zones: list[Zone]) -> int | None:
        """Find the block matching the page title, falling back to the most likely top heading."""
        scores = {
            index: (element.tag in HEADING_TAGS, len(text), title.startswith(text))
            for index, (text, _, element) in enumerate(self.blocks)
            if self._titles[index]
        }
        # Titles often include the site name too, which is shorter or comes second.
        title_index = max(scores, key=scores.get, default=None)
        heading_index = self._top_heading(zones)
        if title_index is None:
            return heading_index
        has_h1 = (
            heading_index is not None and self.blocks[heading_index].element.tag == "h1"
        )
        return (
            heading_index if has_h1 and zones[title_index].is_masthead else title_index
        )

    def _top_heading(self, zones: list[Zone]) -> int | None:
        """Return the index of the first eligible ``h1``, falling back to the first ``h2``.

        If the second ``h1`` has a different parent, use it and treat the first as the site name.
        """
        indices_by_tag: dict[str, list[int]] = {"h1": [], "h2": []}
        for index, (block, zone) in enumerate(zip(self.blocks, zones, strict=True)):
            is_eligible = zone.is_plain or (
                zone.nearest == FRAME and not zone.is_masthead
            )
            if is_eligible and block.element.tag in indices_by_tag:
                indices_by_tag[block.element.tag].append(index)
        candidates = indices_by_tag["h1"][:2] or indices_by_tag["h2"][:1]
        are_siblings = (
            len({self.blocks[index].element.parent for index in candidates}) == 1
        )
        return candidates[0] if are_siblings else max(candidates, default=None)

    def _inherit_zones(
        self, elements: list[Element], title_index: int = -1
    ) -> list[Zone]:
        """Propagate hints down the element tree and return each block's zone.

        Clutter and comment hints are ignored on elements that contain the block at ``title_index``
        or wrap an entire page that has an ``h1``.
        """
        has_h1 = any(block.element.tag == "h1" for block in self.blocks)
        zones: dict[Element | None, Zone] = {None: Zone()}
        for element in elements:
            inherited = zones[element.parent]
            hint = element.hint
            wraps_page = has_h1 and element.end - element.first == len(self.blocks)
            if hint in (CLUTTER, COMMENTS) and (
                wraps_page or element.holds(title_index)
            ):
                hint = None
            zones[element] = (
                Zone(hint, inherited.around | {hint, element.tag})
                if hint
                else inherited
            )
        return [zones[block.element] for block in self.blocks]

    def _inherit_sections(self, elements: list[Element]) -> list[Section]:
        headline_index = -1 if self._headline is None else self._headline
        first_blocks = {
            element: self.blocks[element.first]
            for element in elements
            if element.end - element.first > 1 and not element.holds(headline_index)
        }
        minor_sections = {
            node
            for node, block in first_blocks.items()
            if block.element.tag in MINOR_HEADING_TAGS
        }
        entries = {
            node for node, block in first_blocks.items() if _is_label(block, node)
        }
        entry_block_counts: Counter[Element | None] = Counter()
        for entry in entries:
            entry_block_counts[entry.parent] += entry.end - entry.first

        sections: dict[Element | None, Section] = {None: Section()}
        for element in elements:
            inherited = sections[element.parent]
            parent = element.parent or element
            # Apart from its entries, a thread contains at most a heading.
            min_blocks = max(
                element.end - element.first + 1, parent.end - parent.first - 1
            )
            in_thread = element in entries and entry_block_counts[parent] >= min_blocks
            sections[element] = Section(
                inherited.minor or element in minor_sections,
                inherited.thread or in_thread,
            )
        return [sections[block.element] for block in self.blocks]

    def _weigh_prose(self) -> list[float]:
        """Return each block's weighted length of potential article text."""
        return [
            (
                len(text) * (1 - link_density) * (ASIDE_SHARE if any(section) else 1)
                if zone.is_plain
                and self._marks <= zone.around
                and element.tag not in HEADING_TAGS
                else 0
            )
            for (text, link_density, element), zone, section in zip(
                self.blocks, self.zones, self._sections, strict=True
            )
        ]

    def _content_marks(self) -> set[str]:
        """Return the reliable ``CONTENT_MARKERS``: those enclosing the headline or enough text."""
        text_lengths: Counter[str | None] = Counter()
        for block, zone, section in zip(
            self.blocks, self.zones, self._sections, strict=True
        ):
            for marker in (
                (None, *zone.around) if zone.is_plain and not section.thread else ()
            ):
                text_lengths[marker] += len(block.text) * (1 - block.link_share)
        headline_markers = (
            () if self._headline is None else self.zones[self._headline].around
        )
        threshold = (
            text_lengths[None] / 2
            if self._is_titled or CONTENT in headline_markers
            else 0
        )
        return {
            marker
            for marker in CONTENT_MARKERS
            if marker in headline_markers or text_lengths[marker] > threshold
        }

    def _find_story(self, prose_weights: list[float]) -> tuple[range, Element | None]:
        """Return the article's block range and the element of its lead paragraph.

        The range runs from the headline to the end of its lowest common ancestor with the lead.
        """
        candidates = (
            range(0)
            if self._headline is None
            else range(self._headline + 1, len(self.blocks))
        )
        for index in candidates:
            text, _, element = self.blocks[index]
            if prose_weights[index] > (0 if text[-1] in SENTENCE_TERMINATORS else 80):
                ancestor = next(
                    node
                    for node in _self_and_ancestors(element)
                    if node.holds(self._headline)
                )
                # A non-title heading followed by little prose is assumed to be the site name.
                prose_ratio = sum(prose_weights[self._headline : ancestor.end]) / sum(
                    prose_weights
                )
                if self._is_titled or prose_ratio > 0.2:
                    return range(self._headline, ancestor.end), element
                break
        return range(0), None


def _find_start_block(container: Element) -> int:
    """Return the container's first block index, or the previous one if an ancestor starts there."""
    ancestor = next(
        (
            node
            for node in _self_and_ancestors(container)
            if node.first < container.first
        ),
        container,
    )
    return ancestor.first if ancestor.first == container.first - 1 else container.first


def _find_container(element: Element) -> Element:
    """Return the element's parent, skipping a ``section`` that only wraps a single block."""
    parent = element.parent or element
    is_wrapper = parent.tag == "section" and parent.end - parent.first == 1
    return parent.parent if is_wrapper else parent


def _is_label(block: Block, container: Element) -> bool:
    is_short = (
        len(block.text) < MAX_LABEL_LENGTH
        and block.text[-1] not in SENTENCE_TERMINATORS
    )
    return (
        is_short
        and block.element is not container
        and block.element.tag not in HEADING_TAGS | NON_PROSE_TAGS
    )


def _self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent
