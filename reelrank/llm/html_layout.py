"""Layout features that locate each text block relative to the main run, the prose most likely to be the article.

The main run is selected from structure alone: text lengths, headings and element types. Keywords in
class names are only used as additional features, which the classifier can override.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass
from enum import IntEnum
from itertools import accumulate
from typing import NamedTuple

ROOT_TAGS = frozenset(("html", "body"))
HEADING_LEVELS = {f"h{level}": level for level in range(1, 7)}
# Layout elements, as opposed to the paragraphs, lists and quotations they contain.
CONTAINER_TAGS = frozenset(
    "article aside body center div footer form header html main nav section td".split()
)
# Elements whose content is boilerplate by definition.
BOILERPLATE_TAGS = frozenset(("aside", "footer", "nav"))

LAYOUT_FEATURES = (
    "heading_level",
    "block_kind",
    "marked_content",
    "marked_surrounding",
    "container_share",
    "distance_from_main",
    "in_main_run",
    "named_like_main",
    "in_title_container",
    "main_text_follows",
    "wrappers",
    "wrapper_kind",
    "wrapper_heading",
    "main_words",
    "main_standing",
    "main_is_alone",
    "main_marked_surrounding",
)

_NO_HEADING = len(HEADING_LEVELS) + 1
# Score multipliers for a run that follows an h1 or h2, and the distance in words within which they apply.
_TITLE_GAINS, _TITLE_REACH = {1: 2.0, 2: 1.4}, 45
_ARTICLE_GAIN, _ASIDE_GAIN = 2.0, 0.1
# Runs above this word count are too long to be notices. Exact counts would let the classifier memorize pages.
_WORD_COUNT_SATURATION = 100


class BoilerplateMatch(IntEnum):
    """How strongly an element's names indicate boilerplate."""

    NONE = 0
    PART_OF_A_NAME = 1
    WHOLE_NAME = 2
    UNMISTAKABLE = 3


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element. Elements with the same ``kind`` have the same path of container names from the root."""

    tag: str
    parent: Element | None
    unread: bool = False
    link: bool = False
    classes: str = ""
    anchor: str = ""
    content: bool = False
    mark: int = BoilerplateMatch.NONE
    blocks: int = 0
    first_block: float = math.inf
    container: Element | None = None
    kind: int = 0
    gain: float = 1.0


class Block(NamedTuple):
    text: str
    words: int
    link_density: float
    element: Element

    @property
    def level(self) -> int:
        return HEADING_LEVELS.get(self.element.tag, _NO_HEADING)

    @property
    def run(self) -> tuple[Element, int]:
        return self.element.container, self.element.kind


def _annotate_elements(elements: list[Element], blocks: list[Block]) -> None:
    """Set each element's block count, first block, container, kind and gain. Parents must precede their children."""
    for index, block in enumerate(blocks):
        block.element.blocks += 1
        block.element.first_block = min(block.element.first_block, index)
    for element in reversed(elements[1:]):
        element.parent.blocks += element.blocks
        element.parent.first_block = min(
            element.parent.first_block, element.first_block
        )

    elements[0].container = elements[0]
    wrapped_blocks = Counter(
        child.parent for child in elements if child.tag == "div" and child.blocks == 1
    )
    for element in elements[1:]:
        tag, parent = element.tag, element.parent
        element.container, element.kind, element.gain = (
            parent.container,
            parent.kind,
            parent.gain,
        )
        if tag not in CONTAINER_TAGS:
            continue
        # Sections continue their parent's text and share its container, as do divs when every block has its own.
        if parent.tag in ROOT_TAGS or not (
            tag == "section" or wrapped_blocks[parent] == parent.blocks
        ):
            element.container = element
        if (name := element.classes or element.anchor * (tag == "div")) or tag not in (
            "div",
            "section",
            "td",
        ):
            element.kind = hash((parent.kind, tag, name))
        if tag in BOILERPLATE_TAGS or (tag == "article" and parent.gain == 1):
            element.gain = _ASIDE_GAIN if tag in BOILERPLATE_TAGS else _ARTICLE_GAIN


def _compute_run_stats(blocks: list[Block]) -> tuple[Counter, dict]:
    """Return each run's word count, excluding links and headings, and its weight from title and element gains.

    A title boosts the text shortly after it, unless a menu comes in between. Once any run has
    reached ``_WORD_COUNT_SATURATION`` words, only an h1 counts as a title.
    """
    word_counts = Counter()
    weights = {}
    max_run_words = 0
    title_gain = 1.0
    words_since_heading = 0
    for block in blocks:
        run = block.run
        if block.level < _NO_HEADING:
            is_brand = block.link_density == 1 and block.element.gain < _ARTICLE_GAIN
            is_title = not is_brand and (
                block.level == 1 or max_run_words < _WORD_COUNT_SATURATION
            )
            heading_gain = _TITLE_GAINS.get(block.level, 1.0) if is_title else 1.0
            title_gain = max(heading_gain, title_gain * (words_since_heading == 0))
            words_since_heading = 0
        gain = block.element.gain * (
            title_gain if words_since_heading < _TITLE_REACH else 1
        )
        weights[run] = max(weights.get(run, 0), gain)
        if block.level == _NO_HEADING:
            word_counts[run] += block.words * (1 - block.link_density)
            max_run_words = max(max_run_words, word_counts[run])
            is_menu = block.link_density == 1 and block.element.tag == "li"
            words_since_heading += _TITLE_REACH if is_menu else block.words
    return word_counts, weights


def _score_run(word_count: float, weight: float) -> float:
    """Score a run. Length penalizes notices and captions, but barely affects long texts and titled articles."""
    is_titled_article = weight >= _ARTICLE_GAIN * _TITLE_GAINS[1]
    relative_length = (
        word_count + _WORD_COUNT_SATURATION * is_titled_article
    ) / _WORD_COUNT_SATURATION
    return weight * min(relative_length, relative_length**0.1)


def _rank_wrapper(wrapper: Element | None) -> int:
    """Rank a wrapper from low (likely subdivides the text) to high (likely holds unrelated content)."""
    if wrapper is None:
        return 0
    if wrapper.tag == "section":
        return 5 if wrapper.classes else 1
    if wrapper.tag == "div":
        return (
            7
            if wrapper.classes
            else 6 if wrapper.anchor else 4 * (wrapper.container is wrapper)
        )
    return {"td": 2, "header": 3}.get(wrapper.tag, 8)


def extract_layout_features(
    elements: list[Element], blocks: list[Block]
) -> list[tuple[float, ...]]:
    """Return the ``LAYOUT_FEATURES`` of each block. Ties for the main run go to the first in page order.

    Boilerplate matches and wrappers only count below the point where a block's path diverges from the
    main run's, so a form or "with-sidebar" layout around the whole article does not affect its blocks.
    """
    _annotate_elements(elements, blocks)
    word_counts, weights = _compute_run_stats(blocks)
    # Penalize later runs: comments can be much longer than the article, but they come after it.
    words_before = dict(
        zip(
            weights,
            accumulate(
                (word_counts[run] for run in weights), initial=_WORD_COUNT_SATURATION
            ),
        )
    )
    main_run = max(
        weights,
        key=lambda run: _score_run(word_counts[run], weights[run])
        / math.cbrt(words_before[run]),
    )
    main_indices = [
        index for index, block in enumerate(blocks) if block.run == main_run
    ]
    container, kind = main_run
    body_start = next(
        (index for index in main_indices if blocks[index].level == _NO_HEADING),
        main_indices[0],
    )
    title = next(
        (block.element for block in blocks[body_start::-1] if block.level == 1), None
    )

    ancestors, element = set(), container
    while element:
        ancestors.add(element)
        element = element.parent
    path_stats = dict.fromkeys(ancestors, (BoilerplateMatch.NONE, 0, None))
    for element in elements:
        if element not in ancestors:
            match_level, depth, wrapper = path_stats[element.parent]
            is_wrapper = element.tag in CONTAINER_TAGS
            wrapper = (
                max(wrapper, element, key=_rank_wrapper) if is_wrapper else wrapper
            )
            path_stats[element] = (
                max(match_level, element.mark),
                depth + is_wrapper,
                wrapper,
            )

    first_block = container.first_block
    last_block = container.first_block + container.blocks - 1
    has_name = bool(container.classes) or container.tag == "section"
    page_features = (
        min(word_counts[main_run], _WORD_COUNT_SATURATION) // 10,
        weights[main_run],
        len(main_indices) == len(blocks),
        container.mark,
    )

    def get_block_features(index: int, block: Block) -> tuple[float, ...]:
        element = block.element
        match_level, depth, wrapper = path_stats[element]
        return (
            block.level,
            (
                1
                if element.tag == "p"
                else 0 if element.tag in CONTAINER_TAGS and element.tag != "td" else 2
            ),
            element.content,
            match_level,
            word_counts[block.run] / max(word_counts[main_run], _WORD_COUNT_SATURATION),
            index - min(max(index, first_block), last_block),
            block.run == main_run,
            has_name and element.kind == kind,
            title is not None and element.container is title.container,
            index < main_indices[-1],
            depth,
            _rank_wrapper(wrapper),
            blocks[wrapper.first_block].level if wrapper else _NO_HEADING,
            *page_features,
        )

    return [get_block_features(index, block) for index, block in enumerate(blocks)]
