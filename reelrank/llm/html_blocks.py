"""Segment an HTML page into flat text blocks and extract numeric features for each block."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np

from reelrank.llm.html_layout import (
    HEADING_LEVELS,
    LAYOUT_FEATURES,
    ROOT_TAGS,
    Block,
    Element,
    BoilerplateMatch,
    extract_layout_features,
)

# Inline elements do not split a text block, void elements have no end tag, and skipped elements hold no readable text.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q rp rt ruby s samp "
    "small source span strike strong sub sup time tt u var wbr "
    "math mfrac mi mn mo mover mroot mrow mspace msqrt mstyle msub msubsup msup mtext munder semantics".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "annotation audio button canvas datalist iframe noembed noframes noscript object script select style svg template "
    "textarea title video".split()
)
# Open elements that each start tag implicitly closes. Any block-level tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "a": {"a"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in tag names, roles, classes and ids that indicate main content or boilerplate.
_CONTENT_WORDS = frozenset("article content entry main post story".split())
_ADVERT_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts promo sponsored".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    "alert alertdialog aside banner breadcrumb breadcrumbs comment commentlist comments complementary consent "
    "contentinfo cookie cookies copyright dialog disclaimer discussion foot footer form gdpr header legal login "
    "masthead menu modal nav navbar navigation newsletter notice pager pagination popup related replies reply "
    "respond search share sharing side sidebar signup social sponsor subscribe tags toolbar topbar widget".split()
)
# Names such as "has-comments" or "category-social" describe an element's contents or topic, not its role.
_QUALIFIER = re.compile(
    r"(?<![^\s_-])(?:category|has|no|tag|topic|with|without)[_-]\S*"
)
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# A numeric character reference that could exceed Python's digit limit for int conversion.
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{600,};?")
_COMMENT = re.compile(r"<!--(?:-?>|.*?--!?>)", re.DOTALL)
_MARKUP_START = re.compile(r"<[A-Za-z/!?]")

FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    *LAYOUT_FEATURES,
)


def _tokenize_element_names(tag: str, attributes: dict[str, str]) -> list[set[str]]:
    """Split an element's tag, roles, classes and id into word sets. Heading ids are skipped as they repeat the text."""
    attr_names = ("role", "class") if tag in HEADING_LEVELS else ("role", "class", "id")
    if attributes.keys().isdisjoint(attr_names):
        return [set(tag.split("-"))]
    names = _QUALIFIER.sub(
        "", " ".join([tag, *(attributes.get(attr, "") for attr in attr_names)])
    )
    return [
        {part.lower() for part in _NAME_PARTS.findall(name)} for name in names.split()
    ]


def _classify_element_name(tag: str, name_words: set[str]) -> BoilerplateMatch:
    if not (matched := name_words & _BOILERPLATE_WORDS):
        return BoilerplateMatch.NONE
    if tag in matched or any(
        word in _ADVERT_WORDS or word.startswith("comment") for word in matched
    ):
        return BoilerplateMatch.UNMISTAKABLE
    return (
        BoilerplateMatch.WHOLE_NAME
        if matched == name_words
        else BoilerplateMatch.PART_OF_A_NAME
    )


class _BlockParser(HTMLParser):
    """Collects the text between block-level tags, tolerating missing or unmatched end tags."""

    def __init__(self) -> None:
        super().__init__()
        self.elements = [Element("html", None)]
        self.blocks: list[Block] = []
        self.current = self.elements[0]
        self.open_tags: Counter[str] = Counter()
        self.parts: list[str] = []
        self.linked_words = 0
        self.after_line_break = False

    def end_block(self) -> None:
        if self.parts and (words := "".join(self.parts).split()):
            self.blocks.append(
                Block(
                    " ".join(words),
                    len(words),
                    min(self.linked_words / len(words), 1),
                    self.current,
                )
            )
        self.parts, self.linked_words = [], 0

    def leave(self) -> str:
        closed, self.current = self.current, self.current.parent
        self.open_tags[closed.tag] -= 1
        return closed.tag

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br" and not self.after_line_break:
            self.parts.append(" ")
            self.after_line_break = True
            return
        attributes = {name: value or "" for name, value in attrs}
        skip = (
            tag in _SKIPPED_TAGS
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
        )
        if tag in _INLINE_TAGS:
            skip |= any(
                name & _ADVERT_WORDS
                for name in _tokenize_element_names(tag, attributes)
            )
        elif self.current.tag == "p" and tag not in _VOID_TAGS and not skip:
            if not self.current.parent.unread:
                self.end_block()
            self.leave()
        is_block = tag not in _INLINE_TAGS and not skip and not self.current.unread
        if is_block:
            self.end_block()
        if tag in _VOID_TAGS or (
            tag in _INLINE_TAGS and tag != "a" and not skip and not self.current.unread
        ):
            return
        while self.current.tag in _IMPLIED_END_TAGS.get(tag, ()):
            self.leave()

        parent = self.current
        element = Element(
            tag,
            parent,
            unread=skip or parent.unread,
            link=parent.link or "href" in attributes,
        )
        element.content = parent.content
        if is_block and tag not in ROOT_TAGS:
            names = _tokenize_element_names(tag, attributes)
            element.classes, element.anchor = attributes.get(
                "class", ""
            ), attributes.get("id", "")
            element.content |= any(name & _CONTENT_WORDS for name in names)
            # A header inside the main content holds its title, so it is not boilerplate.
            ignored = {"header"} if element.content else set()
            element.mark = max(
                (_classify_element_name(tag, name - ignored) for name in names),
                default=BoilerplateMatch.NONE,
            )
        self.elements.append(element)
        self.open_tags[tag] += 1
        self.current = element

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE_TAGS and tag != "br" and not self.current.unread:
            self.end_block()
        while self.open_tags[tag] and self.leave() != tag:
            pass

    def handle_data(self, data: str) -> None:
        if not self.current.unread:
            self.parts.append(data)
            self.linked_words += len(data.split()) if self.current.link else 0
            self.after_line_break &= data.isspace()

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do."""
        return self.parse_bogus_comment(start, report)

    def parse_comment(self, start: int, report: int = 1) -> int:
        """Find the end of a comment using the same rules as browsers."""
        return comment.end() if (comment := _COMMENT.match(self.rawdata, start)) else -1

    def close(self) -> None:
        """Drop an unterminated tag or comment, as browsers do. Retrying at each ``<`` in it takes quadratic time."""
        if not _MARKUP_START.match(self.rawdata):
            super().close()
        self.end_block()


def page_blocks(html: str) -> tuple[list[str], np.ndarray]:
    """Return a page's text blocks in order, with entities decoded and whitespace collapsed, and their ``FEATURES``.

    Link density is the fraction of a block's words that are inside links.
    """
    parser = _BlockParser()
    parser.feed(_OVERLONG_CHAR_REFERENCE.sub("\ufffd", html))
    parser.close()
    if not parser.blocks:
        return [], np.empty((0, len(FEATURES)))
    padded = np.array(
        [
            (0, 0),
            *((block.words, block.link_density) for block in parser.blocks),
            (0, 0),
        ]
    )
    features = np.hstack(
        [
            padded[1:-1],
            padded[:-2],
            padded[2:],
            extract_layout_features(parser.elements, parser.blocks),
        ]
    )
    return [block.text for block in parser.blocks], features
