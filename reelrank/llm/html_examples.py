"""Synthetic training data for HTML extraction: common page layouts labelled with their main text.

Each page region is marked up with a semantic tag, a descriptive class or id, an opaque class or id,
or nothing at all. Some main text has misleading class names, and some pages have no main text. This
teaches the decision tree how reliable markup is, and when to fall back on word counts, link density
and structure. The classifier never sees the words themselves, so all text is numbered placeholders.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count
from random import Random

from pyspark.sql import DataFrame, SparkSession

from reelrank.functions.draws import SEED

# Per-site weights for marking up a region: (semantic tag, descriptive name, opaque name, plain div).
_MARKUP_STYLE_WEIGHTS = (
    (6, 3, 1, 1),
    (0, 8, 1, 1),
    (4, 0, 6, 0),
    (0, 0, 1, 0),
    (0, 0, 0, 1),
)
# Section and layout names, some of which contain boilerplate keywords by coincidence.
_TOPICS = (
    "search",
    "navigation",
    "social-history",
    "related-work",
    "informed-consent",
    "results",
    "background",
)
_WRAPPER_TEMPLATES = (
    "{}",
    "<div>{}</div>",
    "<main>{}</main>",
    "<form>{}</form>",
    '<div class="left-menu-layout">{}</div>',
)


class _SyntheticPage:
    """A randomly generated page. Regions are built in page order and append to ``main_text`` as a side effect."""

    def __init__(self, rng: Random):
        self.random = rng
        self.main_text = []
        self._numbers = count()
        self._habits = rng.choice(_MARKUP_STYLE_WEIGHTS)
        self._clutter = rng.choice([0.2, 0.4, 0.7])
        self._is_enclosed = self.chance(0.85)

    def chance(self, share: float) -> bool:
        return self.random.random() < share

    def one_of(self, builders: dict[Callable[[], str], float]) -> str:
        return self.random.choices(list(builders), list(builders.values()))[0]()

    def any_of(self, *builders: Callable[[], str], share: float | None = None) -> str:
        shuffled = self.random.sample(builders, len(builders))
        return "".join(
            build() for build in shuffled if self.chance(share or self._clutter)
        )

    def some(self, min_count: int, max_count: int, build: Callable[[], str]) -> str:
        return "".join(
            build() for _ in range(self.random.randint(min_count, max_count))
        )

    def words(self, min_words: int, max_words: int) -> str:
        return f"n{next(self._numbers)}" + " word" * (
            round(min_words * (max_words / min_words) ** self.random.random()) - 1
        )

    def link(self, min_words: int, max_words: int) -> str:
        return f'<a href="/">{self.words(min_words, max_words)}</a>'

    def named(self, name: str | None, inner: str, tag: str = "div") -> str:
        """Wrap ``inner`` with a class or id, opaque by default. Avoid opaque ids that would look like section anchors."""
        resembles_section = not name and (tag == "section" or inner.startswith("<h2>"))
        attribute = "id" if self.chance(0.25) and not resembles_section else "class"
        return (
            f'<{tag} {attribute}="{name or f"x{next(self._numbers)}"}">{inner}</{tag}>'
        )

    def part(self, tag: str, name: str, inner: str) -> str:
        descriptive = self.named(name, inner)
        variants = (
            f"<{tag}>{inner}</{tag}>" if tag else descriptive,
            descriptive,
            self.named(None, inner),
            f"<div>{inner}</div>",
        )
        return self.random.choices(variants, self._habits)[0]

    def kept(
        self, tag: str, min_words: int, max_words: int, link_text: str = ""
    ) -> str:
        self.main_text.append(
            f"{(text := self.words(min_words, max_words))} {link_text}".strip()
        )
        return f'<{tag}>{text} <a href="/">{link_text}</a></{tag}>'

    def inset(self) -> str:
        text = self.random.choice(
            [self.words(2, 60), f"<p>{self.words(5, 80)}</p>", self.link(2, 10)]
        )
        return self.random.choice(
            [self.named("ad", text), self.named(None, text), f"<aside>{text}</aside>"]
        )

    def exhibit(self) -> str:
        if self.chance(0.5):
            inner = f"<table><tr>{self.some(2, 4, lambda: self.kept('td', 1, 6))}</tr></table>"
        else:
            inner = self.kept("pre", 3, 60)
        return self.named(None, inner) if self.chance(0.5) else inner

    def passage(self) -> str:
        builders = {
            lambda: self.kept("p", 15, 200): 9,
            lambda: self.kept("p", 200, 1500): 1.5,
            lambda: self.kept("p", 1, 15): 3,
            lambda: self.kept("p", 8, 80, self.words(1, 8)): 3,
            lambda: self.kept(self.random.choice(["h2", "h3"]), 1, 10)
            + self.kept("p", 10, 150): 2,
            lambda: f"<ul>{self.some(2, 5, lambda: self.kept('li', 1, 25))}</ul>": 1,
            lambda: f"<blockquote>{self.kept('p', 5, 60)}</blockquote>": 1,
            self.inset: 2.5,
            self.exhibit: 0.7,
        }
        return self.one_of(builders)

    def prose(self, max_passages: int) -> str:
        return self.kept("p", 20, 150) + self.some(0, max_passages, self.passage)

    def section(self, is_last: bool = False) -> str:
        """Build a titled section. A trailing one gets no class, which would make it indistinguishable from comments."""
        topic = self.random.choice(_TOPICS)
        inner = self.kept("h2", 1, 8) + self.prose(3)
        start_tags = ["section", f'section id="{topic}"', f'div id="{topic}"']
        start_tag = self.random.choice(
            start_tags
            + [f'section class="{topic}"', f'div class="{topic}"'] * (not is_last)
        )
        return f"<{start_tag}>{inner}</{start_tag.split()[0]}>"

    def untitled_section(self) -> str:
        return f'<section id="{self.random.choice(_TOPICS)}">{self.prose(3)}</section>'

    def body(self) -> str:
        builders = {
            lambda: self.prose(self.random.choice([3, 12, 30])): 7,
            lambda: f"<div>{self.prose(12)}</div>": 1,
            lambda: self.kept("p", 10, 40)
            + self.part("", "entry", self.prose(3) + self.prose(9)): 1,
            lambda: self.some(
                2,
                4,
                lambda: f"<section>{self.kept('h2', 1, 8)}{self.prose(4)}</section>",
            ): 1,
            lambda: self.prose(3)
            + self.some(1, 3, lambda: self.section(is_last=True)): 1.5,
            lambda: self.prose(3) + self.some(1, 2, self.section) + self.prose(3): 1,
            lambda: self.prose(3) + self.some(1, 2, self.untitled_section): 0.5,
            lambda: self.some(2, 8, lambda: self.kept("div", 30, 160)): 0.7,
            lambda: self.some(
                3, 8, lambda: f"<div>{self.kept('p', 3, 160)}</div>"
            ): 0.5,
            lambda: self.some(
                2,
                4,
                lambda: f'<div class="text">{self.prose(3)}</div>{self.any_of(self.inset)}',
            ): 1,
        }
        return self.one_of(builders)

    def article(self) -> str:
        if self.chance(0.06):
            return f"<article>{self.kept('h1', 1, 14)}{self.some(0, 2, lambda: self.kept('p', 1, 20))}</article>"
        title = self.one_of(
            {
                lambda: self.kept("h1", 2, 14): 7,
                lambda: self.kept("h2", 2, 14): 2,
                str: 1,
            }
        )
        body = self.body() + self.any_of(
            self.teasers, self.enclosed_comments, share=0.25
        )
        if not self._is_enclosed:
            return title + body
        builders = {
            lambda: self.part("article", "content", title + body): 8,
            lambda: self.part(
                "article", "content", f"<header>{title}</header>{body}"
            ): 1,
            lambda: title + self.part("article", "content", body): 1,
            lambda: f"<div>{title}</div>" + self.part("article", "content", body): 1,
        }
        return self.one_of(builders)

    def menu(self) -> str:
        return self.part(
            "nav",
            "menu",
            f"<ul>{self.some(3, 8, lambda: f'<li>{self.link(1, 3)}</li>')}</ul>",
        )

    def teasers(self) -> str:
        items = self.some(
            2,
            5,
            lambda: f"<li>{self.link(3, 12)} {self.words(1, 2) * self.chance(0.3)}</li>",
        )
        return self.part(
            "aside", "related", f"<h3>{self.words(1, 4)}</h3><ul>{items}</ul>"
        )

    def thread(self) -> str:
        byline = self.random.choice(
            [f"<p>{self.link(1, 2)} date</p>", "<p>name and date</p>", ""]
        )
        template = self.random.choice(
            [
                "<div>{}</div>",
                '<div class="x">{}</div>',
                "<article>{}</article>",
                "<li>{}</li>",
            ]
        )
        template, word_range = (
            "{}" if self.chance(0.4) else template
        ), self.random.choice([(4, 100), (4, 100), (40, 800)])
        heading = self.random.choice(
            ["", "<h2>{}</h2>", "<h3>{}</h3>", "<h3>{}</h3>"]
        ).format(self.words(1, 3))
        return heading + self.some(
            1, 5, lambda: template.format(f"{byline}<p>{self.words(*word_range)}</p>")
        )

    def comments(self) -> str:
        return self.part("section" * self._is_enclosed, "comments", self.thread())

    def enclosed_comments(self) -> str:
        return self.named(
            self.random.choice(["comments", None]),
            self.thread(),
            self.random.choice(["div", "section"]),
        )

    def advert(self) -> str:
        return self.part(
            "", "ad", self.random.choice([self.words(3, 25), self.link(3, 12)])
        )

    def notice(self) -> str:
        text = f"{self.words(8, 60)} {self.link(1, 3) * self.chance(0.5)}"
        return self.part("", "notice", f"<p>{text}</p>" if self.chance(0.7) else text)

    def sidebar(self) -> str:
        return self.part(
            "aside",
            "sidebar",
            f"<h3>{self.words(1, 4)}</h3><p>{self.words(8, 50)}</p>{self.menu()}",
        )

    def form(self) -> str:
        return f"<form><p>{self.words(2, 25)}</p><label>{self.words(1, 3)}</label><input></form>"

    def footer(self) -> str:
        return self.part(
            "footer", "footer", f"<p>{self.words(3, 40)}</p>{self.any_of(self.menu)}"
        )

    def html(self) -> str:
        if self.chance(0.06):
            return self.one_of(
                {
                    self.article: 1,
                    lambda: self.some(1, 3, lambda: self.kept("p", 1, 80)): 1,
                }
            )
        brand = self.random.choice([self.link(1, 3), self.words(1, 8)])
        brand = self.random.choice([brand, brand, f"<h1>{brand}</h1>", ""])
        has_article = self.chance(0.85)
        top = self.part("header", "header", brand) + self.any_of(
            self.menu, share=0.6 if has_article else 1
        )
        top = top + self.any_of(self.notice, self.advert, share=0.5)
        middle = self.any_of(self.sidebar, share=0.2)
        if has_article:
            middle += self.article() + self.any_of(self.comments, share=0.6)
            middle += self.any_of(self.teasers, self.sidebar, self.advert, self.form)
        bottom = self.any_of(self.footer, share=0.7)
        if self.chance(0.06):
            return (
                f"<table><tr><td>{top}<td>{middle}<tr><td>{self.words(3, 30)}</table>"
            )
        page = (
            top
            + self.random.choices(_WRAPPER_TEMPLATES, (4, 2, 2, 1, 1))[0].format(middle)
            + bottom
        )
        return f"<html><body>{self.random.choices(_WRAPPER_TEMPLATES, (12, 2, 0, 1, 1))[0].format(page)}</body></html>"


def generate_example_layouts(n_pages: int, seed: int) -> list[tuple[str, str]]:
    """Generate random ``(html, main_text)`` pairs."""
    rng = Random(seed)
    return [
        ((page := _SyntheticPage(rng)).html(), "\n".join(page.main_text))
        for _ in range(n_pages)
    ]


def generate_example_pages(
    spark: SparkSession, n_pages: int = 3500, seed: int = SEED
) -> DataFrame:
    """Return ``html, main_text`` rows for ``n_pages`` synthetic pages generated from ``seed``."""
    return spark.createDataFrame(
        generate_example_layouts(n_pages, seed), "html string, main_text string"
    )
