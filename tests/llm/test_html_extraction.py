"""Tests for HTML extraction: block parsing, the decision tree and unseen layouts. All pages are synthetic."""

import html
import re
import time
import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from reelrank.functions.batches import to_matrix
from reelrank.llm import queries
from reelrank.llm.decision_tree import DecisionTree
from reelrank.llm.html_blocks import page_blocks
from reelrank.llm.html_examples import generate_example_pages
from reelrank.llm.html_extraction import fit_block_classifier, label_blocks, main_text
from tests.llm.corpus import prose, with_conflicting_columns
from tests.support import assert_rows, make_df, collect_sorted_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"


def make_line(seed, length: int) -> str:
    return " ".join(prose(seed, length).split())


ARTICLE = [
    make_line("title", 6),
    make_line(1, 70),
    make_line(2, 4),
    make_line(3, 110),
    make_line(4, 35),
]
TITLE = f"<h1>{ARTICLE[0]}</h1>"
OPENING = f"<p>{ARTICLE[1]}</p>"
REMAINING_PARAGRAPHS = "".join(f"<p>{text}</p>" for text in ARTICLE[2:])
BODY = TITLE + OPENING + REMAINING_PARAGRAPHS
LINKS = (
    "<ul>"
    + "".join(
        f'<li><a href="/{number}">{make_line(number, 2)}</a>' for number in range(6)
    )
    + "</ul>"
)
LAYOUTS = {
    "elements": f"<header><h1>Site</h1><nav>{LINKS}</nav></header><main><article>{BODY}<aside>{make_line(5, 40)}</aside>"
    f'</article><section id="comments"><article><p>{make_line(6, 300)}</p></article></section></main>'
    f"<form>{make_line(7, 20)}<button>Go</button></form><footer>{make_line(8, 45)}</footer>",
    "class names": f'<div class="cookieBanner">{make_line(5, 50)}</div><div class="layout with-sidebar"><div id="sidebar">'
    f'<p>{make_line(6, 60)}</p></div><div class="post-content">{BODY}<div class="ad">{make_line(7, 25)}</div></div></div>'
    f'<div class="comment"><div class="content">{make_line(8, 90)}</div></div>',
    "bare divisions": f'<div class="x1">{LINKS}</div><div class="x2">{make_line(5, 14)}</div><div class="x3">{BODY}</div>'
    f'<div><h3>More</h3>{LINKS}</div><div><div><p><a href="/u">Ann</a> wrote</p><p>{make_line(6, 30)}</p></div></div>'
    f"<div>{make_line(7, 12)}</div>",
    "a table in a form": f"<form><table><tr><td>{LINKS}<td>{BODY}<tr><td>{make_line(5, 9)}</table></form>",
    "topics as class names": f'<nav>{LINKS}</nav><article class="post category-social tag-search has-comments">{BODY}'
    f'</article><div id="comments"><p>{make_line(6, 400)}</p></div>',
    "a wrapper without a main heading": f'<div class="with-sidebar"><nav>{LINKS}</nav><article>'
    f"{BODY.replace('h1', 'h2')}</article><footer>{make_line(8, 12)}</footer></div>",
    "inline adverts": f'<article>{BODY}<span class="ad"><span>Ad</span> {make_line(5, 12)}</span>'
    f'<ins class="advert">{make_line(6, 20)}</ins><noframes>{make_line(7, 20)}</noframes></article>',
    "a division per paragraph": f"<nav>{LINKS}</nav><div>{''.join(f'<div><p>{text}</p></div>' for text in ARTICLE)}"
    f"</div><footer>{make_line(8, 12)}</footer>",
    "long unmarked comments": f"<article>{BODY}</article><section><p>{make_line(6, 600)}</p><p>{make_line(7, 700)}</p></section>",
    "a title above a layout with a sidebar": f'{TITLE}<div class="content-sidebar-wrap"><article>{OPENING}{REMAINING_PARAGRAPHS}'
    f"</article><aside>{make_line(5, 30)}{LINKS}</aside></div>",
    "a page in a form": f"<form><div>{LINKS}</div><div>{BODY.replace('h1', 'h2')}</div><div>{make_line(5, 9)}</div></form>",
    "nothing but a form": f"<form>{BODY.replace('h1', 'h2')}</form>",
    "a thread of an unknown service": f'<main>{BODY}<div id="chatter_thread"><p>{make_line(5, 60)}</p><p>{make_line(6, 45)}</p>'
    "</div></main>",
    "names in another language": f'<article>{TITLE}{OPENING}<div class="werbung"><p>{make_line(5, 25)}</p></div>{REMAINING_PARAGRAPHS}'
    f'<div class="kommentare"><h3>Kommentare</h3><p>{make_line(6, 60)}</p><p>{make_line(7, 45)}</p></div></article>',
    "comments in a section of the article": f'<article>{BODY}<section id="comments"><h2>Comments</h2>'
    f"<p>{make_line(6, 60)}</p></section></article>",
    "text in several equal parts": f'<nav>{LINKS}</nav><article>{TITLE}<div class="copy">{OPENING}</div>'
    f'<div class="promo">{make_line(5, 20)}</div><div class="copy">{REMAINING_PARAGRAPHS}</div></article>',
} | {
    f"a section on {topic}": f'<nav>{LINKS}</nav><article>{TITLE}{OPENING}<section id="{topic}">'
    f"{REMAINING_PARAGRAPHS.replace('p>', 'h2>', 2)}</section></article><footer>{make_line(8, 12)}</footer>"
    for topic in ("discussion", "side-effects", "legal-status")
}
# In these layouts, only a class or id distinguishes the boilerplate from the article.
NAME_DEPENDENT_LAYOUTS = ("inline adverts", "comments in a section of the article")
PAGES_WITHOUT_ARTICLE = [
    f"<nav>{LINKS}</nav><div><p>{make_line(5, 35)}</p></div><footer>{make_line(8, 12)}</footer>",
    f'<div>{LINKS}</div><div class="cookie-notice">{make_line(5, 22)} <a href="/">More</a></div><div>{make_line(8, 6)}</div>',
]


def scrambled(page: str) -> str:
    """Replace every class and id value with an opaque hash."""
    return re.sub(
        r'(class|id)="(.*?)"',
        lambda match: f'{match[1]}="q{zlib.crc32(match[2].encode())}"',
        page,
    )


@pytest.fixture(scope="module")
def tree(spark):
    return fit_block_classifier(label_blocks(generate_example_pages(spark)))


def test_blocks_have_normalised_text_and_neighbour_features():
    texts, features = page_blocks(
        "<title>No</title><script>'</p>'</script><!-- no --><p> a&amp;b\n<b>c</b>d&nbsp;e<br>f<br> <br>&#x41;"
        '<p hidden>no</p><div>one <a href="/">two three</a> <span style="display: none">no</span>four'
    )
    assert texts == ["a&b cd e f", "A", "one two three four"]
    assert features[:, :6].tolist() == [
        [4, 0, 0, 0, 1, 0],
        [1, 0, 4, 0, 4, 0.5],
        [4, 0.5, 1, 0, 0, 0],
    ]


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        (
            "<p>so <math><mi>x</mi><mo>=</mo><mn>1</mn><annotation>no</annotation></math> holds",
            ["so x=1 holds"],
        ),
        ("<p hidden>no<p>one<p>two", ["one", "two"]),
        ("one <noscript><p>no<p>no</noscript>two", ["one two"]),
        ("a<!-->b<!--->c<!-- no --!>d<!-- no <p>no", ["abcd"]),
        ('<p>1 < 2 &amp<p>cut <a href="no', ["1 < 2 &", "cut"]),
        ("<p>ends with &amp", ["ends with &"]),
    ],
)
def test_parsing_matches_browser_behaviour(page, texts):
    assert page_blocks(page)[0] == texts


# Synthetic unterminated markup. Rescanning it from every opening bracket would take minutes.
@pytest.mark.parametrize("opening", ["<a ", "<!--", "</a ", "<?", "<![", "<a b='"])
def test_unterminated_markup_is_parsed_in_linear_time(opening):
    start_time = time.process_time()
    assert page_blocks("<p>text</p>" + opening * 50_000)[0] == ["text"]
    assert time.process_time() - start_time < 5


MARKUP_FRAGMENTS = [
    " ",
    *'< > </ <! <![ ]> <!-- --> <? & &# &#x ; " = p a br div svg script h1 9 é'.split(),
]


@given(st.lists(st.sampled_from(MARKUP_FRAGMENTS)))
def test_parses_arbitrary_markup(parts):
    texts, features = page_blocks("".join(parts))
    assert len(texts) == len(features) and all(texts) and np.isfinite(features).all()


def test_decision_tree_learns_two_feature_rule():
    features = np.random.default_rng(0).integers(0, 10, (600, 3)).astype(float)
    labels = (features[:, 0] > 3) & (features[:, 2] <= 6)
    model = DecisionTree.fit(features[:400], labels[:400], max_depth=5, min_leaf=1)
    assert (model.predict(features[400:]) == labels[400:]).all() and len(
        model.left
    ) == 5


def test_decision_tree_generalises_to_unseen_layouts(spark, tree):
    blocks = label_blocks(generate_example_pages(spark, 200, seed=1)).toArrow()
    features = to_matrix(blocks["features"].combine_chunks())
    is_correct = tree.predict(features) == blocks["is_main"].to_numpy()
    assert (
        is_correct.mean() > 0.97
        and np.average(is_correct, weights=features[:, 0]) > 0.98
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_regardless_of_class_and_id_names(spark, tree, layout):
    page = LAYOUTS[layout]
    pages = make_df(
        spark,
        "html string",
        [(page,), (page if layout in NAME_DEPENDENT_LAYOUTS else scrambled(page),)],
    )
    assert [
        text.split("\n") for (text,) in pages.select(main_text("html", tree)).collect()
    ] == [ARTICLE] * 2


def test_ignores_notices_but_extracts_single_paragraph_page(spark, tree):
    pages = [
        *PAGES_WITHOUT_ARTICLE,
        *map(scrambled, PAGES_WITHOUT_ARTICLE),
        f"<p>{make_line(5, 22)}</p>",
    ]
    actual = (
        make_df(spark, "html string", zip(pages))
        .select(main_text("html", tree))
        .collect()
    )
    assert [text for (text,) in actual] == [""] * 4 + [make_line(5, 22)]


def test_job_extracts_articles_from_sample_data(spark, data_dir):
    expected = []
    for page_id, url, page in collect_sorted_rows(
        spark.read.parquet(str(data_dir / "sf0.01/pages.parquet"))
    ):
        parts = re.split(
            "</?p>|</?h1>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", part)).split())
                    for part in parts
                ),
            )
        )
        expected.append((page_id, url, text, len(text)))
    assert_rows(queries.page_texts(spark, data_dir / "sf0.01"), expected)


def test_handles_edge_case_pages_and_empty_input(spark, tmp_path):
    long_text = "\n".join(f"🤖 {make_line(number, 40)}" for number in range(3000))
    deeply_nested_page = (
        "<div>" * 5000 + "<article><p>" + long_text.replace("\n", "<p>")
    )
    # A synthetic numeric character reference with far too many digits.
    oversized_charref_page = (
        f"<article>{BODY}</article><footer>&#{'9' * 5000};</footer>"
    )
    cases = [
        (1, None, ""),
        (1, None, ""),
        (None, "", ""),
        (2, f"<nav>{LINKS}</nav>", ""),
        (3, deeply_nested_page, long_text),
    ]
    cases.append((4, oversized_charref_page, "\n".join(ARTICLE)))
    for name, rows in (("odd", cases), ("empty", [])):
        pages = make_df(
            spark, PAGES_SCHEMA, [(page_id, None, page) for page_id, page, _ in rows]
        )
        with_conflicting_columns(pages).selectExpr("*", "1 AS text").write.parquet(
            f"{tmp_path}/{name}/pages.parquet"
        )
        expected = [(page_id, None, text, len(text)) for page_id, _, text in rows]
        assert_rows(queries.page_texts(spark, tmp_path / name), expected)
