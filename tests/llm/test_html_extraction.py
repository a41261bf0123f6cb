"""Test main-text extraction on hand-written and held-out HTML pages. All pages are synthetic."""

import re
from html import unescape
from itertools import product

import numpy as np
import pytest

from tests.llm.corpora import generate_text, with_conflicting_columns
from tests.support import assert_same_rows, create_df, collect_tuples
from tripyard.llm import plans
from tripyard.llm.dom import parse
from tripyard.llm.html_extraction import extract_batch, fit_extractor, extract_main_text
from tripyard.llm.page_layouts import generate_training_pages
from tripyard.llm.tree_model import TreeModel, Trees, group_nodes_by_depth

FIRST = generate_text(1, 40)
SECOND = generate_text(2, 25)
CHATTER = generate_text(3, 120)
ARTICLE_HTML = f"<h1>Title</h1><p>{FIRST}</p><p>Yes.</p><p>{SECOND}</p>"
LINKS = '<a href="/a">Home</a> <a href="/b">About us</a>'

LAYOUTS = {
    "landmarks": f"""<header><h1>Site</h1><nav>{LINKS}</nav></header><main><article>{ARTICLE_HTML}
        </article><aside><p>{CHATTER}</p></aside></main><footer><p>Imprint</p></footer>""",
    "clutter inside": f"""<article>{ARTICLE_HTML}<div class="share-bar">{LINKS}</div>
        <div class=ad>Buy</div><form><p>Get our letter</p></form><section id="comments">
        <h2>2 comments</h2><article><p>{CHATTER}</p></article></section></article>""",
    "class names": f"""<div class="cookie-banner"><p>{CHATTER}</p></div><div id="header">Site</div>
        <div class="page has-sidebar"><div class="post">{ARTICLE_HTML}</div><div class="sidebar">
        <p>{CHATTER}</p></div></div><div class="comment"><div class="content">{CHATTER}</div>""",
    "interrupted": f"""<div id=top>{LINKS}</div><div><div class=b><h1>Title</h1><p>{FIRST}</div>
        <div class=ad>Buy</div><div class=b><p>Yes.<p>{SECOND}</div></div><div>Imprint</div>""",
    "no names": f"<div>{LINKS}</div><div>{ARTICLE_HTML}</div><div><p>All rights reserved.</p></div>",
    "tables": f"<table><tr><td>{LINKS}<td>{ARTICLE_HTML}<tr><td colspan=2>All rights reserved.</table>",
    "inside a form": f"<form><div class=menu>{LINKS}</div><div id=content>{ARTICLE_HTML}</div></form>",
    "bare": ARTICLE_HTML,
    "bare among landmarks": f"<nav>{LINKS}</nav>{ARTICLE_HTML}<footer>{CHATTER}</footer>",
    "unnamed chatter": f"<main>{ARTICLE_HTML}</main><div><div><p>{CHATTER}</p></div></div>",
}


@pytest.fixture(scope="module")
def model(spark) -> TreeModel:
    return fit_extractor(generate_training_pages(spark))


def extract_text_blocks(html: str) -> list[str]:
    return [node.text for node in parse(html) if node.text]


def test_plan_extracts_exact_article_text(spark, corpus_dir, corpus_sql):
    expected = []
    for page_id, url, html in corpus_sql("FROM pages"):
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(unescape(part).split()) for part in parts))
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(plans.page_texts(spark, corpus_dir), expected)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(model, layout):
    assert extract_batch([LAYOUTS[layout].encode()], model) == [
        f"Title\n{FIRST}\nYes.\n{SECOND}"
    ]


def test_word_precision_and_recall_on_held_out_pages(spark, model):
    pages = generate_training_pages(spark, 3_500).subtract(
        generate_training_pages(spark)
    )
    rows = collect_tuples(
        pages.select("text", extract_main_text("html", model).alias("found"))
    )
    expected, actual = (
        {word for text in texts for word in text.split()} for texts in zip(*rows)
    )
    assert len(expected & actual) >= 0.95 * max(len(expected), len(actual))


def test_learns_site_specific_class_names_from_labelled_pages(spark):
    def make_page(seed: int) -> tuple[str, str]:
        content = generate_text(seed, 30)
        boilerplate = generate_text(-seed - 100, 30)
        parts = [
            f'<div class="k1"><p>{content}</div>',
            f'<div class="zq"><p>{boilerplate}</div>',
        ]
        return "".join(parts[:: seed % 2 or -1]), content

    site_model = fit_extractor(
        create_df(spark, map(make_page, range(60)), "html string, text string")
    )
    assert extract_batch([make_page(n)[0].encode() for n in (70, 71)], site_model) == [
        make_page(70)[1],
        make_page(71)[1],
    ]


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    parents = np.array([-1, 0, 1, 1, 0, -1, 5])
    kinds, nodes = np.arange(7) % 2, np.arange(7)
    model = TreeModel(rng.normal(size=7), rng.normal(size=(2, 2, 2)))
    states = np.array(list(product((0, 1), repeat=7)))
    edge_scores = model.edges[kinds, states[:, parents], states] * (parents >= 0)
    potentials = np.exp(states @ model.weights + edge_scores.sum(axis=1))
    trees = Trees(parents, kinds, nodes[:, None], group_nodes_by_depth(parents))
    assert model.marginals(trees) == pytest.approx(
        potentials @ states / potentials.sum()
    )


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            "<P>a <b>b</b>c\n\t d<br>e<p>&lt;f&gt; &amp;amp; &#233;",
            ["a bc d", "e", "<f> &amp; é"],
        ),
        (
            '<script>"</p>"</SCRIPT><style>p{}</style><!-- <p>x --><a title="a>b">a',
            ["a"],
        ),
        (
            "<div hidden><div>x</div>x</div><p style='display: none'>x<p>a<button>x</p>b",
            ["a", "b"],
        ),
        ("1 < 2 </div></p><![if x]>a<svg/>b<p class='open", ["1 < 2", "ab"]),
        ("a&#" + "9" * 5_000, ["a\N{REPLACEMENT CHARACTER}"]),
    ],
    ids=range(5),
)
def test_parses_malformed_html(html, expected):
    assert extract_text_blocks(html) == expected


@pytest.mark.parametrize(
    "unseen",
    [
        "<!-->",
        "<!--->",
        "<!-- x --!>",
        "<script src=/app/>x</script>",
        "<script src='/app/'/>",
        '<script><!-- write("<script>x</script>"); x --></script>',
        "<script><!-- x</script>",
        '<script>write("<script>")</script>',
        "<span hidden data-link=/x/>x</span>",
        "<button><div>x</div><div>x</div>x</button>",
        "<template><p>x</p><p>x</template>",
    ],
)
def test_skips_non_content_markup_and_keeps_following_text(unseen):
    assert extract_text_blocks(f"\N{BYTE ORDER MARK}<p>a {unseen} b</p><p>c</p>") == [
        "a b",
        "c",
    ]


def test_handles_edge_case_pages(spark, model):
    lines = [generate_text(n, 10) for n in range(20_000)]
    expected = {
        None: "",
        "": "",
        f"<nav>{LINKS}</nav>": "",
        "<article><p>" + "<p>".join(lines): "\n".join(lines),
        "<div>" * 3_000 + f"<article>{ARTICLE_HTML}": f"Title\n{FIRST}\nYes.\n{SECOND}",
    }
    pages = with_conflicting_columns(
        create_df(spark, zip([*expected, None]), "html string")
    )
    texts = pages.select(extract_main_text("html", model))
    assert_same_rows(texts, zip([*expected.values(), ""]))
    untrained_model = fit_extractor(create_df(spark, [], "html string, text string"))
    assert extract_batch([ARTICLE_HTML.encode()], untrained_model) == [""]
