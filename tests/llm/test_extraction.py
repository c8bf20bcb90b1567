"""Test main-text extraction on held-out layouts and handwritten pages. All pages are synthetic."""

import html
import re
from itertools import product

import numpy as np
import pytest

from lintel.llm import queries
from lintel.llm.extraction import extract_articles, fit_extractor, labelled_layouts
from lintel.llm.extraction.articles import decode
from lintel.llm.extraction.dom import parse_pages
from lintel.llm.extraction.features import node_features
from lintel.session import create_literal_df

TITLE = "Harbour bridge reopens"
BODY = [
    "The harbour bridge reopened on Monday after two years of repairs, and the first buses crossed it at dawn.",
    "Engineers replaced every cable. They say that the deck, which is lighter now, should last another century.",
    "Traffic was light.",
]
PARAGRAPHS = "".join(f"<p>{text}</p>" for text in BODY)
MENU = '<ul><li><a href="/">Home</a></li><li><a href="/news">News</a></li><li><a href="/about">About us</a></li></ul>'
READER_COMMENT = "I crossed it this morning, and I must say that it took far too long, cost far too much and looks no better. "
COOKIE_NOTICE = (
    "We use cookies to improve your visit. By going on, you agree to our use of them."
)
LAYOUTS = {
    "semantic": f"""<header><h1><a href="/">Town Daily</a></h1><nav>{MENU}</nav></header><main><article><header>
        <h1>{TITLE}</h1></header>{PARAGRAPHS}<footer>Filed under <a href="/t">transport</a></footer></article>
        <aside><h3>About</h3><p>{READER_COMMENT}</p></aside></main><footer><p>Copyright Town Daily.</p></footer>""",
    "named boxes": f"""<div id="cookieBanner"><p>{COOKIE_NOTICE}</p><button>Accept</button></div>
        <div class="top-menu">{MENU}</div><div class="page has-sidebar"><div class="post"><h1>{TITLE}</h1>
        <div class="entry-content">{PARAGRAPHS}</div></div><div class="sidebar"><p>{READER_COMMENT}</p>{MENU}</div></div>
        <div id="footer">All rights reserved.</div>""",
    "anonymous boxes": f"<div>{MENU}</div><div><div><h1>{TITLE}</h1>{PARAGRAPHS}</div><div>{MENU}</div></div>"
    "<div>Copyright Town Daily</div>",
    "table": f"<table><tr><td>{MENU}<td><h1>{TITLE}</h1>{PARAGRAPHS}<tr><td><a href='/c'>Contact</a></table>",
    "long comments": f"""<article><h1>{TITLE}</h1>{PARAGRAPHS}</article><section id="comments"><h2>3 comments</h2>
        {f'<article class="comment"><b>Reader</b><p>{READER_COMMENT * 6}</p></article>' * 3}</section>""",
    "furniture inside": f"""<nav>{MENU}</nav><article><h1>{TITLE}</h1><p>{BODY[0]}</p>
        <div class="advert"><p>Buy one ferry ticket, get one free, only this week.</p></div><p>{BODY[1]}</p>
        <form><p>Get our letter every morning.</p><label>Mail</label><input></form><p>{BODY[2]}</p>
        <div class="comments"><p>{READER_COMMENT}</p></div></article>""",
    "wrapped in a form": f"<form><div class='nav'>{MENU}</div>"
    f"<div id='content'><h1>{TITLE}</h1>{PARAGRAPHS}</div></form>",
    "bare": f"<h1>{TITLE}</h1>{PARAGRAPHS}",
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_extractor(labelled_layouts(spark))


def extract_texts(spark, model, pages: list) -> list[str]:
    pages_df = create_literal_df(
        spark, enumerate(pages), "page_id long, html string"
    ).selectExpr("*", "1 AS text")
    return [row.text for row in sorted(extract_articles(pages_df, model).collect())]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_handwritten_pages(spark, model, layout):
    assert extract_texts(spark, model, [LAYOUTS[layout]]) == ["\n".join([TITLE, *BODY])]


def test_precision_and_recall_on_held_out_layouts(spark, model):
    nodes = parse_pages(
        row.html for row in labelled_layouts(spark, 300, seed=1).collect()
    )
    predicted = decode(nodes, model.log_odds(node_features(nodes)))
    true_positive_chars = nodes.characters[predicted & (nodes.is_main == 1)].sum()
    assert true_positive_chars / nodes.characters[predicted].sum() > 0.97
    assert true_positive_chars / nodes.characters[nodes.is_main == 1].sum() > 0.97


def test_parses_markup_entities_and_whitespace():
    page = """<title>No</title><style>p {}</style><script>var a = "</p>";</script><p>Fish &amp;\n\t<b>chi</b>ps&#33;
        <!-- no --><p>caf&eacute;<br>next<span hidden>no</span><div style="display: none">no</div>
        <![x]><li>one<li>two"""
    assert [text for text in parse_pages([page]).texts if text] == [
        "Fish & chips!",
        "café",
        "next",
        "one",
        "two",
    ]


def test_decode_finds_best_consistent_labelling():
    nodes = parse_pages(["<div><p>a</p><p>b</p></div><div>c<p></p></div>"])
    num_nodes = len(nodes.texts)
    children = [
        [child for child in range(1, num_nodes) if nodes.parent[child] == node]
        for node in range(num_nodes)
    ]
    consistent = [
        np.array(labels)
        for labels in product([False, True], repeat=num_nodes)
        if all(
            nodes.texts[node] or labels[node] == any(labels[c] for c in children[node])
            for node in range(num_nodes)
        )
    ]
    for scores in np.random.default_rng(0).normal(size=(200, num_nodes)):
        assert (
            decode(nodes, scores).tolist()
            == max(consistent, key=lambda labels: scores[labels].sum()).tolist()
        )


def test_handles_edge_case_pages(spark, model):
    long_page = (
        f"<nav>{MENU}</nav><article><h1>{TITLE}</h1>{PARAGRAPHS * 8000}</article>"
    )
    nested_page = "<div>" * 5000 + f"<article><h1>{TITLE}</h1>{PARAGRAPHS}"
    pages = [
        None,
        "",
        "<",
        f"<nav>{MENU}</nav>",
        BODY[0],
        long_page,
        nested_page,
        nested_page,
    ]
    full_text = "\n".join([TITLE, *BODY])
    results = extract_texts(spark, model, pages)
    assert results[:2] + results[3:] == [
        "",
        "",
        "",
        BODY[0],
        "\n".join([TITLE, *BODY * 8000]),
        full_text,
        full_text,
    ]
    assert extract_texts(spark, model, []) == []


def test_extracts_articles_from_sample_pages(spark, sample, model, monkeypatch):
    monkeypatch.setattr(queries, "fit_extractor", lambda _: model)
    pages = queries.read_corpus_table(spark, sample, "pages")
    for page in pages.join(
        queries.page_articles(spark, sample), ["page_id", "url"], "left"
    ).collect():
        assert page.n_chars == len(page.text)
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.search("(?s)<article>(.*)</article>", page.html)[1].replace("<b>", ""),
        )
        assert page.text == "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
