"""Test the CRF against brute-force enumeration, and text extraction on hand-written pages not used in training."""

import html
import re
import time
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import read_input_rows
from tests.llm.corpus import random_text, table, with_clashing_columns
from ticketrail.llm import extraction, queries
from ticketrail.llm.crf import Chain, ChainModel, Likelihood
from ticketrail.llm.html_blocks import Page

ONE, TWO, THREE, OTHER = (
    random_text(seed, 30 + 10 * seed).capitalize() + "." for seed in range(4)
)
LINKS = "<ul>" + "<li><a href='/x'>Some section</a>" * 5 + "</ul>"
PAGES = {
    "semantic": (
        f"<header><h1>Site</h1><p>News every day.</p></header><nav>{LINKS}</nav><main><article><header><h1>The real "
        f"headline</h1></header><p>{ONE}<div class='ad-slot'>{OTHER}</div><h2>Next</h2><p>Short.<ul><li>first point"
        f"<li>second point</ul><p>{TWO}</p><footer>Filed under things</footer><section id=comments><h3>Replies</h3>"
        f"<article><p>{OTHER}</article></section></article></main><aside><p>{OTHER}</aside><footer>&copy; us</footer>",
        f"The real headline\n{ONE}\nNext\nShort.\nfirst point\nsecond point\n{TWO}",
    ),
    "named": (
        f"<div id=cookieBar>We use cookies on this site. <button>OK</button></div><div class='page has-sidebar'><div "
        f"class=top-menu>{LINKS}</div><div class=entry-content><h1>A title</h1><div>{ONE}</div><div>{TWO}</div></div>"
        f"<div class=comment-list><div class=text>{OTHER}</div></div><form><p>Get our letter.<input></form></div>",
        f"A title\n{ONE}\n{TWO}",
    ),
    "bare": (
        f"<div class=c1>{LINKS}</div><div class=c2><h1>A title</h1><p>{ONE}</p><p>{TWO}</p><p>{THREE}</p></div>"
        f"<div class=c3><h3>More</h3>{LINKS}</div><div class=c4>&copy; 2020 All rights reserved.</div>",
        f"A title\n{ONE}\n{TWO}\n{THREE}",
    ),
    "table": (
        f"<table><tr><td>{LINKS}<td>{ONE}<br><br>{TWO}<tr><td><a href=/a>About</a> | <a href=/b>Jobs</a></table>",
        f"{ONE}\n{TWO}",
    ),
    "only text": (f"<p>{ONE}</p>", ONE),
    "tiny": (
        "<html><body><article><p>Hi &amp; bye</p></article></body></html>",
        "Hi & bye",
    ),
    "long": (
        f"<nav>{LINKS}</nav><article>" + f"<p>{ONE}" * 20_000,
        "\n".join([ONE] * 20_000),
    ),
    "no article": (
        f"<nav>{LINKS}</nav><div class=ad>{OTHER}</div><footer>{OTHER}</footer>",
        "",
    ),
    "odd section": (
        f"<nav>{LINKS}</nav><article><p>{ONE}</p><![odd]><p>{TWO}</article><a href='",
        f"{ONE}\n{TWO}",
    ),
    "empty": ("", ""),
    "null": (None, ""),
}


def test_extracts_blocks_from_malformed_markup():
    page = Page(
        "<title>t</title><script>a='</p>'</script><p>one <b>t</b>wo\n &lt;&#233;&nbsp;x<!-- no --><p>three<br>four"
        "</span></div><svg><title>no</title></svg><style>p{}</style>"
        "<div><noscript><div>no</div>no</noscript><button>never closed</div>"
        + "<div>" * 20_000
        + "deep"
    )
    assert [block.text for block in page.blocks] == [
        "one two <é x",
        "three",
        "four",
        "deep",
    ]
    assert len(page.features()) == 4


# The next three tests use intentionally malformed markup.
MALFORMED_PAGES = {
    "unknown section": ("<p>a<![foo]>b<![ x]><p>c", ["ab", "c"]),
    "endless number": (
        f"<p class='&#{'7' * 5000};'>&#{'1' * 5000}; &#{'0' * 5000}65; &#xD800;",
        ["\ufffd A \ufffd"],
    ),
    "cut in a tag": ("<p>a</p><div cla", ["a"]),
    "cut in a comment": ("<p>a<!-->b<!-- c <p>d", ["ab"]),
    "cut in a script": ("<p>a<SCRIPT>b</scripts><p>c", ["a"]),
    "signs that open nothing": ("<p>1 < 2 <3 & 4 > 3 <", ["1 < 2 <3 & 4 > 3 <"]),
    "signs in attributes": (
        "<p title='a>b' lang=\"<p>\">c<p title=it's>d<p title=\"open>e",
        ["c", "d", "e"],
    ),
    "empty elements": ("<script src=a /><svg/><p>a<br/>b", ["a", "b"]),
}


@pytest.mark.parametrize("name", MALFORMED_PAGES)
def test_malformed_markup_yields_expected_blocks(name):
    markup, expected_texts = MALFORMED_PAGES[name]
    assert [block.text for block in Page(markup).blocks] == expected_texts


@pytest.mark.parametrize(
    ("first", "second"),
    [
        ("<a ", ""),
        ("<!--", ""),
        ("<a b='", ""),
        ("</", ""),
        ("&#", ""),
        ("<svg>", "</b>"),
        ("<div>x", "</p>"),
    ],
)
def test_repeated_unclosed_markup_parses_within_time_limit(first, second):
    start_time = time.process_time()
    page = Page("<p>text</p>" + first * 100_000 + second * 100_000)
    assert page.blocks[0].text == "text" and len(page.features()) == len(page.blocks)
    assert time.process_time() - start_time < 10


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/!-[]?&#;='\" \0",
                "p",
                "a",
                "h1",
                "td",
                "div",
                "svg",
                "title",
                "style",
                "9",
            ]
        )
    )
)
def test_parses_arbitrary_strings(tokens):
    page = Page("".join(tokens))
    assert len(page.features()) == len(page.neighbour_kinds()) == len(page.blocks)
    assert all(
        block.text == " ".join(block.text.split()) != "" for block in page.blocks
    )


def test_attributes_set_regions_and_any_heading_end_tag_closes_heading():
    page = Page(
        "<h1>a</h2><DIV CLASS = 'side&#98;ar' class=ad><A HREF=/x/>b</a></div><p hidden><a name=x>c"
    )
    actual = [
        (block.element.depth, set(block.element.regions), block.link_chars)
        for block in page.blocks
    ]
    assert actual == [(1, set(), 0), (1, {"sidebar"}, 1), (1, {"notice"}, 0)]


def test_likelihood_gradient_and_decoding_match_brute_force():
    chains = [
        Chain(
            [["a"], ["a", "b"], ["c"], ["b"]], [0, 1, 0, 1], [True, False, False, True]
        ),
        Chain([["c"]], [0], [True]),
        Chain([["b"], ["c", "a"]], [1, 1], [False, True]),
    ]
    likelihood = Likelihood(chains, kind_count=2, penalty=0)
    for params in np.random.default_rng(1).normal(size=(10, likelihood.size)):
        weights, transitions = likelihood.split(params)
        model, expected_loss = (
            ChainModel(dict(zip(likelihood.names, weights)), transitions.tolist()),
            0,
        )
        for features, kinds, labels in chains:
            scores = [model.score(names) for names in features]
            path_scores = {
                path: np.dot(scores, path)
                + transitions[kinds[1:], list(path[:-1]), list(path[1:])].sum()
                for path in product([0, 1], repeat=len(labels))
            }
            expected_loss += (
                np.logaddexp.reduce(list(path_scores.values()))
                - path_scores[tuple(labels)]
            )
            assert tuple(model.decode(scores, kinds)) == max(
                path_scores, key=path_scores.get
            )
        loss, gradient = likelihood.loss(params)
        assert loss == pytest.approx(expected_loss)
        numerical_gradient = [
            (likelihood.loss(params + step * 1e-6)[0] - loss) / 1e-6
            for step in np.eye(len(params))
        ]
        assert gradient == pytest.approx(numerical_gradient, abs=1e-4)


def test_extracts_main_text_from_unseen_layouts(spark, sample_dir):
    model = extraction.train_extractor(queries.load(spark, sample_dir, "pages"))
    pages = table(
        spark,
        [(name, page) for name, (page, _) in PAGES.items()],
        "name string, html string",
    )
    actual = dict(
        with_clashing_columns(pages)
        .select("name", extraction.extract_main_text(model))
        .collect()
    )
    assert {
        name: text[:300] for name, text in actual.items() if text != PAGES[name][1]
    } == {}


def test_training_uses_explicit_labels(spark):
    rows = [
        (
            f"<article><p>{random_text(seed, 30)}</article><aside>note {seed}",
            f"note {seed}",
        )
        for seed in range(20)
    ]
    pages = table(spark, rows * 2, "html string, wanted string")
    model = extraction.train_extractor(pages, "wanted", layouts=0)
    assert pages.where(extraction.extract_main_text(model) != pages.wanted).count() == 0


def test_training_handles_null_and_empty_pages(spark):
    pages = table(spark, [(None,), ("",)], "html string")
    model = extraction.train_extractor(pages)
    assert [
        row[0] for row in pages.select(extraction.extract_main_text(model)).collect()
    ] == ["", ""]


def test_page_texts_query_on_sample_data(spark, sample_dir):
    actual = {
        row.page_id: row for row in queries.page_texts(spark, sample_dir).collect()
    }
    for page in read_input_rows(sample_dir, "pages"):
        article = re.sub(
            "</?b>", "", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(part).split())
                    for part in re.split("<.*?>", article)
                ),
            )
        )
        assert actual[page["page_id"]][1:] == (page["url"], text, len(text))
