"""Tests for HTML text extraction, using synthetic pages with hand-written layouts."""

import html
import random
import re

import numpy as np
import pytest

from broadsheet.llm import queries
from broadsheet.llm.block_labeller import BlockLabeller
from broadsheet.llm.html_blocks import split_pages
from broadsheet.llm.html_extraction import (
    extract_main_text,
    fit_block_labeller,
    generate_synthetic_pages,
)
from broadsheet.llm.html_layouts import generate_random_page
from tests.support import frame, read_records, rows, get_sample_tables_dir

# Article placeholders: H = heading, T = one paragraph, P = several. Boilerplate: w = a few words, x = a paragraph.
LAYOUTS = {
    "landmarks": "<header><a href=/>{w}</a><p>{w}</p></header><main><article><header><h1>{H}</h1></header>{P}"
    "<aside><p>{x}</p></aside><h2>{H}</h2><ul><li>{T}<li>{T}</ul>{P}</article><section id=comments><h2>{w}</h2>"
    "<article class=comment><p>{x}</article><article class=comment><p>{x}</article></section></main>"
    "<footer>{x}</footer>",
    "named": "<div id=cookieNotice>{x}<button>OK</button></div><div class='top-menu'><a>{w}</a> <a>{w}</a></div>"
    "<div class=wrap><div class='post clearfix'><h1 class=title>{H}</h1><div class=entry>{P}<div class='ad ad--inline'>"
    "<p>{x}</div>{P}</div></div><div class=comments><div class=comment><b>{w}</b><p>{x}</div></div>"
    "<div class=sidebar-right><h3>{w}</h3><p>{x}</div></div><div class=footer><p>{x}</div>",
    "nameless": "<div class=k1><a>{w}</a> <a>{w}</a> <a>{w}</a></div><div class=k2>"
    "<div class=k3><h1>{H}</h1>{P}{P}</div>"
    "<div class=k4><h3>{w}</h3><div class=k5><span>{w}</span><p>{x}</p></div><div class=k5><span>{w}</span><p>{x}</p>"
    "</div></div></div><div class=k6><ul><li><a>{w}</a><li><a>{w}</a></ul></div>"
    "<form><p>{x}<input></form><div>{w}</div>",
    "table": "<table><tr><td colspan=2><a>{w}</a> | <a>{w}</a><tr><td><a>{w}</a><br><a>{w}</a><td><h2>{H}</h2>{P}{P}"
    "<tr><td colspan=2><small>&copy; {w}</small></table>",
    "fragment": "{P}",
    "bare article": "<HTML><BODY><ARTICLE><P>{H}",
}


@pytest.fixture(scope="module")
def labeller(session):
    return fit_block_labeller(
        generate_synthetic_pages(
            queries.load_corpus_table("pages", session, get_sample_tables_dir())
        )
    )


def extract_article_with_regex(page):
    article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    blocks = (
        html.unescape(re.sub("<[^>]*>", "", block))
        for block in re.split("<p>|<h1>", article)
    )
    return "\n".join(" ".join(block.split()) for block in blocks if block.strip())


def filled(layout, rng, lines):
    article_lines = []

    def fill_placeholder(match):
        texts = rng.sample(lines, rng.randint(1, 5) if match[1] == "P" else 1)
        texts = [" ".join(texts[0].split()[:4])] if match[1] in "Hw" else texts
        article_lines.extend(texts if match[1].isupper() else [])
        return "".join(
            ("<p>{}</p>" if match[1] == "P" else "{}").format(html.escape(text))
            for text in texts
        )

    return re.sub(r"\{(\w)\}", fill_placeholder, layout), "\n".join(article_lines)


def test_blocks_are_decoded_trimmed_and_exclude_hidden_text():
    page = (
        "<head><title>no</title><style>p{}</style></head><p> a\n<b>b</b>c &amp;lt; &#269;&nbsp;d<p>e<br>f</p> "
        "<!-- <p>no --><script>'</p>no'</script><div hidden><p>no</div><i style='color:red'>g</i>"
        "<svg><path/><text>no</text></svg> 1 < 2<div title='a>b'>h</div></span></table><p>cut <a href='"
    )
    assert split_pages([page, "", "plain"]).texts == [
        "a bc &lt; č d",
        "e",
        "f",
        "g 1 < 2",
        "h",
        "cut",
        "plain",
    ]


def test_random_page_blocks_contain_main_text_in_order():
    for seed in range(200):
        page, main_text = generate_random_page(
            ["a {b} <c> & d e f", "g h i j k l m n."], seed
        )
        blocks = iter(split_pages([page]).texts)
        assert all(line in blocks for line in main_text.split("\n"))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    blocks = split_pages(
        ["<nav>a b</nav><p>c<p>d e", "", "<h1>f</h1><div class=ad><a>a</a></div>"]
    )
    labels = np.array([0, 1, 1, 1, 0])
    weights = {
        name: rng.normal(0, 0.2, array.shape)
        for name, array in vars(BlockLabeller.untrained()).items()
    }

    def compute_loss(**overrides):
        logits = BlockLabeller(**weights | overrides).logits(blocks)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, gradient in vars(
        BlockLabeller(**weights).gradient(blocks, labels)
    ).items():
        perturbation = rng.normal(0, 1e-6, gradient.shape)
        finite_difference = (
            compute_loss(**{name: weights[name] + perturbation})
            - compute_loss(**{name: weights[name] - perturbation})
        ) / 2
        assert finite_difference == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-5
        )


def test_block_logits_use_bidirectional_context_from_same_page_only():
    untrained = BlockLabeller.untrained()
    pages = ["<p>a<p>b<p>c", "<p>a<p>b<p>c.", "<p>a.<p>b<p>c", "<p>a" * 9]
    batch_logits = untrained.logits(split_pages(pages))
    assert len({batch_logits[1], batch_logits[4], batch_logits[7]}) == 3
    assert batch_logits[:3] == pytest.approx(
        untrained.logits(split_pages(pages[:1])), abs=1e-5
    )


def test_query_extracts_articles_from_sample_pages(spark, labeller, monkeypatch):
    monkeypatch.setattr(queries, "fit_block_labeller", lambda _: labeller)
    actual = {
        page_id: values
        for page_id, *values in rows(
            queries.main_text(spark, get_sample_tables_dir("sf0.1"))
        )
    }
    pages = [
        (page, extract_article_with_regex(page["html"]))
        for page in read_records(get_sample_tables_dir("sf0.1"), "pages")
    ]
    assert (
        np.mean(
            [
                actual[page["page_id"]] == [page["url"], text, len(text)]
                for page, text in pages
            ]
        )
        >= 0.995
    )


@pytest.mark.parametrize("name", LAYOUTS)
def test_extracts_articles_from_other_layouts(spark, labeller, name):
    rng = random.Random(0)
    lines = "\n".join(
        extract_article_with_regex(page["html"])
        for page in read_records(get_sample_tables_dir(), "pages")
    ).split("\n")
    pages = frame(
        spark,
        "html string, wanted string",
        [filled(LAYOUTS[name], rng, lines) for _ in range(200)],
    )
    assert extract_main_text(pages, labeller).filter("text = wanted").count() >= 190


def test_handles_null_empty_deeply_nested_and_long_pages(spark, labeller):
    paragraphs = [
        f"Paragraph {i} of a very long story, told at length." for i in range(5000)
    ]
    long_page = "<nav><a>Home</a></nav><article><p>" + "<p>".join(paragraphs)
    records = [
        (None, ""),
        (None, ""),
        ("", ""),
        ("<div>" * 5000, ""),
        (long_page, "\n".join(paragraphs)),
    ]
    pages = frame(spark, "html string, wanted string, text int", records)
    actual = rows(extract_main_text(pages, labeller), "wanted", "text", "n_chars")
    assert len(actual) == 5 and all(row[1:] == (row[0], len(row[0])) for row in actual)
    assert rows(extract_main_text(pages.limit(0), labeller)) == []


def test_labeller_trains_without_source_text(spark):
    labelled_pages = generate_synthetic_pages(frame(spark, "html string", []), count=30)
    assert np.isfinite(fit_block_labeller(labelled_pages, steps=3).gates).all()
