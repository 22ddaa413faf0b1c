from __future__ import annotations

import html
import re

import numpy as np
import pytest

from cohortlake.llm import html_text
from cohortlake.llm.boosted_trees import BoostedTrees

PROSE = "Long paragraph of words, which goes on and on. It has sentences, and commas, as prose does here."


def _page(body):
    return f"<html><head><title>T</title><style>p{{}}</style></head><body>{body}</body></html>"


@pytest.fixture(scope="module")
def trees(spark, data_dir):
    return html_text.train(spark.read.parquet(f"{data_dir}/sf0.01/pages.parquet"))


def test_boosted_trees_learn_an_interaction():
    rng = np.random.default_rng(2)
    x = rng.normal(size=(4_000, 3))
    y = ((x[:, 0] > 0) & (x[:, 1] < 0.5)).astype(float)
    model = BoostedTrees().fit(x[:3_000], y[:3_000], np.zeros(3_000))
    assert ((model.log_odds(x[3_000:], np.zeros(1_000)) > 0) == (y[3_000:] > 0)).mean() > 0.97


def test_no_element_stays_without_its_parent(trees):
    nodes, _ = html_text.parse(_page(f"<div class=sidebar><div><p>{PROSE}</p></div></div><div><p>{PROSE}</div>"))
    odds = np.random.default_rng(3).normal(size=len(nodes))
    stays = dict(zip(map(id, nodes), html_text.choose(nodes, odds)))
    assert all(stays[id(n.parent)] for n in nodes[1:] if stays[id(n)])


def test_other_parts_of_a_page_go(trees):
    body = (
        f"<header><a href=x>Home</a> Site</header><div class='content with-sidebar'><h1>Title</h1><p>{PROSE}<p>a&amp;lt;b &eacute;\n c<b>d</b></div>"
        f"<div class=sidebar><p>{PROSE}</p></div><div id=comments><p>{PROSE}</p></div><form>Name</form><script>var t='</p>';</script>"
        f"<div class='cookie-notice'>{PROSE}</div><footer>{PROSE}</footer>"
    )
    assert html_text.main_texts([_page(body)], trees)[0] == f"Title {PROSE} a&lt;b é cd"


def test_formulas_stay_in_their_line(trees):
    formula = "<math><semantics><mrow><msup><mi>x</mi><mn>2</mn></msup><mo>=</mo><mn>4</mn></mrow><annotation>x^2=4</annotation></semantics></math>"
    assert html_text.main_texts([_page(f"<div><p>{PROSE} So {formula} holds.</p></div>")], trees) == [f"{PROSE} So x2=4 holds."]


def test_ids_of_headings_and_sections_name_no_page_part(trees):
    body = f"<div><h2 id=related-work>Related</h2><p>{PROSE}</p><section id=discussion><h2>Talk</h2><p>{PROSE}</p></section></div>"
    assert html_text.main_texts([_page(body)], trees) == [f"Related {PROSE} Talk {PROSE}"]


def test_marked_articles_overrule_the_first_guess_about_a_name(spark):
    # Made-up pages whose articles hold parts with a class that elsewhere names comments.
    part = f"<div class=discussion><p>{PROSE}</p></div>"
    pages = [(_page(f"<nav><a href=x>Menu {i}</a></nav><article><p>{PROSE}</p>{part}</article><div class=ad>{PROSE}</div>"),) for i in range(60)]
    trees = html_text.train(spark.createDataFrame(pages, "html string"))
    found = html_text.main_texts([_page(f"<div><p>{PROSE}</p>{part}</div><div class=ad>{PROSE}</div>")], trees)
    assert found == [f"{PROSE} {PROSE}"]


def test_head_without_its_tags(trees):
    pages = [
        f"<html><head><title>T</title><body><div><p>{PROSE}</div></body></html>",
        f"<html><head><title>T</title><noscript><img src=x></noscript><meta name=a><div><p>{PROSE}</div></html>",
        f"<!DOCTYPE html><title>T</title><p>{PROSE}",
        f"<head><title>T</title>\n{PROSE}",
    ]
    assert html_text.main_texts(pages, trees) == [PROSE] * 4


def test_odd_pages(spark, trees):
    pages = [(1, None), (2, ""), (3, "plain words"), (4, "<p>open <b>tags"), (4, "</div></p>after"), (None, "<p>" * 3_000 + "deep"), (5, "<" * 1_000)]
    df = spark.createDataFrame([(i, h, "old") for i, h in pages], "page_id long, html string, text string")
    found = html_text.extract_text(df, trees)
    assert found.columns == ["page_id", "text"] and found.count() == len(pages)
    assert {r["text"] for r in found.filter("page_id < 5 or page_id is null").collect()} == {"", "plain words", "open tags", "after", "deep"}
    assert html_text.extract_text(df.limit(0), trees).count() == 0
    assert html_text.train(df.limit(0)).model == []


def test_whole_table_gives_each_article(spark, data_dir):
    source = f"{data_dir}/sf0.01"
    expected = {}
    for r in spark.read.parquet(f"{source}/pages.parquet").collect():
        article = r["html"].split("<article>")[1].split("</article>")[0]
        spaced = re.sub(r"</?(?:p|h1|br)[^>]*>", " ", article).replace("<b>", "").replace("</b>", "")
        expected[r["page_id"]] = " ".join(html.unescape(spaced).split())
    rows = html_text.page_texts(spark, source).collect()
    assert {r["page_id"]: r["text"] for r in rows} == expected and all(r["n_chars"] == len(r["text"]) for r in rows)
