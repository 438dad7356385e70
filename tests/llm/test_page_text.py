"""Main texts of pages: whole tables against a plain cut, and pages made up for the test."""

from __future__ import annotations

import re
from html import unescape

import pytest
from pyspark.sql import functions as F

from cellwise.llm.page_structure import Node, aligned, main_text, read_page, text_rules
from cellwise.llm.page_text import host_templates, page_texts, with_main_text


def cut_article(html):
    """The article of pages that mark it, by cutting at block tags."""
    body = re.search(r"<article>(.*)</article>", html or "", re.S)
    blocks = re.split(r"</?(?:p|h1)>", body[1]) if body else []
    return "\n\n".join(filter(None, (" ".join(unescape(re.sub(r"</?b>|<br>", " ", b)).split()) for b in blocks)))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_equals_a_plain_cut(spark, small_dir, folder):
    tables_dir = small_dir.replace("sf0.001", folder)
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").collect()
    got = sorted((r["page_id"], r["text"], r["n_chars"]) for r in page_texts(spark, tables_dir).collect())
    assert got == sorted((r["page_id"], t := cut_article(r["html"]), len(t)) for r in pages)


def template_of(*pages):
    root = Node()
    for page in pages:
        root.merge(read_page(page)[0])
    return root


def test_alignment_makes_optional_and_repeated_groups():
    a, b = "<ul><li>x<li>y</ul><p>Fixed</p>", "<h1>Title</h1><ul><li>z</ul><p>Fixed</p><hr><div>end</div>"
    assert template_of(a, b).pattern() == "(<h1>Title</>)?<ul>(<li>#</>)+</><p>Fixed</>(<div>end</>)?"
    assert template_of("<h2>a</h2><p>b</p><h2>c</h2><p>d</p>").pattern() == "((<h2>#</>)?(<p>#</>)?)+"
    assert aligned([["a"], ["b"]], [["b"], ["a"]]) == [["a", "b"]]
    back = Node.from_list(template_of(a, b).to_list())
    assert back.pattern() == template_of(b, a).pattern()


PAGES = {
    # Each page is made up, and so is the text that should be left of it.
    "marked": ("<body><header>Site</header><nav><a href=/>Home</a></nav><main><article><header><h1>A &amp; B</h1></header><p>One<br>two\n three"
               "<p title=it's>Four</article><div class='comments'>Nice!</div></main><aside>More</aside><footer>&copy;</footer></body>",
               "A & B\n\nOne two three\n\nFour"),
    "plain": ("<html><head><title>T</title><body><div id=top-menu><a href=/a>a</a></div><div class=content><h1>Head</h1><p>Some longer text, "
              "a < b.</p><ul><li>item</ul></div><div class='cookie-notice'>We use cookies</div><script>var x = '</p>';</script></body>",
              "Head\n\nSome longer text, a < b.\n\nitem"),
    "comments inside": ("<article><p>Text</p><section id=comments><p>First!</p></section><form>Mail <input></form><!-- <p>no</p> --></article>", "Text"),
    "whole page in a form": ("<form id=f><nav>menu</nav><article><p>Text</p></article></form>", "Text"),
    "unclosed": ("<article><p>Text <b>bold<p>More <a href='x", "Text bold\n\nMore"),
    "no markup": ("just text &#8212; here", "just text — here"),
    "empty": ("<html><body><nav>menu</nav></body></html>", ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_single_pages(name):
    html, text = PAGES[name]
    assert main_text(html, text_rules(template_of(html))) == text


def test_deep_and_long_pages():
    deep = "<div>" * 20_000 + "<p>deep</p>" + "</div>" * 20_000
    assert main_text(deep, text_rules(template_of(deep))) == "deep"
    long = "<article>" + "<p>word</p>" * 50_000 + "</article>"
    assert len(main_text(long, text_rules(template_of(long))).split()) == 50_000
    assert main_text("<p a=\"" * 20_000, {"main": [], "out": []}) == ""


def test_hosts_get_one_template_each(spark):
    # Fixed texts around differing ones belong to the template where no element marks the article.
    rows = [(i, f"http://a.org/{i}", f"<div>Welcome to us</div><div class=x><p>Text number {i} {'long ' * i}</p></div>") for i in range(90)]
    rows += [(90, None, "<p>free</p>"), (91, "http://b.org", None), (92, "x", ""), (92, "x", "")]
    pages = spark.createDataFrame(rows, "id long, url string, html string").withColumn("text", F.lit("old")).repartition(40)
    templates = host_templates(pages.withColumn("host", F.regexp_extract("url", "//([^/]*)", 1)).fillna("", ["host"]))
    assert sorted(r["host"] for r in templates.collect()) == ["", "a.org", "b.org"]
    got = with_main_text(pages)
    assert sorted(got.columns) == sorted(pages.columns)
    texts = {r["id"]: r["text"] for r in got.collect()}
    assert texts == {**{i: " ".join(f"Text number {i} {'long ' * i}".split()) for i in range(90)}, 90: "free", 91: "", 92: ""}
    assert with_main_text(pages.limit(0)).count() == 0
