"""Main text of invented web pages."""

from __future__ import annotations

import json

from barlab.llm import pages


def _texts(spark, rows):
    df = spark.createDataFrame([(i, u, h) for i, (u, h) in enumerate(rows)], "page_id int, url string, html string")
    return [r["main_text"] for r in pages.with_main_text(df).orderBy("page_id").collect()]


def _tags(parts):
    return " ".join(p.tag + ("+" if p.many else "") + ("?" if p.maybe else "") + (f"[{_tags(p.kids)}]" if p.kids else "") for p in parts)


def test_alignment_finds_repeated_and_optional_parts():
    first = pages.expression(pages.parsed("<div><h2>a</h2><p>b<p>c<h2>d</h2><p>e</div>"))
    assert _tags(first) == "div[(h2 p)+[h2[#] p+[#]]]"
    both = pages.merged(first, pages.expression(pages.parsed("<div><h2>a</h2><p>b</p></div><footer>f</footer>")))
    assert _tags(both) == "div[(h2 p)+[h2[#] p+[#]]] footer?[#]"


SHOP = """<html><head><title>no</title><style>p{{}}</style></head><body><header><h1>Site</h1></header>
<div class="cookie-notice">We use cookies</div><nav><a href="/">Home</a></nav>{ad}
<article><h1>Caf&eacute; &amp; bar {n}</h1><p>First <b>bold</b>
 line {n}.<br>Same block.<p>Second&nbsp;block<ul><li>One<li>Two</ul><script>if (a < b) "</article>";</script>
<form><label>Your name</label></form><section class="comments"><p>A reader says {n}</p></section></article>
<aside><p>Sidebar {n}</p></aside><footer>Imprint</footer></body></html>"""


def test_article_without_surroundings(spark):
    ad = '<div class="ad"><p>Buy this now, whatever it is, it is cheap and good for you and all</p></div>'
    rows = [("http://shop.example/" + str(n), SHOP.format(n=n, ad=ad if n % 2 else "")) for n in range(6)]
    assert _texts(spark, rows) == [
        f"Café & bar {n}\n\nFirst bold line {n}. Same block.\n\nSecond block\n\nOne\n\nTwo" for n in range(6)]


def test_page_without_article_tag(spark):
    """Text that all pages of the host share and lists of links are left out."""
    page = ("<body><div><a href=x>Start</a> <a href=y>More of the same</a></div><table><tr><td>Welcome to the site of all sites</td>"
            "<td><h2>Title {0}</h2><p>Own words of page {0}, quite a few of them.<p>And more, {0}.</td></tr></table></body>")
    rows = [("https://old.example/a", page.format(n)) for n in ("one", "two", "three", "four")]
    assert _texts(spark, rows) == [
        f"Title {n}\n\nOwn words of page {n}, quite a few of them.\n\nAnd more, {n}." for n in ("one", "two", "three", "four")]


def test_equal_pages_keep_their_article(spark):
    page = "<nav>Menu</nav><article><p>Always the same.</article>"
    assert _texts(spark, [("http://copy.example/", page)] * 5) == ["Always the same."] * 5


def test_odd_pages(spark):
    long = "word " * 200_000
    rows = [
        (None, None), (None, ""), ("not an address", "plain text, no tags"), ("http://a.example", "<" * 20_000),
        ("http://b.example", "<div>" * 5000 + "deep" + "</div>" * 5000), ("http://c.example", f"<article><p>{long}</article>"),
        ("http://d.example", "<article><p>cut off &am"), ("http://e.example", '<article class="x' + "<p " * 20_000),
    ]
    found = _texts(spark, rows)
    assert found[:3] == ["", "", "plain text, no tags"]
    assert found[4:7] == ["deep", long.strip(), "cut off &am"]


def test_partial_wrappers_merge_to_one(spark):
    rows = [(f"http://h{i % 3}.example/{i}", SHOP.format(n=i, ad="")) for i in range(30)]
    df = spark.createDataFrame(rows, "url string, html string").repartition(7)
    found = pages.infer_wrappers(df, held=1).collect()
    assert sorted((r["host"], r["pages"]) for r in found) == [(f"h{i}.example", 10) for i in range(3)]
    assert len({json.dumps(json.loads(r["wrapper"])) for r in found}) == 1


def test_empty_table_and_clashing_columns(spark):
    df = spark.createDataFrame([("http://x.example", "<p>a", "b", "c")], "url string, html string, host string, main_text string")
    assert pages.with_main_text(df).select("host", "main_text").first() == ("b", "a")
    assert pages.with_main_text(df.limit(0)).count() == 0
