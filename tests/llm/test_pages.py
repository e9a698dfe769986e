"""Web pages: rendering and URL verdicts."""

from __future__ import annotations

from jobpulse.llm.html_rendering import render, render_pages
from jobpulse.llm.jobs import SITE_SUFFIXES, URL_RULES
from jobpulse.llm.url_reputation import judge_urls


def test_layout_with_implied_end_tags():
    html = """<head><title>no</title><script>var t = "</p>"</script></head><h1>Head &amp; line</h1>
      <p>one<p style="display: none">no<p>two<br>three<table><tr><th>Name<th>Value<tr><td>a<td>1<tr><td>longer<td>2</table>
      <ul><li>x<li>y<ol><li>z</ol></ul><div hidden>no</div>end<pre> a\n  b</pre>"""
    assert render(html) == "Head & line\n\none\n\ntwo\nthree\n\nName    Value\na       1\nlonger  2\n\n- x\n- y\n  1. z\n\nend\n\n a\n  b"


def test_a_head_without_end_tag_ends_at_the_first_content():
    assert render("<head><title>T</title><p>Hello") == "Hello"
    assert render("<html><head>\n<meta charset=utf-8><style>p {}</style>\n Hello <b>you</b>") == "Hello you"
    assert render("<head><noscript><p>no</p></noscript><script>no</script><title>no</title></head>yes") == "yes"


def test_odd_pages(spark):
    deep = "<div>" * 3000 + "deep" + "</div>" * 10
    pages = [(1, None, "old"), (2, "", "old"), (3, "<b", "old"), (4, deep, "old"), (5, "<td>cell</table>&nbsp;x", "old")]
    found = {r.page_id: r.text for r in render_pages(spark.createDataFrame(pages, "page_id long, html string, text string")).collect()}
    assert found[1] is None and found[2] == "" and found[4] == "deep" and "cell" in found[5]


def test_rules_and_reputation(spark):
    urls = {
        1: ("https://A.Example.NET/en/x?q=/de/", "a.example.net", "/en/x", "example.net/en/", "allow"),
        2: ("http://example.net/fr/", "example.net", "/fr/", "net/", "block"),
        3: ("http://x.org/fr/", "x.org", "/fr/", "org/fr/", "allow"),
        4: ("http://myexample.com/de/#a", "myexample.com", "/de/", None, "allow"),
        5: (None, "", "", None, "allow"),
        6: ("no scheme", "", "", None, "allow"),
        7: ("http://x.net?a://b", "x.net", "", None, "allow"),
    }
    bad = {100 + i: ("http://spam.example.com/", "spam.example.com", "/", None, "block") for i in range(60)}
    good = {200 + i: (f"http://g{i % 9}.example.com/", f"g{i % 9}.example.com", "/", None, "allow") for i in range(90)}
    rows = urls | bad | good
    pages = spark.createDataFrame([(i, r[0], "old") for i, r in rows.items()], "page_id long, url string, host string")
    outcomes = spark.createDataFrame([(i, i < 200) for i in rows if i >= 100], "page_id long, bad boolean")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, outcomes, URL_RULES, SITE_SUFFIXES).collect()}
    assert found == {i: r[1:] for i, r in rows.items()}
    assert judge_urls(pages.limit(0), outcomes, URL_RULES).count() == 0
    assert judge_urls(pages, outcomes.limit(0), URL_RULES).where("verdict = 'block'").count() == 1


def test_one_label_says_little_about_a_host(spark):
    pages = spark.createDataFrame([(i, f"http://h{i}.example.com/") for i in range(200)], "page_id long, url string")
    outcomes = spark.createDataFrame([(i, i == 0) for i in range(200)], "page_id long, bad boolean")
    assert judge_urls(pages, outcomes, [], SITE_SUFFIXES).where("verdict = 'block'").count() == 0


def test_hosts_without_labels_are_judged_by_their_domain(spark):
    urls = {i: f"http://h{i % 5}.bad.org/" for i in range(500)} | {i: f"http://h{i % 50}.good{i % 7}.org/" for i in range(500, 1500)}
    new = {2000: ("http://new.bad.org/", "block"), 2001: ("http://new.good1.org/", "allow"), 2002: ("http://new.org/", "allow"), 2003: ("http://new.com/", "allow")}
    pages = spark.createDataFrame([*urls.items(), *((i, url) for i, (url, _) in new.items())], "page_id long, url string")
    outcomes = spark.createDataFrame([(i, i < 500) for i in urls], "page_id long, bad boolean")
    found = {r.page_id: r for r in judge_urls(pages, outcomes, []).where("page_id >= 2000").collect()}
    assert {i: r.verdict for i, r in found.items()} == {i: verdict for i, (_, verdict) in new.items()}
    assert found[2000].bad_rate > 0.9 and found[2001].bad_rate < 0.1


def test_hidden_paragraph_ends_at_the_next_block():
    inline = "".join(f"<{tag}>" for tag in "b i u em a span small code q".split())
    assert render(f"<p hidden>{inline}secret<div>visible</div>after") == "visible\nafter"


def test_deeply_nested_tables():
    assert render("<table><tr><td>" * 1500 + "deep" + "</table>" * 1500 + "end") == "deep\n\nend"


def test_cells_that_span_columns_and_rows():
    page = "<table><tr><th colspan=2>Name of both<th>Age<tr><td rowspan=2>Ann<td>B.<td>30<tr><td>C.<td>7</table>"
    assert render(page) == "Name of both  Age\nAnn  B.       30\n     C.       7"


def test_list_items_that_hold_paragraphs():
    assert render("<ul><li><p>one</p><li><p>two</p><p>more</p><li></li><li>three</ul>").splitlines()[0] == "- one"
    assert "- two" in render("<ul><li><p>one</p><li><p>two</p></ul>").splitlines()
