"""Page text: what is visible, and how it is laid out."""

import time

import pytest

from strata.llm import html_text, queries


@pytest.mark.parametrize(("html", "text"), [
    (None, ""), ("", ""), ("plain &amp; simple", "plain & simple"),
    ("<title>t</title><p>one<p>two <b>bold</b>\n text<div>three</div>four", "one\n\ntwo bold text\n\nthree\nfour"),
    ("a<script>x='</p>'</script><style>b{}</style><span hidden>c</span><i style='color:red; display: none'>d</i><!-- e -->f", "af"),
    ("<ul><li>a<li>b<ol start=3><li>c<li><p>d</p></ol><li></ul>e", "- a\n- b\n  3. c\n\n  4. d\n\ne"),
    ("<table><tr><th>name<th>n<tr><td>long name<td>1<tr><td colspan=2>all</table>", "name       n\nlong name  1\nall"),
    ("<table><tr><td>漢字</td><td>x</td></tr><tr><td>abc</td><td>y</td></tr></table>", "漢字  x\nabc   y"),
    ("<ol start=" + "9" * 5000 + "><li>a</ol>", "1000000000. a"), ("a<br>b<br><br>c", "a\nb\n\nc"), ("<pre>x\n  y\tz</pre>w", "x\n  y     z\n\nw"),
    ("<p>a</b></i></table>b", "ab"), ("<dl><dt>t<dd>d</dl>", "t\n  d"), ("x<img alt='a picture'>y", "xa picturey"),
    ("<head><title>t</title><p>text", "text"), ("<html><head>\n<meta charset=utf-8><noscript><img alt=i></noscript><script>s</script>\ntext<p>more", "text\n\nmore"),
    ("<div><svg/><p>text</p></div>", "text"), ("a<math/>b<svg><defs/><title/><g><path d=''/></g></svg>c<div hidden/>d</div>e", "abce"),
    ("<math><semantics><mrow><mi>x</mi><mo>=</mo><mfrac><mn>1</mn><mn>2</mn></mfrac></mrow><annotation>x=\\frac12</annotation></semantics></math>", "x= 1 2"),
    ("<svg><title>t</title><desc>d</desc><defs><text>e</text></defs><text>May</text><text>June</text></svg><desc>shown</desc>", "May\nJune\nshown"),
    ("Size <select><optgroup label=Small><option>S<option label=M>m<optgroup label=Large><option>L</select>", "Size\nSmall\nS\nM\nLarge\nL"),
    ("<textarea>\n a &lt;\n<b>b</b></textarea>c<span aria-hidden=true>d</span>", " a <\n<b>b</b>\ncd"), ("<textarea>a<p>b", "a<p>b"),
    ("<table><tr><th>k<th>n<th>v<tr><td rowspan=2>a<td>b<td>c<tr><td>d<td>e<tr><td>f</table>", "k  n  v\na  b  c\n   d  e\nf"),
    ("<table><thead><tr><th rowspan=0 colspan=2>a<th>b<tr><th>c</thead><tr><td>d<td>e<td>f</table>", "a     b\n      c\nd  e  f"),
    ("<div style='visibility:hidden'>a<b style='visibility: visible'>b</b>c<img alt=d></div>e", "b\ne"),
    ("<details>a<summary>s</summary>b<p>c</details><details open><summary>t</summary>d</details><dialog>e</dialog><dialog open>f</dialog>", "s\nt\nd\nf"),
    ("<style>/* .c{display:none} */ .a, #b {color:red;display:none} @media print{.c{display:none}} div .c{display:none} .d{display:none}.d{display:block}</style>"
     "<p class='x a'>1<p id=b>2<p class=c>3<p class=d>4<p class=a style='display:block'>5", "3\n\n4\n\n5"),
    ("<style>body{display:none}</style><body>shown", "shown"), ("<table><tr><td colspan=1000>a<td>b<tr><td>c</table>", "a  b\nc"),
])
def test_layout(html, text):
    assert html_text.visible_text(html) == text


def test_deep_and_long_pages():
    assert html_text.visible_text("<div>" * 5000 + "x") == "x"
    assert html_text.visible_text("<table><tr><td>" * 500 + "x").split() == ["x"]
    assert html_text.visible_text("<p>word " * 20_000).count("word") == 20_000


@pytest.mark.parametrize("page", [
    lambda n: "<b>" * n + "</i>" * n, lambda n: "<i><table><td>" + "<b>" * n + "</i>" * n, lambda n: "<table>" + "<tr><td rowspan=900 colspan=900>x<td>y" * (n // 20),
    lambda n: "<style>" + "a{" * n + "</style>" + "<p class=a>" * n + "x", lambda n: "<svg>" * n + "<g/>" * n, lambda n: "<table><tr><td>" * (n // 8) + "x"])
def test_time_grows_with_the_page(page):
    """Each of these pages took minutes when open elements were searched one by one."""
    start = time.process_time()
    html_text.visible_text(page(20_000))
    assert time.process_time() - start < 20


def test_all_pages(spark, folder, small):
    found = queries.page_text(spark, small).collect()
    assert len(found) == spark.read.parquet(f"{small}/pages.parquet").count()
    assert sum(bool(r["text"]) for r in found) > 0.9 * len(found)
    assert not any("track(" in r["text"] or "{margin" in r["text"] for r in found)
    clash = spark.createDataFrame([(1, "<p>a", "old", "r")], "id long, html string, text string, row string")
    assert [tuple(r) for r in html_text.extract_text(clash).collect()] == [(1, "r", "a")]
    assert queries.page_text(spark, folder(("pages", [], "page_id long, url string, html string"))).count() == 0
