"""Main text extraction: marginals against enumeration, invented layouts, and real tables' articles."""

import itertools
import os
import re
import time

import pytest

from churnlens.llm import html_text as h


def test_marginals_are_exact():
    model = h.default_model()
    nodes, runs = h.parse("<body><div class='ad'><p>one</p></div><article><p>two words</p><ul><li>x</ul></article></body>")
    h.measure(nodes, runs)
    own = [1 / (1 + 2.718281828459045 ** -model.own(n)) for n in nodes]
    total, yes = 0.0, [0.0] * len(nodes)
    for labels in itertools.product((0, 1), repeat=len(nodes)):
        weight = 1.0
        for i, node in enumerate(nodes):
            weight *= own[i] if labels[i] else 1 - own[i]
            if i:
                weight *= model.between(h.kind(node))[labels[node.parent]][labels[i]]
        total += weight
        yes = [y + weight * label for y, label in zip(yes, labels, strict=True)]
    assert model.marginals(nodes) == pytest.approx([y / total for y in yes])


# Invented pages; "keep" words belong to the main text, "drop" words do not.
PAGES = [
    "<html><body><nav><a href='/'>drop</a></nav><article><h1>keep</h1><p>keep <b>keep</b>&amp;keep<br>keep<p>keep</article><footer>drop</footer>",
    "<body><div class='menu'><a href=/a>drop</a></div><div class='content'><p>keep keep keep keep keep keep keep keep keep keep keep keep</p>"
    "<aside>drop drop</aside><p>keep</p></div><div class='sidebar'><p>drop drop drop</p></div><div class='comments'><p>drop drop drop drop</p></div>",
    "<body><header><p>drop</p></header><main><p>keep</p><form><label>drop</label></form><script>drop</script><!-- drop --><p>keep</p></main>"
    "<div class='cookie'>drop</div>",
    "<nav><ul><li><a href='/'>drop</a></ul></nav><article><h1>keep</h1><p>keep</p><table><tr><td>keep</td><td>keep</td></tr><tr><td>keep<td>keep</table>"
    "</article><aside><ul><li><a href='/'>drop</a></ul></aside>",
    "<article><p>keep keep</p><table><thead><tr><th>keep</th></tr></thead><tbody><tr><td><a href='/'>keep</a></td></tr></tbody></table></article><footer>drop</footer>",
    "<body><ul class='menu'><li><a href='/'>drop</a></ul><article><p>keep</p><h2>keep</h2><ul><li><a href='/1'>keep</a></li><li><a href='/2'>keep keep</a></li>"
    "<li><a href='/3'>keep</a></li></ul></article><div class='related'><ul><li><a href='/'>drop</a></ul></div>",
    "<div class='menu'><a href='/'>drop</a></div><div class='content'><h1>keep</h1><p>keep keep keep keep keep keep keep keep keep keep keep</p><figure>"
    "<img src=x><figcaption>keep</figcaption></figure><ol><li>keep<li>keep</ol><dl><dt>keep<dd>keep</dl><pre>keep</pre></div><div class='footer'>drop</div>",
]


@pytest.mark.parametrize("page", PAGES)
def test_layouts(page):
    text = h.default_model().extract(page)
    assert "drop" not in text and text.count("keep") == page.count("keep")


def test_text_rules():
    extract = h.default_model().extract
    assert extract("<article><p> a\n b<i>c</i></p>\t<p>&eacute;&#33;&lt;p&gt;</p></article>") == "a bc é!<p>"
    assert [extract(x) for x in (None, "", "<", "<nav><a>x</a></nav>")][:2] == ["", ""]


def test_short_cells_stay():
    page = "<nav><a href='/'>Home</a></nav><article><h1>Title</h1><p>Some words.</p><table><tr><td>1</td><td>2</td></tr><tr><td>10</td><td>20</td></tr></table></article>"
    assert h.default_model().extract(page) == "Title Some words. 1 2 10 20"


@pytest.mark.parametrize("broken", ["<a '", '<a "', "<!", "<b", "<a '>", "<p x=\">"])
def test_broken_tags_take_linear_time(broken):
    start = time.process_time()
    h.parse("<p>text</p>" + broken * 100_000)
    assert time.process_time() - start < 5


def test_unclosed_quotes_lose_no_text():
    assert h.default_model().extract("<article><p>one</p><p title='x>two</p><p>three</p></article>") == "one two three"


def test_tables_without_rows_repeated_rows_and_a_text_column(spark):
    pages = spark.createDataFrame([(1, "<article>a</article>", "old"), (1, "<article>a</article>", "old"), (2, None, None)], "page_id int, html string, text string")
    assert sorted((r.page_id, r.text) for r in h.with_main_text(pages).collect()) == [(1, "a"), (1, "a"), (2, "")]
    assert h.with_main_text(pages.limit(0)).count() == 0


def test_tables_articles(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    got = h.main_text_report(spark, folder).collect()
    assert len(got) == len(pages)
    for row in got:
        article = re.search(r"<article>(.*?)</article>", pages[row.page_id] or "", re.S)[1]
        expected = re.sub(r"</?(?:h1|p|br|ul|li|table|tr|td)\b[^>]*>", " ", article)
        assert row.text == " ".join(h.html.unescape(re.sub(r"<[^>]*>", "", expected)).split())
        assert row.n_chars == len(row.text)
