"""Main text of made-up pages."""

from rookery.llm import html_text


PAGE = """<!DOCTYPE html><html><head><title>no</title><style>p{}</style></head><body class="has-sidebar">
<nav><ul><li>menu<li>more</ul></nav><!-- <p>no</p> --><div class="cookie-notice">no</div>
<article><h1>Title &amp; more</h1><p><b>First  line.<br>still<p>Sec<i>ond</i>&nbsp;one<script>var t="</p>no";</script></p>
<div class="shareButtons">no</div><section id="comments"><p>no</p></section>tail</article>
<aside>no</aside><form><p>no</p></form><footer>no</footer></body>"""


def test_article_only():
    assert html_text.main_text(PAGE) == "Title & more\nFirst line. still\nSecond one\ntail"


def test_odd_pages():
    assert html_text.main_text("") == ""
    assert html_text.main_text("plain &lt;text&gt; <") == "plain <text> <"
    assert html_text.main_text("<p>a<p>b</div></p>c<!-- open") == "a\nb\nc"
    assert html_text.main_text('<p title="a>b">x</p><script>never closed') == "x"


def test_style_tree_removes_what_all_pages_of_a_host_share(spark):
    rows = [
        (i, f"http://made.up/{i}", f"<article><p>own text {i}</p><p class='k{i % 2}'>b{i}</p><div class='q'><p>read our terms</p></div></article>")
        for i in range(12)
    ] + [(98, None, None), (99, "http://other.up/", ""), (0, "http://made.up/0", "<article><p>again</p></article>")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    found = [(r.page_id, r.text) for r in html_text.extract_text(spark, pages).collect()]
    assert sorted(found) == sorted([(i, f"own text {i}\nb{i}") for i in range(12)] + [(98, ""), (99, ""), (0, "again")])
    assert html_text.extract_text(spark, pages.limit(0)).count() == 0


def test_pages_that_all_repeat_one_text_keep_it(spark):
    rows = [(i, "http://made.up/", "<article><p>the same</p></article>") for i in range(20)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    assert {r.text for r in html_text.extract_text(spark, pages).collect()} == {"the same"}


def test_article_text_stays_if_a_site_repeats_it(spark):
    crawled = "<article><div class='date'><p>day {}</p></div><div class='body'><p>article {}</p></div></article>"
    recipe = "<article><h2>Ingredients</h2><p>eggs {0}</p><h2>Method</h2><p>stir {0}</p></article>"
    rows = [(8 * i + k, f"http://made.up/{i}", crawled.format(8 * i + k, i)) for i in range(12) for k in range(8)]
    rows += [(1000 + i, f"http://recipes.up/{i}", recipe.format(i)) for i in range(20)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    found = {r.page_id: r.text for r in html_text.extract_text(spark, pages).collect()}
    want = {8 * i + k: f"day {8 * i + k}\narticle {i}" for i in range(12) for k in range(8)}
    assert found == want | {1000 + i: f"Ingredients\neggs {i}\nMethod\nstir {i}" for i in range(20)}


def test_scripts_wrappers_and_headlines():
    """Made-up pages: a script with a less-than sign, names that only seem to mark an element."""
    assert html_text.main_text("<script>if(a<b){x=1}</script><p>hi</p><style>a<b</style>") == "hi"
    assert html_text.main_text('<div class="no-sidebar"><p>text</p></div><div class="sidebar"><p>ad</p></div>') == "text"
    page = '<div class="page has-menu"><ul><li>menu</li></ul><article><div class="entry-header"><h1>Head</h1></div><p>text</p>'
    assert html_text.main_text(page + '<div class="comments"><p>me too</p></div></article></div>') == "Head\ntext"


def test_tree_finds_template_blocks_without_names(spark):
    """Made-up site whose template blocks carry no telling tag or class."""
    rows = [
        (n, f"http://site.example/{n}", f"<div class='a'><span>Welcome to the site</span></div><div class='b'><p>Story {n} told</p></div>"
         "<div class='c'>All rights</div>")
        for n in range(12)
    ]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    assert {r.page_id: r.text for r in html_text.extract_text(spark, pages).collect()} == {n: f"Story {n} told" for n in range(12)}
