"""The article of a page is kept whole, and the page frame goes."""

import numpy as np

from packledger.llm.page_text import extract_text, shared_lines, text_lines

PAGES = "page_id bigint, url string, html string"


def longest(a, b):
    best = np.zeros((len(a) + 1, len(b) + 1), int)
    for i in range(len(a)):
        for j in range(len(b)):
            best[i + 1, j + 1] = best[i, j] + 1 if a[i] == b[j] else max(best[i, j + 1], best[i + 1, j])
    return best[-1, -1]


def test_shared_lines_are_a_longest_common_subsequence():
    random = np.random.default_rng(2)
    for _ in range(300):
        a, b = (random.integers(0, random.integers(1, 9), random.integers(0, 14)) for _ in range(2))
        held = a[shared_lines(a, b)].tolist()
        rest = iter(b.tolist())
        assert len(held) == longest(a, b) and all(line in rest for line in held)


def test_markup_names_the_article(spark):
    html = """<html><head><title>T</title><style>p {}</style></head><body><nav><a href=/>Home</a></nav>
      <article><h1>Caf&eacute; &amp; bar</h1><p>One   <b>bold</b>\n line.</p><script>var x = "<p>no</p>";</script>
      <ul><li>first<li>second</ul><div class="ad-banner promo">Buy now</div></article>
      <section id="comments"><p>Nice post</p></section><footer>Imprint</footer></body></html>"""
    row = extract_text(spark, spark.createDataFrame([(1, "https://a.example/x", html)], PAGES)).first()
    assert row["text"] == "Café & bar\nOne bold line.\nfirst\nsecond"


def test_end_tags_that_html_lets_out():
    """A dropped element ends where a browser ends it, not with its parent."""
    cases = {
        '<main><p class="notice">Cookies<p>Article one<p>Article two</main>': ["Article one", "Article two"],
        '<main><p class="notice"><b>Cookies<div>Article</div></main>': ["Article"],
        '<main><ul><li>one<li class="ad">Buy<ul><li>now</ul><li>two</ul></main>': ["one", "two"],
        '<main><dl><dt class="promo">Buy<dd>A meaning</dl></main>': ["A meaning"],
        '<main><table><tr><td>a<td class="ad">Buy<table><tr><td>now</table><td>b<tr class="ad"><td>Buy<tbody><tr><td>c</table></main>': ["a", "b", "c"],
        '<main><div class="ad"><p>Buy<p>now</div>Article</main>': ["Article"],
    }
    assert {html: text_lines(html)[0] for html in cases} == cases


def test_names_of_articles_and_shares():
    page = """<article class="post no-comments comments-open"><p class="share-price">Up 3 %</p><p class="market-share">Half</p><p class="share">Tell</p>
      <div class="post-share">friends</div><div class="share-buttons">now</div><article class="comment">Nice</article>
      <article id="div-comment-7">post</article></article><article class="comment-body">First</article>"""
    assert text_lines(page) == (["Up 3 %", "Half"], True)


def test_lines_shared_with_neighbours_go_from_plain_markup(spark):
    """These pages, made up for the test, name nothing: only the comparison shows the frame."""
    page = lambda at: f"<div>Our shop</div><div>Since 1990</div><div>Story {at} begins</div><div>and story {at} ends.</div><div>Call us</div>"
    rows = [(at, f"http://plain.example/news/{at}", page(at)) for at in range(5)] + [(9, "http://alone.example/", page(9))]
    found = {row["page_id"]: row["text"] for row in extract_text(spark, spark.createDataFrame(rows, PAGES)).collect()}
    assert all(found[at] == f"Story {at} begins\nand story {at} ends." for at in range(5))
    assert found[9].startswith("Our shop\n")


def test_copies_on_one_host_keep_their_article(spark):
    """Made-up pages: exact copies, one path under two queries, and near copies, with and without other pages around."""
    story = lambda name: [f"{name} paragraph {part} tells at some length what happened there" for part in range(6)]
    page = lambda lines: "".join(f"<div>{line}</div>" for line in ["Our shop", *lines, "Call us"])
    near = lambda at: [*story("copied"), f"Edition {at}"]
    rows = [(at, f"http://only.example/a?copy={at}", page(story("same"))) for at in range(3)] + [(0, "http://only.example/a?copy=0", page(story("same")))]
    rows += [(100 + at, f"http://mixed.example/m/{at:03}", page(near(at))) for at in range(300)]
    rows += [(500, "http://mixed.example/a", page(story("first"))), (501, "http://mixed.example/z", page(story("last")))]
    found = {row["page_id"]: row["text"].split("\n") for row in extract_text(spark, spark.createDataFrame(rows, PAGES)).collect()}
    assert all(found[at] == ["Our shop", *story("same"), "Call us"] for at in range(3))
    assert all(found[100 + at] == near(at) for at in range(300))
    assert found[500] == story("first") and found[501] == story("last")


def test_lines_that_a_site_repeats_in_every_article_go(spark):
    """Made-up pages with a notice inside the marked article; a sentence that only two of them share stays."""
    page = lambda at: f"<main><p>We value your privacy</p><p>Story {at} is told here at length</p><p>Weather {at // 2}</p></main><p>Imprint</p>"
    rows = [(at, f"http://news.example/{at}", page(at)) for at in range(6)]
    found = {row["page_id"]: row["text"] for row in extract_text(spark, spark.createDataFrame(rows, PAGES)).collect()}
    assert found == {at: f"Story {at} is told here at length\nWeather {at // 2}" for at in range(6)}


def test_odd_rows_and_empty_table(spark):
    rows = [(1, None, "<p>a"), (2, "no address", None), (None, "http://x.example/", "<p>b</p>"), (3, "http://x.example/", ""), (3, "http://x.example/", "")]
    rows += [(4, "http://x.example/long", "<p>" + "word " * 200_000)]
    frame = spark.createDataFrame(rows, PAGES)
    found = extract_text(spark, frame).collect()
    assert sorted(len(row["text"]) for row in found) == [0, 0, 0, 1, 1, 999_999]
    assert extract_text(spark, frame.where("false")).collect() == []
