"""Main text of invented pages whose hosts use different templates."""

from __future__ import annotations

import random

import pytest

from lifebook.llm import wrappers as W

WORDS = "river stone market winter paper garden engine letter window summer bridge forest silver candle harbour".split()


def _article(rng):
    """Blocks of an invented article, with a heading first."""
    def line(n):
        return " ".join(rng.choices(WORDS, k=n)).capitalize() + "."
    return [line(5)] + [line(rng.randint(15, 60)) for _ in range(rng.randint(2, 9))]


def _paragraphs(blocks):
    return f"<h1>{blocks[0]}</h1>" + "".join(f"<p>{b}</p>" for b in blocks[1:])


def plain(rng, blocks):
    """Neither tags nor names tell what is what: only the pages' differences do."""
    links = "".join(f'<a href="/{w}">{w}</a> ' for w in rng.sample(WORDS, 6))
    return (f"<html><body><div>{links}</div><div>{_paragraphs(blocks)}</div><div>All rights reserved by the harbour office.</div>"
            f"<div>Read next: {links}</div></body></html>")


def named(rng, blocks):
    notice = '<div class="cookie-notice">We use cookies.</div>' if rng.random() < 0.5 else ""
    comments = "".join(f'<div class="comment"><p>{rng.choice(WORDS)} says {" ".join(rng.choices(WORDS, k=12))}</p></div>'
                       for _ in range(rng.randint(0, 30)))
    return (f'<body class="page with-sidebar">{notice}<div id="header"><a href="/">Home</a> The Daily {rng.choice(WORDS)}</div>'
            f'<div class="layout"><div class="post-content">{_paragraphs(blocks)}<div class="share">Share this!</div></div>'
            f'<div class="sidebar"><p>{" ".join(rng.choices(WORDS, k=20))}</p></div></div><div id="comments">{comments}</div></body>')


def framed(rng, blocks):
    """The whole page is a form, as some servers write it; the heading stands before the text."""
    half = len(blocks) // 2
    return (f'<form id="aspnetForm"><input name="q"><nav>Go to <a href="/">start</a></nav><header>Harbour news</header><h1>{blocks[0]}</h1><main>'
            + "".join(f"<p>{b}" for b in blocks[1:half]) + "<ul>" + "".join(f"<li>{b}" for b in blocks[half if half else 1:])
            + f'</ul><aside>{rng.choice(WORDS)}</aside></main><footer>Contact</footer></form>')


def tagged(rng, blocks):
    advert = f'<p class="ad">Buy {rng.choice(WORDS)} now' if rng.random() < 0.5 else ""
    return (f"<!-- <article>no</article> --><script>var a = '</p><article>x';</script><title>{blocks[0]}</title><article><header>"
            f"<h1>{blocks[0]}</h1></header>{advert}<p>" + "</p><p>".join(blocks[1:]) + "</p><section class='comments'><article>"
            f"<p>{' '.join(rng.choices(WORDS, k=9))}</p></article></section></article><aside><article>Other</article></aside>")


@pytest.mark.parametrize("template", [plain, named, framed, tagged])
def test_article_is_all_that_is_left(spark, template):
    rng = random.Random(template.__name__)
    articles = [_article(rng) for _ in range(40)]
    pages = [(k, f"https://www.{template.__name__}.example/{k}", template(rng, a)) for k, a in enumerate(articles)]
    pages += [(k + 100, u, h) for k, u, h in pages[:5]]  # exact copies
    found = {r.page_id: r.text for r in W.main_texts(spark.createDataFrame(pages, "page_id int, url string, html string").repartition(7)).collect()}
    assert len(found) == 45
    for k, text in found.items():
        assert text == "\n\n".join(articles[k % 100])


def test_odd_pages(spark):
    pages = [(1, None, None), (2, "", ""), (3, "no address", "Only  text &amp; &lt;b&gt; here"), (4, "http://a.example", "<p>un<b>clos</b>ed<br>line<p>next <"),
             (5, "http://b.example", "<div><nav>menu</nav></div>"), (6, "http://c.example/", "<p>" + "word " * 200_000), (7, "http://d.example", "</div></p><p>x</p></article>")]
    df = spark.createDataFrame([(*p, "old", 1) for p in pages], "page_id int, url string, html string, text string, host int")
    found = W.main_texts(df)
    assert found.columns == ["page_id", "url", "host", "text"]
    texts = {r.page_id: r.text for r in found.collect()}
    assert texts.pop(6) == ("word " * 200_000).strip()
    assert texts == {1: "", 2: "", 3: "Only text & <b> here", 4: "unclosed line\n\nnext <", 5: "", 7: "x"}
    assert W.main_texts(df.limit(0)).count() == 0


def test_merging_wrappers_marks_optional_and_repeated_parts():
    def wrapper(page, k):
        return W.page_wrapper(W.page_tree(page), k)
    one = wrapper("<div><p>a</p></div><section>b</section><div>c</div>", 1)
    two = wrapper("<div><p>a</p></div><div>d</div><div>e</div>", 2)
    whole = W.merge(one, two)
    assert [p.key for p in whole.parts] == ["div", "section", "div"] and len(whole.parts[0].seen) == 2
    assert whole.parts[0].same is not None and whole.parts[2].same is None
    many = wrapper("<section>x</section><div>y</div>" * 20, 3)
    assert many.group and sorted(p.key for p in many.parts) == ["div", "section"]
    again = W.merge(W.unpacked(W.packed(whole)), many)
    assert again.group and sorted(p.key for p in again.parts) == ["div", "section"]


def test_stored_pages(spark, sf0001):
    rows = W.page_texts(spark, sf0001)
    assert rows.columns == ["page_id", "url", "text", "n_chars"]
    assert rows.filter("n_chars != length(text) or text is null or text like '%©%'").count() == 0
    assert rows.count() == spark.read.parquet(f"{sf0001}/pages.parquet").count()
