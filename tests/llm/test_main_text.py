"""Main-text extraction on made-up pages with known articles."""

from __future__ import annotations

import html
import re

import numpy as np
import pytest

from reportkit.llm import main_text

STORY = "The council met on Tuesday &amp; agreed, after two hours, to mend the old bridge over the river."


@pytest.mark.parametrize(("page", "wanted"), [
    (None, ""), ("", ""), ("<p", ""), ("plain words", "plain words"), ("<nav><a href=/>Home</a></nav>", ""),
    ("<script>var a = '<p>no</p>';</script><style>p{}</style><!-- no -->", ""),
    (f"<nav><ul><li>Home<li>News</ul></nav><article><h1>Bridge</h1><p>{STORY}<p>Soon.<br>Very\n soon.</article><footer>2024</footer>",
     f"Bridge {html.unescape(STORY)} Soon. Very soon."),
    (f"<main><header><h1>Bridge</h1></header><p>{STORY}</p><aside>Old</aside><form>Name <input></form><p>En<b>d</b>.</p></main>",
     f"Bridge {html.unescape(STORY)} End."),
    (f"<article><p>{STORY}</p><div class='comments'><p>{STORY}</p></div><article><p>I agree.</p></article></article>", html.unescape(STORY)),
    (f"<body><div id='top-menu'>Home</div><div class='cookieNotice'>We use cookies.</div><div><h2>Bridge</h2><p>{STORY}</p><ul><li>one<li>two</ul></div>"
     "<div><a href=1>More</a> <a href=2>News</a></div><div class='ad'>Buy!</div></body>", f"Bridge {html.unescape(STORY)} one two"),
    ("<article>" + "<p>" * 3000 + "deep" + "</article>", "deep"),
])
def test_only_the_article_is_left(page, wanted):
    assert main_text.main_text(page) == wanted


def test_pages_fed_in_small_pieces_read_the_same(monkeypatch):
    page = f"<body><nav>Home</nav><article><h1 title='a > b'>A &lt; B &copy;</h1><p>{STORY}</p><!-- x --></article></body>"
    whole = main_text.main_text(page)
    monkeypatch.setattr(main_text, "FEED_CHARACTERS", 3)
    assert main_text.main_text(page) == whole


def test_threshold_makes_the_tightest_clusters():
    draw = np.random.default_rng(1)
    for size in range(2, 12):
        values = draw.integers(0, 6, size).astype(float)
        chosen = main_text.upper_cluster(values)
        if len(set(values)) == 1:
            assert chosen.all()
            continue
        spread = lambda upper: values[upper].var() * upper.sum() + values[~upper].var() * (~upper).sum()
        best = min(spread(values >= cut) for cut in set(values) - {values.min()})
        assert spread(chosen) == pytest.approx(best)


def test_query_returns_every_article_whole(spark, sf0001):
    found = main_text.page_texts(spark, sf0001)
    assert found.columns == ["page_id", "url", "text", "n_chars"]
    texts = {r.page_id: r for r in found.collect()}
    pages = spark.read.parquet(f"{sf0001}/pages.parquet").collect()
    assert len(texts) == len(pages)
    for page in pages:
        article = re.sub(r"</?(p|h1|br)>", " ", page.html.split("<article>")[1].split("</article>")[0])
        wanted = " ".join(html.unescape(re.sub("</?b>", "", article)).split())
        assert (texts[page.page_id].text, texts[page.page_id].n_chars) == (wanted, len(wanted))


def test_clashing_columns_and_repeated_rows_stay(spark):
    rows = [(1, "<p>a</p>", "x", 1), (1, "<p>a</p>", "x", 1), (None, None, "y", 2)]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string, found int")
    found = main_text.extract_main_text(pages)
    assert found.columns == [*pages.columns, "text_", "n_chars"]
    assert sorted(r.text_ for r in found.collect()) == ["", "a", "a"]
    assert main_text.extract_main_text(pages.limit(0)).count() == 0
