"""Main texts of web pages. All pages are made up for these tests."""

import time

import pytest

from tenderlog.llm.extraction import extract_text
from tenderlog.llm.page_tree import main_text

FIRST = "The council signed the contract on Monday, after a long debate, and work starts in May."
SECOND = "Four firms had bid, two of them from abroad, for a road of nine kilometres."
MENU = "<ul><li><a href='/a'>Home</a></li><li><a href='/b'>News, sport, weather</a></li><li><a href='/c'>About</a></li></ul>"


def test_article_without_its_surroundings():
    html = f"""<!doctype html><html lang=en><head><title>Site - Roads</title><style>p{{x:y}}</style></head>
      <body class="has-sidebar"><header><h2>The Daily Road</h2>{MENU}</header><nav>{MENU}</nav>
      <div class="cookie-notice"><p>We use cookies, many of them, to make this page better for you and for us.</p></div>
      <main><article class="post"><header><h1>A new   road</h1></header><!-- <p>not shown</p> -->
      <p>{FIRST}</p><script>document.write("<p>no, no, no</p>")</script>
      <div class="ad-slot"><p>Buy now, pay later, and save a lot of money with our new card today!</p></div>
      <p>{SECOND}<br>It opens in&nbsp;2030 &amp; costs 5&nbsp;million.</p><ul><li>one<li>two</ul>
      <form><p>Sign up, it is free, and you will get a letter from us every single week.</p></form></article></main>
      <aside class="sidebar"><p>Elsewhere, a bridge, a tunnel and a dam were opened to the public last week.</p></aside>
      <section id="comments"><p>I, for one, think that this road is far too long and far too expensive!</p></section>
      <footer>&copy; 2020, all rights reserved, by the publisher of this page.</footer></body></html>"""
    wanted = ["A new road", FIRST, f"{SECOND} It opens in 2030 & costs 5 million.", "one", "two"]
    assert main_text(html) == "\n\n".join(wanted)


def test_containers_without_names_are_told_by_their_text():
    html = f"""<body><div>{MENU}</div><div><div><h1>A new road</h1><p>{FIRST}</p><p>{SECOND}</p></div>
      <div><p>{SECOND}</p><p>{FIRST}</p></div></div><div><p><a href="/x">More, more, more: roads, bridges, dams</a></p></div></body>"""
    assert main_text(html) == "\n\n".join(["A new road", FIRST, SECOND, SECOND, FIRST])


def test_short_article_beats_longer_advert():
    html = f'<div class="ad"><p>{FIRST}</p></div><article><h1>Of.</h1><p>Yes.</article><footer>{SECOND}'
    assert main_text(html) == "Of.\n\nYes."


@pytest.mark.parametrize("html", [None, "", " \n", "<html><body></body></html>", "<nav>menu</nav>", "<!-- x", "<p", "<script>x"])
def test_pages_without_text(html):
    assert main_text(html) == ""


def test_broken_markup_and_loose_text():
    assert main_text("just text, no markup") == "just text, no markup"
    assert main_text("a < b, but c > d") == "a < b, but c > d"
    assert main_text('<p title="a > b">x</i></p></div><p>y') == "x\n\ny"
    assert main_text("<p><b>one<br><p>two</b>") == "one\n\ntwo"


@pytest.mark.parametrize("piece", ["<script ", '<p class="', "<div>", "</b>", "<!--", "<a b='\">", "<li><p>", "&amp", "<td>x", "</div", "< "])
def test_time_grows_with_the_length_of_malformed_pages(piece):
    began = time.process_time()
    main_text(piece * 100_000)
    assert time.process_time() - began < 10


def test_table_of_pages(spark):
    rows = [(1, f"<p>{FIRST}</p>", "old"), (1, f"<p>{FIRST}</p>", "old"), (2, None, None), (None, "", "x"), (3, f"<p>{FIRST}</p>" * 20_000, "")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    found = extract_text(pages)
    assert found.columns == ["page_id", "html", "text"]
    lengths = sorted((r["page_id"] or 0, len(r["text"])) for r in found.collect())
    assert lengths == [(0, 0), (1, len(FIRST)), (1, len(FIRST)), (2, 0), (3, 20_000 * (len(FIRST) + 2) - 2)]
    assert extract_text(pages.limit(0)).count() == 0
