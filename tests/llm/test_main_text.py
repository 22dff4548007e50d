import html
import random
import re
import time
from itertools import product

import pyarrow.parquet as pq
import pytest

from panelspark.llm.main_text import cheapest_labels, extract, labels, main_text

LONG = "This is a sentence of the story that goes on for a while, with commas and a full stop."
PAGE = f"""<html><head><title>T</title><script>var a = "</p>"; if (1 < 2) b();</script></head><body>
<div class="cookie-notice"><p>{LONG} We use cookies.</p><button>OK</button></div>
<header><a href="/">Site</a><nav><ul><li><a href=x>One</a><li><a href=y>Two</a></ul></nav></header>
<main><article><header><h1>Head &amp; line</h1></header><p>First&nbsp;line<br>goes   <b>on</b> &#233;. {LONG}<p>Short.</p>
<div class="ad-slot">{LONG} Buy now.</div><blockquote>A &lt;quote&gt; x &lt; y.</blockquote>
<ul><li>Point one</li><li>Point <a href="z">two</a></li></ul>
<form><label>Mail</label><input type=text></form></article>
<section id="comments"><h2>Comments</h2><p>{LONG} I disagree.</p></section></main>
<aside><p>{LONG} Related.</p></aside><footer>&copy; 2024 {LONG}</footer></body></html>"""


def test_article_without_the_rest():
    assert main_text(PAGE).split("\n\n") == [
        "Head & line", f"First line goes on é. {LONG}", "Short.", "A <quote> x < y.", "Point one", "Point two"]


def test_page_without_semantic_elements():
    page = f"""<div id="top"><div><a href=a>Home</a> <a href=b>News</a> <a href=c>Sport</a></div></div>
    <div><h1>Title</h1><p>{LONG} {LONG}</p><p>Yes.</p><p>{LONG}</p></div><div class="footer">{LONG}</div>"""
    assert main_text(page).split("\n\n") == ["Title", f"{LONG} {LONG}", "Yes.", LONG]


def test_sections_named_after_their_headings_stay():
    names = ["related-work", "navigation", "notices", "cookie-handling"]
    sections = "".join(f'<section id="{n}"><h2>About {n}</h2><p>{LONG} {n}</p></section>' for n in names)
    want = [x for n in names for x in (f"About {n}", f"{LONG} {n}")]
    comments = f'<section id="comments-section"><p>{LONG} I disagree.</p></section>'
    for start, end in (("<article>", "</article>"), ('<div class="body" role="main">', "</div>")):
        assert main_text(f"<body>{start}{sections}{comments}{end}</body>").split("\n\n") == want
    assert main_text(f"<body>{sections.replace('<section', '<section class=level1')}</body>").split("\n\n") == want
    slugs = "".join(f'<h2 id="{n}">About {n}</h2><p>{LONG} {n}</p>' for n in names)
    assert main_text(f"<body><article>{slugs}</article></body>").split("\n\n") == want


def test_formulas_stay_without_their_source():
    formula = "<math><semantics><mrow><mi>x</mi><mo>=</mo><mn>2</mn></mrow><annotation encoding='tex'>x = {2}</annotation></semantics></math>"
    assert main_text(f"<article><p>{LONG} So {formula} holds.</p></article>") == f"{LONG} So x=2 holds."


def test_supplied_articles_come_back_whole(data_root):
    for page in pq.read_table(str(data_root / "sf0.001" / "pages.parquet"))["html"].to_pylist():
        article = page.split("<article>")[1].split("</article>")[0]
        words = html.unescape(re.sub("<[^>]+>", " ", article)).split()
        assert main_text(page).split() == words


def test_cut_is_the_cheapest_labelling():
    rng = random.Random(1)
    for _ in range(60):
        n = rng.randint(1, 6)
        a, b = [rng.randint(0, 9) for _ in range(n)], [rng.randint(0, 9) for _ in range(n)]
        edges = {(i, j): rng.randint(0, 5) for i in range(n) for j in range(i + 1, n) if rng.random() < 0.6}
        price = lambda keep: (sum(b[i] if keep[i] else a[i] for i in range(n)) + sum(w for (i, j), w in edges.items() if keep[i] != keep[j]))
        best = min(map(price, product([True, False], repeat=n)))
        assert price(cheapest_labels(a, b, edges)) == best
        a, b = [max(0, x - y) for x, y in zip(a, b)], [max(0, y - x) for x, y in zip(a, b)]
        assert price(labels([x - y for x, y in zip(a, b)], edges)) == min(map(price, product([True, False], repeat=n)))


WRAPPERS = [('<div class="content-sidebar-wrap">', "</div>"), ('<div class="has-sidebar">', "</div>"), ('<div class="container no-sidebar">', "</div>"),
            ('<div class="overflow-hidden">', "</div>"), ('<form id="page-form" action="/">', "</form>"), ('<div id="main-widget" role="form">', "</div>")]


@pytest.mark.parametrize("start, end", WRAPPERS)
def test_names_of_wrappers_do_not_count_against_the_article(start, end):
    paragraphs = [f"{i}. {LONG * 8}" for i in range(12)] + ["Short one", "Yes."]
    body = "".join(f"<p>{p}</p>" for p in paragraphs)
    rest = (f'<div class="sidebar"><article><a href=x>Other</a><p>{LONG} More.</p></article></div>'
            f'<section id="comments">{"".join(f"<p>{LONG} No {i}.</p>" for i in range(40))}</section>')
    menu = "<nav><a href=a>Home</a> <a href=b>News</a></nav>"
    for page in (f"{start}{menu}<article>{body}</article>{rest}{end}", f"{start}{menu}<main><article>{body}</article></main>{rest}{end}",
                 f"<main>{start}{menu}<article>{body}</article>{rest}{end}</main>", f"{start}{menu}<div>{body}</div>{end}"):
        assert main_text(f"<body>{page}<footer>{LONG}</footer></body>").split("\n\n") == paragraphs


def test_pages_of_many_blocks_take_seconds():
    rng = random.Random(2)
    rows = "".join(rng.choice(["<p>Short</p>", f"<div><p>{LONG}</p></div>", "<li><a href=x>Link text here</a>", "<h2>Head</h2>"]) for _ in range(80_000))
    start = time.monotonic()
    assert main_text(f"<body><div>{rows}</div></body>")
    assert time.monotonic() - start < 30


def test_rows(spark):
    pages = ["", None, "plain text only, without any markup at all.", "<", "<p", "<p>a<", "<div " + "x" * 50_000, "<p>" + LONG * 2_000,
             "<div>" * 3_000 + LONG, "<!-- open", PAGE]
    rows = [(i, None, h, "t") for i, h in enumerate(pages)] + [(None, "u", PAGE, "t"), (0, "u", PAGE, "t")]
    df = spark.createDataFrame(rows, "page_id bigint, url string, html string, text string")
    got = extract(df).collect()
    assert len(got) == len(rows) and all(r.n_chars == len(r.text) for r in got)
    assert {r.text for r in got if r.page_id == 1} == {""}
    assert extract(df.limit(0)).count() == 0
