"""Main text of web pages, and the minimum cut against all labellings. All pages are made up for these tests."""

import random
from itertools import product

import pytest

from ledgerflow.llm import main_text as M

SCHEMA = "page_id long, url string, html string, text int"

STORY = "The bridge was closed for nine weeks, and nobody in the town could say when it would open again."
BLOG = f"""<!DOCTYPE html><html><head><title>Site</title><style>p {{}}</style></head><body class="has-sidebar comments-open">
<header class="site-header"><h1>My Site</h1><nav><a href="/">Home</a></nav></header>
<div class="cookie-notice"><p>We use cookies to make this site work, and for nothing else at all.</p></div>
<form id="wholePage"><main><article class="post"><header class="entry-header"><h1>Bridge &amp; town</h1></header>
<div class="entry-content"><p>{STORY}<p>Short&nbsp;one.</p><div class="ad-box">Buy a much better bridge from us today, it is cheap.</div>
<script>document.write("<p>no</p>")</script><table><tr><td>1<td>2</table><ul><li>first<li><a href="x">second</a></ul>one<br>two<b>!</b></div>
<footer>Filed under bridges.</footer></article>
<section id="comments"><article><p>I have waited for this bridge since last year and I am very angry about it.</p></article></section></main></form>
<aside><p>Read this other long story about a tunnel that was never built, and why.</p></aside><footer>&copy; 2020</footer></body></html>"""
PLAIN = f"""<div>Welcome</div><ul><li><a href=a>News</a><li><a href=b>World</a></ul>
<div><h2>Bridge</h2><div>By a writer</div><p>{STORY}<p>Then.<p>{STORY} It did open in the end.</div>
<div><a href=1>One</a> <a href=2>Two</a></div>"""


def test_markup_that_states_roles():
    assert M.main_text(BLOG) == f"Bridge & town {STORY} Short one. 1 2 first second one two!"


def test_neighbours_decide_where_nothing_is_stated():
    assert M.main_text(PLAIN) == f"Bridge By a writer {STORY} Then. {STORY} It did open in the end."


@pytest.mark.parametrize("html", [None, "", "  ", "<", "<!-- open", "<p", "<script>x", "</p></div>", "<a href='", '<article><p title="x>y</p></article>'])
def test_broken_pages(html):
    assert M.main_text(html) in ("", "y")


def test_long_broken_pages_end():
    for part in ("<!--", "<a <", "<b>x</i>", "<div>", "<p>a <b>", '<i ">" \'', "<td>x", "&amp;"):
        M.main_text(part * 20_000)


def test_minimum_cut_equals_cheapest_labelling():
    rng = random.Random(1)
    for _ in range(150):
        n = rng.randint(1, 8)
        costs = [rng.uniform(-3, 3) for _ in range(n)]
        ties = [(*sorted(rng.sample(range(n), 2)), rng.uniform(0, 2)) for _ in range(rng.randint(0, 12))] if n > 1 else []
        price = lambda kept: sum(max(c, 0) if not k else max(-c, 0) for c, k in zip(costs, kept)) + sum(t for a, b, t in ties if kept[a] != kept[b])
        assert price(M.minimum_cut(costs, ties)) == pytest.approx(min(map(price, product([True, False], repeat=n))))


def test_table_of_pages(spark):
    rows = [(i, f"u{i}", BLOG, 0) for i in range(30)] + [(90, None, None, None), (91, "u", "", 0), (92, "u", PLAIN, 0)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = {r.page_id: r for r in M.extract_main_text(df).collect()}
    weights = M.train_weights(df)
    assert got[3].text == M.main_text(BLOG) and got[92].text == M.main_text(PLAIN, weights)
    assert got[3].n_chars == len(got[3].text) and tuple(got[90]) == (90, None, "", 0) and got[91].text == ""
    assert weights != M.PRIOR and weights == M.train_weights(df.repartition(2))
    assert M.train_weights(df.where("page_id = 92")) == M.PRIOR
    assert M.extract_main_text(df.limit(0)).count() == 0
