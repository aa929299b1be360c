import itertools
import random

import pytest

from nimbus.llm.html_text import extract_text, main_text, minimum_cut

# The pages below are made up for the tests.
LONG = "The quick fox, who had slept all day, walked over the hill and looked for its friends."
PAGE = f"""<!DOCTYPE html><html><head><title>T</title><script>var a = "<p>no</p>";</script><style>p{{}}</style></head>
<body class="no-sidebar"><header><a href="/">Site</a> News of the day, every day.</header>
<nav><ul><li><a href="/a">Home</a></li><li><a href="/b">About us</a></li></ul></nav>
<div class="cookie-notice">We use cookies to make this site better for you. Please accept them.</div>
<article><header><h1>Fox &amp; hill</h1></header><p>{LONG}<p><b>Short.</b><br>Next&nbsp;line
  <i>here</i></p><div class='ad'>Buy this wonderful thing now, it is cheap and good.</div><p>A &lt; B &#233;</p><ul><li>One item<li>Two</ul>
<section id="comments"><p>{LONG} I think so too!</p></section></article>
<aside><p>{LONG}</p></aside><form>Mail <input type=text><select><option>x</select></form><footer>&copy; 2020 Site. All rights reserved.</footer></body></html>"""


def test_article_without_boilerplate():
    assert main_text(PAGE).split("\n") == ["Fox & hill", LONG, "Short. Next line here", "A < B é", "One item", "Two"]


def test_page_without_landmarks():
    menu = "".join(f'<div><a href="/{k}">Link {k}</a></div>' for k in range(5))
    assert main_text(f"<div>{menu}</div><div><h2>Title</h2><p>{LONG}</p><p>{LONG}</p></div>").split("\n") == ["Title", LONG, LONG]


@pytest.mark.parametrize("part", [
    '<h2 id="search-results">Results</h2><p>{}</p>', '<section id="related-work"><h2>Results</h2><p>{}</p></section>',
    '<section id="related-work"><div class="related-list"><h2>Results</h2><p>{}</p></div></section>', '<section id="cookies"><h2>Results</h2><p>{}</p></section>',
])
@pytest.mark.parametrize("wrapper", ["", "has-sidebar", "page layout-sidebar"])
def test_hints_do_not_outweigh_an_article(part, wrapper):
    links = '<div class="related-stories"><ul><li><a href="/a">Another fox story</a></li></ul></div><div class="comments-area"><p>' + LONG + " Yes!</p></div>"
    page = f'<div class="{wrapper}"><nav><a href="/">Home</a></nav><article><h1>Fox</h1><p>{LONG}</p>{part.format(LONG)}{links}</article></div>'
    assert main_text(page).split("\n") == ["Fox", LONG, "Results", LONG]


def test_formulas_are_text():
    formula = "<math><mrow><mi>E</mi><mo>=</mo><mi>m</mi><msup><mi>c</mi><mn>2</mn></msup></mrow></math>"
    table = "<math><mtable><mtr><mtd><mn>1</mn></mtd><mtd><mn>2</mn></mtd></mtr></mtable></math>"
    assert main_text(f"<article><p>{LONG} So {formula} holds, with {table}.</p></article>") == f"{LONG} So E=mc2 holds, with 1 2 ."


@pytest.mark.parametrize("page", [None, "", " ", "<", "<p", "<!-- open", "<script>x", "</p></p>", "<p>" * 3000, "<a b='" * 50, "&#xFFFFFFFF; &am"])
def test_broken_pages(page):
    assert isinstance(main_text(page), str)


def test_cut_is_the_cheapest_labelling():
    rng = random.Random(3)
    for _ in range(60):
        n = rng.randrange(1, 8)
        scores = [rng.uniform(-3, 3) for _ in range(n)]
        edges = [(a, b, rng.uniform(0, 2)) for a, b in itertools.combinations(range(n), 2) if rng.random() < 0.5]

        def cost(kept):
            return sum(abs(s) for s, k in zip(scores, kept) if (s > 0) != k) + sum(c for a, b, c in edges if kept[a] != kept[b])

        assert cost(minimum_cut(scores, edges)) == pytest.approx(min(map(cost, itertools.product([True, False], repeat=n))))


def test_very_long_and_deep_page():
    """Time grows with the page, not with its square: this one would take minutes."""
    texts = [f"{k} {LONG}" if k % 3 else str(k) for k in range(40_000)]
    page = "<div>" * len(texts) + "".join(f"<p>{t}</p></div>" for t in texts)
    assert main_text(page).split("\n") == [t for t in texts if LONG in t]


def test_every_page_has_a_row(spark):
    pages = spark.createDataFrame([(1, "u", PAGE, 5), (2, None, None, 6), (None, "v", "", 7)], "page_id long, url string, html string, text int")
    got = {r.page_id: r.text for r in extract_text(pages).collect()}
    assert got[2] == got[None] == "" and got[1].startswith("Fox")
    assert extract_text(pages.where("false")).count() == 0
