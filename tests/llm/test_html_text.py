"""Main text of small pages with known articles."""

from __future__ import annotations

import pytest

from cinelake.llm import html_text

PAGES = [
    (None, ""),
    ("", ""),
    ("plain & simple", "plain & simple"),
    (
        '<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";x(1)</script></head><body><nav><ul><li><a>Menu</a></ul></nav>'
        '<!-- ad --><div class="ad">Buy</div><article><h1>Head &amp; more</h1><p><b>One\n  two<br>three<p>F&uuml;r</p><div class="ad-box">Buy <div>now</div></div>'
        "<p>Last.</p></article><footer>&copy; x</footer>",
        "Head & more\nOne two three\nFür\nLast.",
    ),
    ('<body><p>A long enough article text here.</p><p>x</p><div id="comments"><p>First!</p></div></body>', "A long enough article text here.\nx"),
    ("<main><p>a</p></main><p>outside</p>", "a"),
    ("<p>cut <b", "cut"),
    ("<p>1 < 2</p><table><tr><td>a</td><td>b</td></tr></table>", "1 < 2\na\nb"),
    ("<header>Site</header><article><header><h1>Title</h1></header><p>Text</p></article><form>f<input></form>", "Title\nText"),
    ("<nav>only a menu</nav>", ""),
    ('<p>One long text.</p><div style="overflow:hidden"><p>Two</p></div><a href="/hidden-gems">Three</a><p data-id="ad">Four</p>', "One long text.\nTwo\nThree\nFour"),
    ('<div class="content has-sidebar"><article><p>Text</p></article><div class="sidebar">Menu</div></div>', "Text"),
    ('<form id="share"><p>Nearly all of the text of this page.</p></form><p>End</p>', "Nearly all of the text of this page.\nEnd"),
    ('<p>A long text of many words.</p><p class="notice">Buy<p>Goes on</p>', "A long text of many words.\nGoes on"),
    ("<p>" + "Long text. " * 50 + "</p><form>Mail</form><p>A short end.</p>", ("Long text. " * 50).strip() + "\nA short end."),
    ("<p>Up</p><nav>Menu</nav><p>" + "Long text. " * 50 + "</p>", "Up\n" + ("Long text. " * 50).strip()),
    ("<p>First.</p><div class=ad>Buy</div><p>" + "x" * 26_000 + "</p><div class=ad>Buy</div><p>A closing sentence.</p>", "First.\n" + "x" * 26_000 + "\nA closing sentence."),
    # Comments go, however long they are and whatever elements they are made of.
    ('<div class="post"><p>Short story.</p></div><div id="comments"><p>' + "I think so too. " * 50 + "</p></div>", "Short story."),
    ('<article><p>Story</p></article><section class="comments-area"><article class="comment"><p>' + "Mine is longer. " * 9 + "</p></article></section>", "Story"),
    ('<article><p>Story</p><ol class="comment-list"><li><article id="comment-7"><p>Me too</p></article></ol></article>', "Story"),
    ('<div class="content comments-open"><p>Story</p></div>', "Story"),
    ('<main class="with-comments"><p>Story</p></main>', "Story"),
    # Headings of the article are not site headers.
    ('<article><h2 class="section-header">Part</h2><p>Text</p></article>', "Part\nText"),
    ('<div class="article-header"><h1>Title</h1></div><p>Text of it</p><div class="page-footer">Imprint</div>', "Title\nText of it"),
    # An article element may be a teaser for another page.
    ("<div><p>" + "The main text is long. " * 9 + "</p><p>More</p></div><article><p>Read on</p></article>", ("The main text is long. " * 9).strip() + "\nMore"),
    # Lists of links before and after the text are menus, even if no markup says so; links among the text are not.
    (
        "<ul>" + "<li><a href=/x>Menu</a>" * 4 + "</ul><h1><a href=/>Title</a></h1><p>Text</p>" + "<p><a href=/y>Source</a></p>" * 4 + "<p>End</p>" + "<div><a href=/z>About</a></div>" * 3,
        "Title\nText\n" + "Source\n" * 4 + "End",
    ),
    ("<p><a href=/x>One</a></p><p>Text</p><p><a href=/y>Two</a></p><p><a href=/y>Three</a></p>", "One\nText\nTwo\nThree"),
    ("<p><a href=/x>One</a></p>" * 4, "One\nOne\nOne\nOne"),
    # Quotes count only after an equals sign, as in browsers.
    ('<p class="a"">One</p><p title=don\'t>Two</p><p>It\'s "three"</p>', 'One\nTwo\nIt\'s "three"'),
    ('<p title="a > b">One</p><p "x">Two</p><p title = \'"\'>Three</p>', "One\nTwo\nThree"),
]


@pytest.mark.parametrize(("page", "text"), PAGES)
def test_main_text(page, text):
    assert html_text.main_text(page or "") == text


def test_long_page_and_columns(spark):
    page = "<article>" + "<p>word</p>" * 30_000 + "</article>"
    df = spark.createDataFrame([(1, page, "own"), (2, None, "own")], "page_id long, html string, text string")
    rows = {r.page_id: (r.text, r.text_.count("\n"), r.n_chars) for r in html_text.extract(df).collect()}
    assert rows == {1: ("own", 29_999, 149_999), 2: ("own", 0, 0)}
    assert html_text.extract(df.limit(0)).collect() == []
