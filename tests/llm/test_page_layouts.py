"""Main text of pages in many layouts. All pages are made up for the tests."""

from __future__ import annotations

import time

import pytest

from carecost.llm import page_text

TEXT = "The first paragraph tells the story in a good number of plain words, as articles do."
MORE = "The second paragraph goes on in the same way, with a few more words for the reader."
BODY = f"<h1>Title of it</h1><p>{TEXT}</p><p>{MORE}</p>"
WHOLE = f"Title of it\n{TEXT}\n{MORE}"
MENU = '<nav><a href="/">Home</a> <a href="/b">About us</a></nav>'
REPLY = "Great story, thanks a lot for writing it, I have told all my friends."


def text_of(page: str) -> str:
    return page_text.main_text(page, page_text.START)


@pytest.mark.parametrize("page", [
    f'{MENU}<div class="content-sidebar-wrap"><article>{BODY}</article></div>',
    f'{MENU}<div class="content-sidebar-wrap">{BODY}</div>',
    f'{MENU}<main class="has-sidebar">{BODY}</main>',
    f'{MENU}<div id="no-comments">{BODY}</div>',
    f'{MENU}<div class="sidebar"><main>{BODY}</main></div>',
    f'{MENU}<div class="widget">{BODY}</div><footer>All rights</footer>',
    f'{MENU}<article><div class="article-header"><h1>Title of it</h1></div><p>{TEXT}</p><p>{MORE}</p></article>',
    f'{MENU}<article><header><h1>Title of it</h1></header><p>{TEXT}</p><section id="related-work"><p>{MORE}</p></section></article>',
])
def test_no_label_hides_the_article(page):
    assert text_of(page) == WHOLE


@pytest.mark.parametrize("extra", [
    f'<ol class="comments"><li>{REPLY}<li><p>{REPLY}</p></ol>',
    f'<p class="ad">{REPLY}',
    f'<ul><li class="sponsored">{REPLY}</ul>',
    f'<div class="comment-list"><article class="comment">{REPLY}</article></div>',
    f'<blockquote id="newsletterSignup">{REPLY}</blockquote>',
    f'<section role="search"><p>{REPLY}</p></section>',
    '<form>Your name <button>Send</button></form>',
])
def test_asides_inside_the_article_are_left_out(extra):
    for page in (f"{MENU}<article>{BODY}{extra}</article>", f"<article><h1>Title of it</h1><p>{TEXT}</p>{extra}<p>{MORE}</p></article>"):
        assert text_of(page) == WHOLE


def test_lists_and_tables_keep_their_blocks():
    page = f"<article><p>{TEXT}<ul><li>one<li>two<ul><li>inner</ul><li>three</ul><table><tr><td>a<td>b<tr><th>c</table></article>"
    assert text_of(page).split("\n")[1:] == ["one", "two", "inner", "three", "a", "b", "c"]


@pytest.mark.parametrize("page", ["<div>" * 16_000 + TEXT + "</div>" * 16_000, "<div>a b c " * 16_000 + "</section></p></div>" * 16_000])
def test_deep_nesting_takes_time_in_proportion(page):
    start = time.process_time()
    assert text_of(page)
    assert time.process_time() - start < 3


def test_weights_are_learned_from_marked_pages():
    """Starting from weights that break off at every link, learning finds articles that are full of them."""
    linked = "".join(f"<p>{TEXT} <a href='#{i}'>See the note on this</a>, which says more.</p>" for i in range(4))
    pages = [f"{MENU}<article>{linked}</article><footer>Imprint of the site</footer>"] * 20
    start = {"word": 0.1, "link": -9.0, "aside": -0.01, "<": -3.0}
    wanted = text_of(pages[0])
    learned = page_text.learn_weights(pages, start)

    def run(weights):
        tokens = page_text.parse(pages[0]).tokens
        first, last = page_text.best_run(page_text._scores(tokens, weights))
        return " ".join(" ".join(t.text for t in tokens[first:last] if t.text).split())

    assert len(wanted.split()) > 60
    assert len(run(start).split()) < 20 and len(run(learned).split()) > 0.9 * len(wanted.split())
