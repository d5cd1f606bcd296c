"""Tests for main text extraction on synthetic HTML pages."""

import pytest

from stationwatch.llm.extraction import extract_main_text
from stationwatch.llm.markup import Page
from tests.llm.corpus import PAGES_SCHEMA, table
from tests.support import collect_sorted_rows

ARTICLE_HTML = (
    "<p>The first paragraph tells the story.</p><p>The second one ends it.</p>"
)
ARTICLE_TEXT = "The first paragraph tells the story. The second one ends it."
MENU_HTML = '<a href="/">Home</a> <a href="/news">All the news of the day</a> <a href="/about">About us</a>'


def extract_single_page_text(html: str) -> str:
    page = Page(html)
    return page.text(page.best_container())


@pytest.mark.parametrize(
    "layout",
    [
        "<header><h1>Site</h1></header><nav>{menu}</nav><article><h1>Title</h1>{story}</article><footer>End",
        '<div class="cookieBanner">Cookies!</div><div id="post"><h1>Title</h1><div>{story}</div></div>',
        '<main><h1>Title</h1>{story}<div class="ad-slot">Buy!</div><form><label>Mail</label></form></main>',
        '<article><h1>Title</h1>{story}<section id="comments"><article>{story}{story}</article></section>',
        "<table><tr><td>{menu}<td><h1>Title</h1>{story}<td>Weather</table>",
        '<form><div class="has-sidebar"><div><h1>Title</h1>{story}<ul><li>{menu}</ul></div></div></form>',
        "<article><header><h1>Title</h1><span>By someone</span></header>{story}<aside>See also</aside>",
        '<div><h1>Title</h1><p hidden>No</p><script>x = "</div><p>"</script>{story}<!-- <p>No --></div>',
        "<h1>Title</h1>{story}",
    ],
)
def test_extracts_article_from_each_layout(layout):
    html = f"<!DOCTYPE html><html><head><title>Tab</title></head><body>{layout}"
    assert (
        extract_single_page_text(html.format(menu=MENU_HTML, story=ARTICLE_HTML))
        == f"Title {ARTICLE_TEXT}"
    )


def test_decodes_entities_once_and_splits_words_only_at_block_tags():
    html = '<p title="a > b">Un<b>broken</b>\n\t&amp;lt; &#233;&euro; 1 < 2<br>next<li>item</p>tail'
    assert extract_single_page_text(html) == "Unbroken &lt; é€ 1 < 2 next item tail"


def test_host_consensus_selects_short_article_over_long_comments(spark, any_size):
    def build_page(page_id: int, article: str, comments: str) -> str:
        return f'<div class="c1 item-{page_id}">{article}</div><div class="c2">{comments}</div>'

    misleading_html = build_page(9, "<p>Brief.</p>", ARTICLE_HTML * 3)
    rows = [
        (n, f"http://a.org/{n}", build_page(n, ARTICLE_HTML, "<p>Nice.</p>"))
        for n in range(8)
    ]
    rows += [
        (8, "http://A.org/other", f"<section>{ARTICLE_HTML}</section>"),
        (9, "http://a.org/9", misleading_html),
    ]
    rows += [
        (10 + n, f"http://b{n // 2}.org/", f"<main>{ARTICLE_HTML}</main>")
        for n in range(8)
    ]
    actual = collect_sorted_rows(
        extract_main_text(table(spark, rows, PAGES_SCHEMA)),
        "page_id",
        "text",
        "by_consensus",
    )
    assert extract_single_page_text(misleading_html) != "Brief."
    assert actual == [
        (n, "Brief." if n == 9 else ARTICLE_TEXT, n != 8) for n in range(18)
    ]


def test_handles_edge_case_pages(spark):
    long_text = "wörd " * 200_000
    rows = [
        (None, None, "<div>" * 20_000 + "deep"),
        (1, "u", None),
        (2, "", ""),
        (3, None, "<nav>x<a b='"),
    ]
    rows += [(4, "a://b", f"<p>{long_text}\U0001f600")] * 2
    extracted_df = extract_main_text(table(spark, rows, PAGES_SCHEMA))
    assert collect_sorted_rows(extracted_df, "page_id", "url", "n_chars", "text") == [
        (None, None, 4, "deep"),
        (1, "u", 0, ""),
        (2, "", 0, ""),
        (3, None, 0, ""),
        *[(4, "a://b", len(long_text) + 1, f"{long_text}\U0001f600")] * 2,
    ]
