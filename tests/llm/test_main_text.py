"""Main text of made-up web pages."""

from __future__ import annotations

import pytest

from quadrant.llm.main_text import extract_main_text, main_text

PROSE = ["The harbour was built of grey stone, and it has stood for two hundred years against the western wind.",
         "Boats come in at dawn, unload their catch, and leave again before the tide turns &amp; the market opens.",
         "Nobody remembers who laid the first block."]
TEXT = " ".join(PROSE).replace("&amp;", "&")


def page(body: str) -> str:
    return f"<!DOCTYPE html><html><head><title>T, t, t</title><style>p{{}}</style></head><body>{body}</body></html>"


paragraphs = "".join(f"<p>{p}</p>\n" for p in PROSE)


@pytest.mark.parametrize("body", [
    f"<nav><a href=/>Home, sweet home</a></nav><article>{paragraphs}</article><footer><p>All rights, reserved</p></footer>",
    f"<div id=page><div class='col'>{paragraphs}</div><div class='comments'>{paragraphs * 3}</div></div>",
    f"<div id=page><div class='col'>{paragraphs}</div><div><p><a href=1>{PROSE[0]}</a><p><a href=2>More, here</a></div></div>",
    f"<article>{paragraphs}<section id=comments><h3>2 replies</h3>{paragraphs}</section></article>",
    f"<article>{paragraphs}<form>{paragraphs}<input></form><script>var t = '</p><p>no</p>'</script></article>",
    f"<article><p><b>{PROSE[0]}<br><p>{PROSE[1]}<p>{PROSE[2]}</article><aside>{paragraphs}</aside>",
    f"<div class=content-with-sidebar>{paragraphs}</div><div class=cookie-notice>{paragraphs}</div>",
    f"<main><div>{paragraphs}</div><div role=alert>{paragraphs}</div><div hidden>{paragraphs}</div></main>",
    f"<div><div>{PROSE[0]}<br>{PROSE[1]}<br><br>{PROSE[2]}</div><ul><li><a href=1>One</a><li><a href=2>Two</a></ul></div>",
    f"<div><!-- <p>no</p> --><div class=ad-slot>Buy!</div>{paragraphs}</div>",
])
def test_article_is_kept_and_the_rest_left_out(body):
    assert main_text(page(body)) == TEXT


def test_siblings_of_the_best_container_are_kept():
    half = f"<p>{PROSE[0]}</p><p>{PROSE[1]}</p>"
    assert main_text(page(f"<div><h2>Stone</h2><div>{half}{half}</div><div>{half}</div><div>ok</div></div>")) == \
        " ".join(["Stone", *[p.replace("&amp;", "&") for p in PROSE[:2] * 3]])


@pytest.mark.parametrize("html, text", [
    ("", ""), ("plain words", "plain words"), ("<p>a<b>b</b> <i>c</i>&nbsp;&eacute;&#33;</p>", "ab c é!"),
    ("<nav><p>Only a menu</p></nav>", ""), ("<a href=1>link</a>", ""), ("</div></p><p>x</b>y</p>", "xy"),
    ("<p>cut off &am", "cut off &am"), ("<p>cut off <a hre", "cut off"), ("<article><p>1 < 2</p></article>", "1 < 2"),
    ("<table><tr><td>one<td>two<tr><td>three</table>", "one two three"),
])
def test_odd_pages(html, text):
    assert main_text(html) == text


def test_deep_and_long_pages():
    assert main_text("<div>" * 20_000 + "<p>deep") == "deep"
    assert main_text("<p>word, " * 100_000) == " ".join(["word,"] * 100_000)


def test_table_of_pages(spark):
    rows = [(1, page(paragraphs), "a"), (1, page(paragraphs), "a"), (2, None, None), (None, "", "b")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    found = extract_main_text(pages)
    assert found.columns == ["page_id", "text"]
    assert sorted(found.collect(), key=str) == sorted([(1, TEXT), (1, TEXT), (2, ""), (None, "")], key=str)
    assert extract_main_text(pages.limit(0)).count() == 0
