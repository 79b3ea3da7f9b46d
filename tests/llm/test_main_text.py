"""Main text of pages: made-up layouts, odd markup, and layouts held out of training."""

from __future__ import annotations

import re

import pytest

from meterbook.llm import html_text

PROSE = "This line stands for a paragraph of an article and is long enough to count as one."


def test_article_without_its_surroundings():
    page = f"""<!DOCTYPE html><html><head><title>Title</title><style>p{{}}</style><script>var t="</p>";</script></head>
        <body class="has-sidebar"><nav><ul><li><a href="/">Home</a></ul></nav><div class="cookie-notice">{PROSE}</div>
        <article><h1>Tea &amp; cake</h1><!-- <p>no</p> --><p>One<b>word</b>,  two\n words<br>three.<p>End
        <aside>{PROSE}</aside><form>{PROSE}</form><section class="comments"><p>{PROSE}</p></section></article>
        <footer>&copy; me</footer>"""
    assert html_text.main_text([page], html_text.train()) == ["Tea & cake Oneword, two words three. End"]


@pytest.mark.parametrize("page,text", [
    (None, ""), ("", ""), ("<nav>a</nav>", ""), ("<article>a < b &lt;i&gt; <scr", "a < b <i>"),
    ("<article><a title='>'>x</a> <a title=don't>y</a></article>", "x y"), ("<article><script>never closed", ""),
    ("<ARTICLE><P>Up</P></ARTICLE>", "Up"), ("</div></div><main>in</main></main>", "in"),
])
def test_odd_markup(page, text):
    assert html_text.main_text([page], html_text.train()) == [text]


def test_unfinished_markup_takes_linear_time():
    pages = [part * 100_000 for part in ("<a ", "<!--", '<a b="', "<script>", "<", "&", "</")]
    assert len(html_text.main_text(pages, html_text.train())) == len(pages)


def test_layouts_held_out_of_training():
    layouts, right, total = html_text.LABELLED_LAYOUTS, 0, 0
    for k, layout in enumerate(layouts):
        tree = html_text.train(layouts[:k] + layouts[k + 1 :])
        words = lambda m: " ".join(["main" if m[1] == "+" else "rest"] * int(m[2]))
        page = html_text.cut_blocks(re.sub(r"\{([+-])(\d+)\}", words, layout))
        found = tree.predict(html_text.describe([page]))
        right += sum(bool(f) == block.text.startswith("main") for f, block in zip(found, page))
        total += len(page)
    assert right / total > 0.85


def test_extracts_every_row_and_keeps_other_columns(spark):
    rows = [(1, "u", "<article>one</article>", "old", 5), (1, "u", "<article>one</article>", None, 5), (None, None, None, "", 6)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, text string, kept int")
    found = html_text.extract_text(pages)
    assert found.columns == ["page_id", "url", "kept", "text"]
    assert sorted(map(tuple, found.collect()), key=repr) == [(1, "u", 5, "one"), (1, "u", 5, "one"), (None, None, 6, "")]
    assert html_text.extract_text(pages.limit(0)).collect() == []
    assert html_text.extract_text(pages.select("html")).count() == 3
