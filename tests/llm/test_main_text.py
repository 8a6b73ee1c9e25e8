"""Articles come out of pages of several layouts. All pages are made up for the tests."""

from __future__ import annotations

import random

import pytest

from postweir.llm.main_text import BlockThresholds, extract_main_text
from tests.llm.corpus import generate_prose, table, with_conflicting_columns

FIRST = generate_prose(1, 60)
SECOND = generate_prose(2, 60)
OTHER = generate_prose(3, 60)
LINKS = "<ul>" + '<li><a href="/x">Another page</a>' * 4 + "</ul>"
BODY = f"<p>{FIRST}</p><p>Short.</p><h2>Part</h2><ul><li>One<li>Two</ul><p>{SECOND}<p>The end."
ARTICLE = "\n".join(
    ["Title", FIRST, "Short.", "Part", "One", "Two", SECOND, "The end."]
)
LAYOUTS = {
    "elements": f"""<header><h1>Site</h1></header><nav>{LINKS}</nav><div>{OTHER}</div>
        <main><article><header><h1>Title</h1></header>{BODY}<aside>{OTHER}</aside>
        <div><h3>More</h3>{LINKS}</div></article>
        <section id="comments"><article><p>{OTHER}</p></article></section></main>
        <form><p>{OTHER}</p><button>Send</button></form><footer>{OTHER}</footer>""",
    "class names": f"""<body class="has-sidebar"><div class="cookieNotice"><p>{OTHER}</p></div>
        <div id="content"><h1>Title</h1><div class="post-body tag-social">{BODY}
        <div class="ad-slot">Buy this</div></div><div class="comment"><p>{OTHER}</p></div></div>
        <div class="sidebar"><p>{OTHER}</p></div>""",
    "no hints": f"""<body><div>{LINKS}</div><div>Log in</div><div><h1>Title</h1>{BODY}</div>
        <div>{"cheap shoes " * 30}</div><div>All rights reserved</div>""",
    "table": f"""<table><tr><td>{LINKS}<td><h1>Title</h1>{BODY}<tr><td>Imprint</table>""",
    "flat": f"""<body>{LINKS}<div>Log in</div><h1>Title</h1>{BODY}<div>Imprint</div>{LINKS}""",
    "wrapped in a form": f"""<form>{LINKS}<main><h1>Title</h1>{BODY}</main>Imprint</form>""",
}
main_text = BlockThresholds().main_text


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert main_text(LAYOUTS[layout]) == ARTICLE


def test_short_blocks_are_classified_by_adjacent_blocks():
    content = f"<div>{FIRST}</div>"
    short = "<div>Read on</div>"
    assert main_text(content + short + content) == f"{FIRST}\nRead on\n{FIRST}"
    assert main_text(content + LINKS + short + LINKS) == FIRST


def test_long_blocks_are_classified_by_stop_word_and_link_density():
    keywords = "shoes boots sandals " * 20
    link = f'<a href="/x">{SECOND}</a>'
    assert (
        main_text("".join(f"<div>{text}</div>" for text in (keywords, FIRST, link)))
        == FIRST
    )


@pytest.mark.parametrize(
    ("inner", "text"),
    [
        (
            "<p> a&amp;b \n &lt;p&gt; &#233;&#xE9;&eacute; &amp;amp; ",
            "a&b <p> ééé &amp;",
        ),
        ("<p>un<b>bro</b>ken<br>line<br> <br>next", "unbroken line\nnext"),
        ('<p>a<script>x="</p>"</script><!-- <p>no --><style>p{}</style>b', "ab"),
        ('<p>see <a href="/x">it</a> here<span hidden>no</span>', "see it here"),
        ("<p><b>open<p>still</b> on<p>cut <a href='", "open\nstill on\ncut"),
        ("<p>a<![if x]>b &#" + "9" * 5000 + ";", "ab \N{REPLACEMENT CHARACTER}"),
    ],
    ids=["references", "breaks", "scripts", "inline", "broken", "hostile"],
)
def test_html_parsing_matches_browser_behaviour(inner, text):
    assert main_text(f"<title>No</title><article>{inner}") == text


def test_handles_fuzzed_html():
    rng = random.Random(0)
    tags = "p div a b li td tr h1 article nav script svg br form span".split()
    fragments = [f"<{slash}{tag}>" for tag in tags for slash in ("", "/")]
    fragments += [
        '<a href="x">',
        '<span class="ad">',
        "<",
        "&",
        "<!--",
        "-->",
        "<![",
        "word ",
        FIRST,
    ]
    for _ in range(3000):
        lines = main_text("".join(rng.choices(fragments, k=25))).splitlines()
        assert all(line and line == " ".join(line.split()) for line in lines)


def test_handles_edge_case_pages(spark):
    large_case = ("<div>" * 20_000 + f"<p>{FIRST}" * 3000, "\n".join([FIRST] * 3000))
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{FIRST}</nav>", ""),
        ("plain", "plain"),
        large_case,
        large_case,
    ]
    pages = spark.createDataFrame(
        table("pages", [(None, None, html) for html, _ in cases])
    )
    result_df = extract_main_text(
        with_conflicting_columns(pages).withColumn("text", pages.url)
    )
    assert [row.text for row in result_df.collect()] == [text for _, text in cases]
