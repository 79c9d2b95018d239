"""Tests for main-text extraction on held-out and hand-written pages. All pages are synthetic."""

import pytest

from recfunnel.llm.extraction import MainTextModel, extract_main_text
from recfunnel.llm.kernels.html_blocks import parse_text_blocks
from recfunnel.llm.page_examples import generate_page_examples
from tests.llm.rows import with_conflicting_columns
from tests.support import collect_sorted_rows

PAGES_SCHEMA = "page_id long, url string, html string"

FIRST_PARAGRAPH = "The river rose for three days, and by the fourth the lower town had moved its boats into the market square."
SECOND_PARAGRAPH = "Nobody was hurt. The council will meet next week to decide whether the old dam is worth repairing at all."
ARTICLE_HTML = f"<h1>High water</h1><p>{FIRST_PARAGRAPH}</p><h2>What next</h2><p>{SECOND_PARAGRAPH}</p>"
NAV_LINKS_HTML = '<ul><li><a href="/">Home</a><li><a href="/n">News</a><li><a href="/s">Sport</a></ul>'
COMMENT_HTML = "<p>I have lived here all my life, and I have never seen anything like it, not even in the great storm.</p>"

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1><nav>{NAV_LINKS_HTML}</nav></header><main><article>{ARTICLE_HTML}</article>"
    f'<section id="comments"><article>{COMMENT_HTML * 9}</article></section></main><aside>{COMMENT_HTML}</aside><footer>x</footer>',
    "named": f'<body class="has-sidebar"><div id="topMenu">{NAV_LINKS_HTML}</div><div class="cookie-bar">{COMMENT_HTML}</div>'
    f'<div class="post-body">{ARTICLE_HTML}<div class="share">Tell a friend.</div></div><div class="sidebar">{COMMENT_HTML}</div>',
    "opaque": f'<div class="x1">{NAV_LINKS_HTML}</div><div class="x2">{ARTICLE_HTML}</div><div class="x3">&copy; The Paper</div>',
    "opaque comments": f"<div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div>"
    f"<div><h3>3 comments</h3>{f'<div><b>ann</b>{COMMENT_HTML}<a href=#>Reply</a></div>' * 3}</div>",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}</tr><tr><td>&copy; The Paper. All rights reserved.</table>",
    "one form": f"<form><nav>{NAV_LINKS_HTML}</nav><div>{ARTICLE_HTML}</div><label>Search</label><button>Go</button></form>",
    "flat": f"<body><nav>{NAV_LINKS_HTML}</nav>{ARTICLE_HTML}<footer>{COMMENT_HTML}</footer></body>",
    "state classes": f'<div class="with-sidebar"><article class="tag-social comments-open">{ARTICLE_HTML}</article></div>',
    "inline advert": f'<article>{ARTICLE_HTML} <ins class="adsbygoogle">Buy <b>our</b> boats today.</ins></article>',
    "long opaque comments": f"<div><div>{ARTICLE_HTML}</div><div><h3>Comments</h3>{f'<div>{COMMENT_HTML}</div>' * 30}</div></div>",
    "fragment": ARTICLE_HTML,
}


@pytest.fixture(scope="module")
def model(spark):
    return MainTextModel.fit(generate_page_examples(spark))


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a <b>b</b>c\n\t&amp;lt; &#233;&nbsp;d<br>e<P>f", ["a bc &lt; é d e", "f"]),
        (
            '<title>t</title><script>var a="</p>x";</script><style>p{}</style><!-- <p>c -->a',
            ["a"],
        ),
        (
            '<div title="a>b">1 < 2</div></div></p><ul><li>x<li>y</ul>',
            ["1 < 2", "x", "y"],
        ),
        (
            '<p hidden>a</p><div style="display: none"><p>b</div><p class="not hidden yet">c',
            ["c"],
        ),
        ("<p>a <span hidden>b</span><svg><path/></svg>c</p>", ["a c"]),
        ("<div>a<p>b</p>c<hr>d</div><script>never closed", ["a", "b", "c", "d"]),
        (
            "<div>" * 50_000 + "deep" + "</span></li>" * 50_000 + "<a " * 50_000,
            ["deep"],
        ),
    ],
    ids=range(7),
)
def test_parses_text_blocks(html, blocks):
    assert [block.text for block in parse_text_blocks(html)[0]] == blocks


def test_accuracy_on_held_out_pages(spark, model):
    pages = (
        generate_page_examples(spark, 300, seed=1)
        .select("text", model.main_text("html").alias("found"))
        .collect()
    )
    assert sum(page.text == page.found for page in pages) >= 0.9 * len(pages)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_hand_written_layouts(model, layout):
    assert model.extract([LAYOUTS[layout]]) == [
        f"High water\n\n{FIRST_PARAGRAPH}\n\nWhat next\n\n{SECOND_PARAGRAPH}"
    ]


def test_handles_edge_case_rows(spark, model):
    long_text = "\n\n".join([FIRST_PARAGRAPH + " 🙂"] * 5000)
    rows = [
        (None, None, None),
        (1, "u", ""),
        (1, "u", ""),
        (2, "u", f"<nav>{NAV_LINKS_HTML}</nav>"),
    ]
    rows.append((3, None, "<article><p>" + long_text.replace("\n\n", "<p>")))
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, PAGES_SCHEMA)
    ).withColumnRenamed("term", "text")
    expected = [
        *[(*row[:2], "", 0) for row in rows[:4]],
        (3, None, long_text, len(long_text)),
    ]
    assert collect_sorted_rows(extract_main_text(pages_df, model)) == expected
    assert extract_main_text(pages_df.limit(0), model).count() == 0


@pytest.mark.parametrize("rows", [[], [(None, None)]])
def test_model_without_training_data_returns_empty_text(spark, rows):
    assert MainTextModel.fit(
        spark.createDataFrame(rows, "html string, text string")
    ).extract([ARTICLE_HTML]) == [""]
