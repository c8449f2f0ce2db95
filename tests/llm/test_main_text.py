"""Tests for main text extraction on synthetic HTML pages with various layouts."""

import pytest

from sleetmart.llm.main_text import extract_content_blocks, extract_main_text
from sleetmart.operators.checkpoints import create_small_dataframe

FIRST_PARAGRAPH = "The council met on Monday, and after a long debate, it approved the bridge. Work begins in May, it says."
SECOND_PARAGRAPH = "Residents, who had waited for years, welcomed the news; some, however, fear the noise. Others shrugged."
ARTICLE_HTML = f"<h1>New bridge</h1><p>{FIRST_PARAGRAPH}</p><h2>Views</h2><p>{SECOND_PARAGRAPH}</p><ul><li>Steel<li>Stone</ul><p>Yes.</p>"
BLOCKS = [
    "New bridge",
    FIRST_PARAGRAPH,
    "Views",
    SECOND_PARAGRAPH,
    "Steel",
    "Stone",
    "Yes.",
]
MENU_HTML = "".join(
    f'<li><a href="/{name}">{name}</a></li>' for name in ("Home", "News", "Sport")
)
COMMENT_HTML = (
    f"<p>{'I think, as ever, that this is wrong, costly, and late. ' * 8}</p>"
)
POST_HTML = f"<cite>Ann, 3 May</cite>{COMMENT_HTML}"

LAYOUTS = {
    "semantic": f"""<title>Site</title><header><h1>Site</h1><nav><ul>{MENU_HTML}</ul></nav></header><main><article>{ARTICLE_HTML}
        <footer>Filed under roads.</footer></article><section id="comments"><article>{COMMENT_HTML}</article></section>
        </main><aside>{COMMENT_HTML}</aside><form>{COMMENT_HTML}<button>Send</button></form><footer>All rights reserved.""",
    "classes": f"""<body class="sidebar"><div class="page has-sidebar"><div class="cookieNotice">{COMMENT_HTML}</div>
        <div class="post">{ARTICLE_HTML}<div class="ad-slot">Buy, and save.</div></div><div id="sidebar">{COMMENT_HTML}</div>""",
    "nameless boxes": f"""<div><ul>{MENU_HTML}</ul></div><div><p>We use cookies.</p></div><div><div>{ARTICLE_HTML}</div>
        <div><p>About us</p></div></div><div><p>Copyright 2020.</p></div>""",
    "meaningless classes": f"""<div class="c1"><div class="c2">{ARTICLE_HTML}<div class="c3">Buy now!</div></div>
        <div class="c4">{f'<div class="c5"><p>{SECOND_PARAGRAPH} {FIRST_PARAGRAPH}</p></div>' * 3}</div></div>""",
    "table": f"<table><tr><td><ul>{MENU_HTML}</ul><td>{ARTICLE_HTML}<tr><td>Contact the editor</table>",
    "page inside a form": f"<form><div class='nav'>Home</div><main>{ARTICLE_HTML}</main><div>Sign in, please.</div></form>",
    "menu left open": f"<nav><ul>{MENU_HTML}</ul><article>{ARTICLE_HTML}<aside>{COMMENT_HTML}</aside></article>",
    "bare": ARTICLE_HTML,
    "wrapper named after its sidebar": f"""<div class="layout sidebar-right"><div class="content">{ARTICLE_HTML}</div>
        <div class="sidebar">{COMMENT_HTML}</div></div><div>Contact us</div>""",
    "post named after its comments": f"<div class='post comments-open'>{ARTICLE_HTML}</div><div>Site by someone</div>",
    "boxes inside a form": f"<form><div id='menu'>Home</div><div>{ARTICLE_HTML}</div><div id='footer'>Write, or call.</div>",
    "site name in a header": f"<div class='header'><h1>Site</h1>{COMMENT_HTML}</div><div class='with nav'>{ARTICLE_HTML}</div>",
    "roles": f"<div class='nav'><div role='main'><div role='article'>{ARTICLE_HTML}</div><div>{COMMENT_HTML}</div></div></div>",
    "comments as inner articles": f"<article>{ARTICLE_HTML}<section>{f'<article>{COMMENT_HTML}</article>' * 2}</section></article>",
    "comments as further articles": f"<main><article>{ARTICLE_HTML}</article>{f'<article>{COMMENT_HTML}</article>' * 20}</main>",
    "comments under a heading": f"<div>{ARTICLE_HTML}<div><h3>Comments (2)</h3><div>{COMMENT_HTML * 2}</div></div></div>",
    "long thread of boxes": f"<div class='a'>{ARTICLE_HTML}</div><div class='b'>{f'<div class=c>{POST_HTML}</div>' * 50}</div>",
    "long thread of nameless boxes": f"<div><div>{ARTICLE_HTML}</div><div>{f'<div>{POST_HTML}</div>' * 50}</div></div>",
    "long thread as a list": f"<div><div>{ARTICLE_HTML}</div><ol>{f'<li>{POST_HTML}</li>' * 50}</ol></div>",
    "inline prompts": f"<article>{ARTICLE_HTML}<span class='share'>Share this</span><video>Cannot play.</video></article>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_content(layout):
    assert extract_content_blocks(LAYOUTS[layout]) == BLOCKS


@pytest.mark.parametrize(
    "frame",
    [
        "<article><header>{}</header><div>{}</div></article>",
        "<div class='entry-header'>{}<p>By the editor</div><div class='entry-content'>{}</div>",
        "<div>{}<div>{}</div></div>",
        "<main><header>{}</header>{}</main>",
        "<div class='post'><header>{}</header>{}</div>",
    ],
)
def test_keeps_headline_outside_paragraph_container(frame):
    assert extract_content_blocks(
        frame.format("<h1>Title</h1>", f"<p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}")
    ) == ["Title", FIRST_PARAGRAPH, SECOND_PARAGRAPH]


@pytest.mark.parametrize(
    "frame",
    [
        "<article><header><h1><a href='/self'>Title</a></h1></header><div>{}</div></article>",
        "<div><h2><a href='#title'>Title</a></h2>{}</div><div><h2><a href='/next'>Next</a></h2></div>",
        "<div><h2>Title</h2><div>{}</div></div>",
        "<div><h1>Title</h1><div><h4>3 comments</h4></div>{}</div>",
        "<div><h1>Title</h1><h4>3 comments</h4>{}</div>",
    ],
)
def test_keeps_linked_and_lower_level_headlines(frame):
    assert extract_content_blocks(
        frame.format(f"<p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}")
    ) == ["Title", FIRST_PARAGRAPH, SECOND_PARAGRAPH]


@pytest.mark.parametrize(
    "frame", ["<div><h1>Title</h1>{}</div>", "<div><h1>Title</h1></div><div>{}</div>"]
)
def test_labelled_article_sections_are_not_treated_as_comment_thread(frame):
    steps_html = f"<div class='step'><b>Step</b><p>{FIRST_PARAGRAPH}</p></div>" * 3
    assert extract_content_blocks(frame.format(steps_html)) == [
        "Title",
        *["Step", FIRST_PARAGRAPH] * 3,
    ]


@pytest.mark.parametrize(
    ("lead", "repeats"), [("Lead.", 1), (FIRST_PARAGRAPH, 2), (FIRST_PARAGRAPH, 30)]
)
@pytest.mark.parametrize(
    "frame",
    [
        "<article>{}</article><div>{}</div><div>Contact us</div>",
        "<main><article>{}</article>{}</main><div><p>Copyright 2020.</p></div>",
        "<div><article>{}</article></div><div><div class='text'>{}</div></div>",
        "<article>{}</article><article>{}</article>",
    ],
)
def test_keeps_body_text_after_article_element(frame, lead, repeats):
    html = frame.format(
        f"<h1>Title</h1><p>{lead}</p>", f"<p>{SECOND_PARAGRAPH}</p>" * repeats
    )
    assert extract_content_blocks(html) == [
        "Title",
        lead,
        *[SECOND_PARAGRAPH] * repeats,
    ]


@pytest.mark.parametrize("tag", ["div", "article"])
def test_threshold_controls_inclusion_of_text_outside_article_element(tag):
    html = f"<article>{ARTICLE_HTML}</article><{tag}><p>Also today, rain.</p></{tag}>"
    assert extract_content_blocks(html) == BLOCKS
    assert extract_content_blocks(html, threshold=0.01) == [
        *BLOCKS,
        "Also today, rain.",
    ]


def test_keeps_paragraphs_in_separate_containers():
    containers_html = "".join(
        f'<div class="part-{i}"><p>{text}</p></div>' for i, text in enumerate(BLOCKS)
    )
    assert (
        extract_content_blocks(f"<div>{containers_html}</div><div>Contact</div>")
        == BLOCKS
    )


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p> a &amp;lt;\n\t b&#233;&#x41;&nbsp;c </p>", ["a &lt; béA c"]),
        pytest.param(
            f"&#{'0' * 5000}65;&#{'1' * 5000};", ["A\ufffd"], id="overlong references"
        ),
        (
            "<p>un<b>bro</b>ken<br>line <a href='x>y'>link</a> and more",
            ["unbroken line link and more"],
        ),
        ("<p>a<script>'</p>'</script>b<!-- <p>c --><STYLE>p{}</STYLE>d", ["abd"]),
        (
            "<p>1 < 2 <span hidden>no</span><svg><text>no</text></svg>> 0</i></div>",
            ["1 < 2 > 0"],
        ),
        (
            "<p><b>one<p>two<p style='display: none'>no<p>cut <a href=",
            ["one", "two", "cut"],
        ),
        (
            "<pre>x <span class='comment'># why</span><span class='ad'>Buy</span></pre>",
            ["x # why"],
        ),
        (f"<nav>{FIRST_PARAGRAPH}</nav><ul>{MENU_HTML}</ul>", []),
    ],
)
def test_extracted_text_matches_browser_rendering(html, blocks):
    assert extract_content_blocks(html) == blocks


def test_edge_case_rows_and_empty_table(spark):
    expected = {
        None: "",
        "": "",
        "no tags": "no tags",
        f"<p>{FIRST_PARAGRAPH}" * 5000: " ".join([FIRST_PARAGRAPH] * 5000),
        "<div>" * 20_000 + FIRST_PARAGRAPH: FIRST_PARAGRAPH,
        LAYOUTS["semantic"]: " ".join(BLOCKS),
    }
    pages_df = create_small_dataframe(
        spark,
        [(html, "old", "old") for html in expected] * 2,
        "html string, text string, blocks string",
    )
    results = extract_main_text(pages_df).collect()
    assert [(row.html, row.text) for row in results] == list(expected.items()) * 2
    assert extract_main_text(pages_df.limit(0)).collect() == []
