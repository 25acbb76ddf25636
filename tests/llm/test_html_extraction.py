"""Tests for HTML main text extraction. All pages and their content are synthetic."""

import re
from html import unescape

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fundspark.llm import queries
from fundspark.llm.html_extraction import extract_main_text, main_text
from tests.llm.corpus import assert_extra_columns_preserved, make_df
from tests.support import assert_rows, executed_plan, read_raw

ARTICLE_LINES = [
    f"Part {part} tells, at some length, what happened. Then it says why." * 2
    for part in "ABCD"
]
PARAGRAPHS = "".join(f"<p>{line}</p>" for line in ARTICLE_LINES)
MENU = "<ul>" + "<li><a href='/x'>Some section</a>" * 6 + "</ul>"
READER_COMMENT = "I have read this, and I must say that I disagree."


def test_page_texts_extracts_each_sample_article(spark, small_dir):
    expected = []
    for page in read_raw(small_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(unescape(block).split()) for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    result = queries.page_texts(spark, small_dir)
    assert_rows(result, expected)
    plan = executed_plan(result)
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


LAYOUTS = {
    "semantic tags": f"""<header><h1>The Site</h1><p>Fresh, daily.</p></header><nav>{MENU}</nav>
        <main><article><header><h1>Title</h1></header><div class="body">{PARAGRAPHS}
        <div class="ad-slot"><p>Buy now, pay later.</p></div></div>
        <section id="comments">{f"<article><p>{READER_COMMENT * 9}</p></article>" * 9}</section></article>
        <aside><p>{READER_COMMENT}</p></aside></main><form><p>Sign up, now.</p></form><footer>Legal.""",
    "meaningless classes": f"""<div class=a>{MENU}</div><div class=b>We store things, sorry.</div>
        <div class=c><div class=d><h1>Title</h1></div><div class=e>{PARAGRAPHS}
        <div class=f>Buy now, pay later.</div></div></div>
        <div class=g>{f"<div class=h><div>Ann</div><p>{READER_COMMENT}</p></div>" * 12}</div>
        <div class=i><h3>More</h3><p>A teaser, in brief.</p>{MENU}</div>""",
    "layout table": f"""<table><tr><td colspan=2>The Site<tr><td class=l>{MENU}<p>Since 1999.
        <td class=r><h1>Title</h1>{PARAGRAPHS}<tr><td>All ours, really.</table>""",
    "wrapped in a form": f"""<form><div class="page with-sidebar"><div class=cookieBar>Accept?</div>
        <div><h1>Title</h1>{PARAGRAPHS}<p><a href=/next>The next story</a></div></div></form>""",
    "line breaks": f"<div>{MENU}</div><div id=x><h1>Title</h1>{'<br> <br>'.join(ARTICLE_LINES)}</div>",
    "a div per paragraph": f"""<article><h1>Title</h1>{PARAGRAPHS.replace("p>", "div>")}</article>
        <div>Printed on recycled electrons.</div>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert main_text(LAYOUTS[layout]).split("\n") == ["Title", *ARTICLE_LINES]


@pytest.mark.parametrize(
    ("wide", "narrow"), [("class=col-8", "class=col-4"), ("id=a", "id=b")]
)
def test_selects_main_column_by_ratios_alone(wide, narrow):
    page = f"<div {narrow}><p>{READER_COMMENT}</p>{MENU}</div><div {wide}>{PARAGRAPHS}</div>"
    assert main_text(page).split("\n") == ARTICLE_LINES


def test_smoothing_keeps_short_blocks_within_article():
    short_blocks = """<h2><a href="#more">More</a></h2><ul><li>One<li>Two</ul><blockquote><p>Quote
        </blockquote><div class=code><pre>x  =\n1</pre></div><table><tr><td>3<td>4</table>"""
    text = main_text(
        f"<div>Menu</div><article>{PARAGRAPHS}{short_blocks}</article><div>Imprint</div>"
    )
    assert text.split("\n") == [
        *ARTICLE_LINES,
        "More",
        "One",
        "Two",
        "Quote",
        "x = 1",
        "3",
        "4",
    ]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p> a&amp;b&nbsp;&lt;i&gt; &#233;&#x1F600;\n\t&amp;lt; 1 < 2",
            "a&b <i> é😀 &lt; 1 < 2",
        ),
        (
            "<P>un<B>broken</B> <a href='x>y'>link</a> and<br>more</P>",
            "unbroken link and more",
        ),
        (
            "<title>x</title><p>a<script>'</p><p>x'</script><!-- <p>x --><style>p{}</style>b",
            "ab",
        ),
        ("<p>a<span hidden><span>no</span>no</span><svg/>b<button>no</button>", "ab"),
        ("<p>a<p style='display: none'>no<p>b<script>never closed", "a\nb"),
        ("<p>a &#" + "9" * 5000 + ";<a href='cut", "a �"),
        (f"<nav>{MENU}</nav><footer>Only furniture.</footer>", ""),
        ("no markup at all", "no markup at all"),
    ],
)
def test_strips_markup_and_decodes_entities(html, text):
    assert main_text(html) == text


HTML_FRAGMENTS = """< > </ <!-- --> <p> </p> <div> </div> <a href=" " </a> <b> </b> <li> <td> <tr> <h1>
    </h1> <main> </main> <article> <nav> </nav> <body> </body> <form> <script> <br> hidden &#
    a, b.""".split()


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from([*HTML_FRAGMENTS, " ", "\n"]), max_size=40))
def test_malformed_html_yields_trimmed_blocks(fragments):
    text = main_text("".join(fragments))
    assert not text or all(
        line == " ".join(line.split()) != "" for line in text.split("\n")
    )


def test_handles_edge_case_rows(spark):
    cases = {
        None: "",
        "": "",
        "<p>😀, é.": "😀, é.",
        "<p>So, on." * 20_000: "\n".join(["So, on."] * 20_000),
        "<div>" * 20_000 + "Deep." + "<a " * 20_000: "Deep.",
    }
    pages = [*cases, "<p>😀, é."]
    df = make_df(
        spark, [(html, 7) for html in pages], html=pa.string(), text=pa.int32()
    )
    result = extract_main_text(df)
    assert_rows(
        result.select("text", "n_chars"),
        [(cases[html], len(cases[html])) for html in pages],
    )
    assert_extra_columns_preserved(result)
    assert extract_main_text(df.limit(0)).isEmpty()
