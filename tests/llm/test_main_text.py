"""Test main text extraction on synthetic HTML pages with known article text."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starcast.cluster import create_small_df
from starcast.llm.main_text import extract_main_text, extract_article_text
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    random_sentence,
    with_conflicting_columns,
)

RNG = random.Random(8)
BLOCKS = [
    "A title",
    random_sentence(RNG, 70),
    "Short.",
    random_sentence(RNG, 45),
    random_sentence(RNG, 90),
]
TITLE = f"<h1>{BLOCKS[0]}</h1>"
FIRST, *OTHERS = (f"<p>{block}</p>" for block in BLOCKS[1:])
TEXT = FIRST + "".join(OTHERS)
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{random_sentence(RNG, 3)}</a>' for n in range(12))
    + "</ul>"
)
NOTICE = random_sentence(RNG, 20)
READER_COMMENT = f"<div><div>A reader</div><p>{NOTICE * 3}</p></div>"
COMMENTS = "".join(
    f"<article><p>{random_sentence(RNG, 120)}</p></article>" for _ in range(8)
)
POST = f"<div><b>A reader</b><p>{random_sentence(RNG, 300)}</p></div>"
TEASER = (
    f"<li><h3><a href=/more>Read this next</a></h3><p>{random_sentence(RNG, 80)}</p>"
)

HTML_FRAGMENTS = [
    *'<>/"=& x',
    "<p>",
    "</p>",
    "<a href>",
    "<li>",
    "<!--",
    "<h1>",
    "<br>",
]

LAYOUTS = {
    "semantic tags": f"""<!DOCTYPE html><head><title>Site</title><style>p > a {{}}</style>
        <script>if (a<b) write("</p><p>{NOTICE}")</script></head><header><h1>Site</h1></header>
        <nav>{MENU}</nav><main><article><header>{TITLE}</header>{TEXT}<footer>{NOTICE}</footer>
        </article></main><aside><p>{NOTICE * 20}</aside><!-- <p>{NOTICE}</p> -->""",
    "no hints at all": f"""<div>{MENU}</div><div>{NOTICE}</div><div><div>{TITLE}{TEXT}</div>
        <div>{MENU}</div></div><div>{NOTICE} <a href=/>Home</a></div>""",
    "table": f"<table><tr><td>{MENU}<td>{TITLE}{TEXT}<td>{NOTICE}<tr><td>{NOTICE}</table>",
    "title outside": f"{MENU}<div><div>{TITLE}</div><div>{TEXT}</div></div>",
    "named headers": f"""<div id=header><h1>Site</h1></div><div class=post-header>{TITLE}</div>
        <div>{TEXT}</div>""",
    "two parts": f"{MENU}<div><div>{TITLE}{FIRST}</div>{MENU}<div>{''.join(OTHERS)}</div></div>",
    "longer comments": f'<div>{TITLE}{TEXT}</div><section id="readerComments">{COMMENTS}</section>',
    "unnamed comments": f"""{MENU}<div class=c1>{TITLE}{TEXT}</div>
        <div class=k2>{READER_COMMENT * 4}</div>""",
    "longer unnamed comments": f"{MENU}<div>{TITLE}{TEXT}</div><div>{POST * 5}</div>",
    "one long comment": f"<article>{TITLE}{TEXT}</article><section><h3>One</h3>{POST}</section>",
    "teasers": f"{MENU}<div>{TITLE}{TEXT}</div><ul>{TEASER * 8}</ul>",
    "banner": f"<div>{TITLE}{FIRST}<div><a href=/buy>{NOTICE}</a></div>{''.join(OTHERS)}</div>",
    "linked title": f"<article><div><h1><a href=/this>{BLOCKS[0]}</a></h1></div>{TEXT}</article>",
    "lead": f"{MENU}<div>{TITLE}<div class=lead>{FIRST}</div><div>{''.join(OTHERS)}</div></div>",
    "inserts": f"""<article>{TITLE}{FIRST}<div class="box ad-slot">{NOTICE}</div>{MENU}
        <p hidden>{NOTICE}<form><label>{NOTICE}</label></form><span class=share>Tell all</span>
        {''.join(OTHERS)}</article>""",
    "wrapped": f'<form><div class="page sidebar-left">{MENU}<div>{TITLE}{TEXT}</div></div></form>',
    "unclosed": f"<DIV>{MENU}</div><div>{TITLE}"
    + "".join(f"<P><b>{b}<br>" for b in BLOCKS[1:]),
    "line breaks": f"{MENU}<div>{TITLE}{'<br> <br/>'.join(BLOCKS[1:])}</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert extract_article_text(LAYOUTS[layout]).split("\n\n") == BLOCKS


def test_prefers_short_article_over_longer_boilerplate():
    page = f"{MENU}<div>{NOTICE}</div><div>{TITLE}<p>Closed today.</p></div><div>{NOTICE}</div>"
    assert extract_article_text(page) == "A title\n\nClosed today."


@pytest.mark.parametrize(
    "body",
    [
        f"<div><b>By a writer</b>{''.join(OTHERS)}</div>",
        "<div>"
        + "".join(f"<div><h2>Part</h2>{block}</div>" for block in OTHERS)
        + "</div>",
        f"<div>{''.join(OTHERS)}<ul>{'<li><b>Step</b><p>Stir well.</p>' * 3}</ul></div>",
    ],
    ids=["byline", "headed parts", "labelled list"],
)
def test_body_after_title_and_lead_is_not_treated_as_comment_thread(body):
    assert set(BLOCKS) <= set(
        extract_article_text(f"{MENU}<div>{TITLE}{FIRST}</div>{body}").split("\n\n")
    )


def test_normalizes_inline_markup_entities_and_whitespace():
    html = """<p title="a>b">  Fish&nbsp;&amp;\n\tch<i>ip</i>s, <a href=x>caf&eacute;</a>
        <b>&#8364;5</b>
        &lt;b&gt; &amp;lt;<br>1 < 2 </p><p> &#32; </p><ul><li>one<li>two</ul>"""
    assert (
        extract_article_text(html)
        == "Fish & chips, café €5 <b> &lt; 1 < 2\n\none\n\ntwo"
    )


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_yields_trimmed_blocks(fragments):
    text = extract_article_text("".join(fragments))
    assert not text or all(
        block == " ".join(block.split()) != "" for block in text.split("\n\n")
    )


def test_extraction_handles_edge_cases(spark):
    long_text = random_sentence(RNG, 300_000)
    cases = [
        (None, ""),
        ("", ""),
        ("no markup", "no markup"),
        ("no markup", "no markup"),
        (MENU, ""),
        ("<p>before</p><script>never closed", "before"),
        ("<div>" * 20_000 + "deep" + "<a " * 20_000, "deep"),
        (f"<p>{long_text}<p>last", f"{long_text}\n\nlast"),
        ("<p>\U0001f600&#" + "9" * 5000, "\U0001f600\ufffd"),
    ]
    schema = "url STRING, html STRING, text INT"
    pages = create_small_df(spark, [(None, html, 7) for html, _ in cases], schema)
    rows = extract_main_text(with_conflicting_columns(pages)).collect()
    assert [(row.text, row.n_chars) for row in rows] == [
        (text, len(text)) for _, text in cases
    ]
    assert_conflicting_columns_preserved(rows)
    assert extract_main_text(pages.limit(0)).collect() == []
