"""Tests for main text extraction across different HTML page layouts."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from blockweir.llm.main_text import extract_main_text, main_text
from blockweir.llm.queries import page_texts
from tests.llm.corpus import generate_text, load_sample_rows, table, with_extra_columns
from tests.support.compare import collect_sorted_rows
from tests.support.sessions import sample_folder

ONE, TWO, OTHER = (
    generate_text(seed, 60, words_per_line=10).replace("\n", ", ") for seed in range(3)
)
LINKS = "".join(
    f'<li><a href="/{number}">Section number {number}, and more</a>'
    for number in range(12)
)
BODY = f"<h1>Title</h1><p>{ONE}</p><p>Short.</p><p>{TWO}</p>"
POST = f'<div class="c"><div><a href="/u">ada</a> 3 May</div><div class="content"><p>{OTHER}</p></div></div>'
TEXTS = ONE, TWO
NON_BOILERPLATE_NAMES = st.sampled_from(
    "intro comments-open side-effects market-share related-work social-impact cookieRecipe ad-hoc notice-period".split()
)
MARKUP = [
    "<a href>",
    *"</a> <p> </p> <div> </div> <li> <td> <nav> <br> <![x <!-- < & text,".split(),
]

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><article>{BODY}</article><aside>{OTHER}</aside>",
    "named": f'<div id="topMenu">Home</div><div class="post">{BODY}</div><div class="site-footer">{OTHER}</div>',
    "anonymous": f"<div><ul>{LINKS}</ul></div><div><div>{BODY}</div><div>About us.</div></div><div>© Us</div>",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{BODY}<tr><td>All rights reserved.</table>",
    "long comments": f'<main><div>{BODY}</div><div id="comments">{f"<article><p>{OTHER}</article>" * 9}</div></main>',
    "headed comments": f"<div>{BODY}</div><section><h3>3 Comments</h3>{f'<p>{OTHER}</p>' * 3}</section>",
    "signed comments": f'<div class="a">{BODY}</div><h3>Stimmen</h3><div class="b">{POST * 9}</div>',
    "one signed comment": f"<div>{BODY}</div>{POST}",
    "one signed comment in a twin": f'<main><div class="c">{BODY}</div>{POST}</main>',
    "late comments heading": f"<div>{BODY}<h2>Comments</h2>{f'<p>{OTHER}</p>' * 3}</div>",
    "wrapped comments heading": f"<article>{BODY}<div><h3>2 Responses</h3></div><h4>Hm</h4><p>{OTHER}</p></article>",
    "open for comments": f'<article class="post comments-open">{BODY}</article><div id="comments"><p>{OTHER}</div>',
    "wordy sidebar": f'<div>{BODY}</div><div class="sidebar">{f"<p>{OTHER}</p>" * 6}</div>',
    "inner comments": f"<article>{BODY}<div>{POST * 2}</div></article>",
    "bare blocks": f"<div><h1>Title</h1><div>{ONE}</div><div>Short.</div><div>{TWO}</div></div><p>© Us</p>",
    "loose notice": f"<p>{OTHER}</p><article>{BODY}</article><div><p>{OTHER}</p><p>{OTHER}</p></div>",
    "sections": f"<article><header><h1>Title</h1></header><section><p>{ONE}</section><div>Short.</div>{TWO}</article>",
    "siblings": f'<div><h1>Title</h1><div class="a"><p>{ONE}</div><div class="a">Short.</div><p>{TWO}</div>',
    "inner furniture": f'<article><h1>Title</h1><p>{ONE}<span class="ad">Buy</span><div class="promo">{OTHER}</div>'
    f"<p>Short.<form><p>{OTHER}</form><ul>{LINKS}</ul><p hidden>{OTHER}<p>{TWO}<footer>Tags</footer></article>",
    "framed": f'<form><div class="layout-sidebar"><div class="cookie">{OTHER}</div><div>{BODY}</div></div></form>',
    "line breaks": f"<div>Title<br><br>{ONE}<br>\n<br>Short.<br/><br/>{TWO}</div><div><a href=x>Imprint</a></div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert main_text(LAYOUTS[layout]) == f"Title\n{ONE}\nShort.\n{TWO}"


@pytest.mark.parametrize("frame", ["<article>{}</article>", "<div>{}</div>"])
@pytest.mark.parametrize(
    ("part", "headings"),
    [
        (
            '<section id="{slug}"><h2>{heading}</h2><p>{text}</p></section>',
            ["Side effects", "Market share"],
        ),
        (
            '<section id="{slug}"><h2>{heading}</h2><p>{text}</p></section>',
            ["Navigation", "Cookies"],
        ),
        ('<h2 id="{slug}">{heading}</h2><p>{text}</p>', ["Advertising", "Copyright"]),
        (
            '<div class="section"><h2><a href="#{slug}">{heading}</a></h2><p>{text}</p></div>',
            ["Roots", "Leaves"],
        ),
        (
            '<div class="step"><div>{heading}</div><p>{text}</p></div>',
            ["Step 1", "Step 2"],
        ),
        (
            '<div class="day"><div>{heading}</div><p>{text}</p></div>',
            ["3 May 1920", "4 May 1920"],
        ),
        (
            "<section><h2>{heading}</h2><p>{text}</p></section>",
            ["Responses", "Replies"],
        ),
    ],
)
def test_keeps_article_sections_that_resemble_boilerplate(frame, part, headings):
    slugs = [heading.lower().replace(" ", "-") for heading in headings]
    parts = [
        part.format(slug=slug, heading=heading, text=text)
        for slug, heading, text in zip(slugs, headings, TEXTS)
    ]
    page = f"<ul>{LINKS}</ul>" + frame.format(
        f"<h1>Title</h1><p>{OTHER}</p>{''.join(parts)}"
    )
    assert main_text(page) == "\n".join(
        ["Title", OTHER, headings[0], ONE, headings[1], TWO]
    )


@settings(deadline=None)
@given(
    st.lists(
        st.builds(
            '{}="{}"'.format, st.sampled_from(["class", "id"]), NON_BOILERPLATE_NAMES
        ),
        min_size=8,
        max_size=8,
    )
)
def test_non_boilerplate_classes_and_ids_do_not_affect_text(attributes):
    parts = f"<h1 {{}}>Title</h1><section {{}}><p {{}}>{ONE}</p><div {{}}><b {{}}>Short.</b></div></section>"
    page = f"<article {{}}>{parts}<div {{}}><p {{}}>{TWO}</p></div></article><div>About us.</div>"
    assert main_text(page.format(*attributes)) == f"Title\n{ONE}\nShort.\n{TWO}"


def test_keeps_long_text_in_article_despite_boilerplate_class():
    page = f'<article>{BODY}<div class="notice">{f"<p>{OTHER}</p>" * 3}</div></article>'
    assert main_text(page).endswith(f"{TWO}\n{OTHER}\n{OTHER}\n{OTHER}")


def test_handles_html_entities_whitespace_and_inline_markup():
    page = '<title>No</title><script>"</p><p>no"</script><p> A&amp;B\n\t&lt;p&gt; <b>bo</b>ld<br>&#233; <!-- no --><p>x'
    assert main_text(page) == "A&B <p> bold\né\nx"
    assert (
        main_text("<p>one <noscript><div><p>no</p></div></noscript>line</p>")
        == "one line"
    )


@given(st.lists(st.sampled_from(MARKUP)))
def test_arbitrary_markup_yields_trimmed_lines(fragments):
    text = main_text("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


@pytest.mark.parametrize("unclosed", ["<a ", '<a b="', "<!--", "<script>", "</i>"])
def test_long_unclosed_markup_is_parsed_in_one_pass(unclosed):
    assert (
        main_text(f"<p>&#{'0' * 5000}65;&#{'1' * 5000};</p>{unclosed * 200_000}")
        == "A\N{REPLACEMENT CHARACTER}"
    )


def test_extracts_articles_from_sample_pages(spark):
    def build_expected_row(row: dict) -> tuple:
        blocks = re.split(
            "</?(?:p|h1)>",
            re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1],
        )
        lines = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        text = "\n".join(filter(None, lines))
        return row["page_id"], row["url"], text, len(text)

    result = page_texts(spark, str(sample_folder("sf0.01")))
    assert collect_sorted_rows(result) == sorted(
        map(build_expected_row, load_sample_rows("pages", "sf0.01"))
    )


def test_handles_edge_case_pages(spark):
    cases = [
        (None, ""),
        ("", ""),
        (
            f'<nav>{LINKS}</nav><div class="ad">{ONE}</div><article></article><footer>{TWO}</footer>',
            "",
        ),
        ("no markup", "no markup"),
        ("no markup", "no markup"),
        ("<div>" * 30_000 + "deep", "deep"),
        (f"<p>{ONE}" * 5_000, "\n".join([ONE] * 5_000)),
    ]
    pages = with_extra_columns(
        table(spark, enumerate(page for page, _ in cases), "page_id long, html string"),
        "text",
    )
    assert collect_sorted_rows(extract_main_text(pages), "page_id", "text") == list(
        enumerate(text for _, text in cases)
    )
    assert extract_main_text(pages.limit(0)).collect() == []
