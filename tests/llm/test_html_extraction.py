"""Tests for HTML wrapper induction and article extraction. All pages are synthetic."""

import html
import re
from functools import reduce

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leadflow import schemas
from leadflow.llm import queries
from leadflow.llm.html_article import extract_article_text
from leadflow.llm.html_extraction import extract_articles, infer_wrappers
from leadflow.llm.wrappers import (
    dumps,
    generalise,
    loads,
    page_wrapper,
    finalize_wrapper,
)
from tests.helpers import make_df, rows
from tests.llm.corpus import prose, stored, with_conflicting_columns

PAGES_SCHEMA = schemas.struct(
    page_id=schemas.LONG, url=schemas.STRING, html=schemas.STRING
)
MENU = "<a href=/>Home</a> | <a href=/news>News</a>"
LEGAL_TEXT = prose(1000, 400)

LAYOUTS = {
    "declared": """<header><h1>Site</h1></header><nav>{menu}</nav><div class="cookie-bar">{advert}</div><main><article>
        <header><h1>{title}</h1><p>By someone</p></header>{first}<div class="adSlot">{advert}</div>{rest}
        <form><label>Mail</label><input></form><section id="comments">{comments}</section></article></main>
        <aside>{legal}</aside><footer>{legal}</footer>""",
    "meaningless names": """<div class=k1>{menu}</div><div class=k2><p>{legal}</p></div><div class=k3><div class=k4>
        <h1>{title}</h1>{first}<div class=k5>Sign up today</div>{rest}</div><div class=k6>{comments}</div></div>
        <div class=k7>{advert}</div>""",
    "no names": "<div>{menu}</div><div>{advert}</div><div><h1>{title}</h1>{first}{rest}</div><div>{legal}</div>",
    "table": """<table><tr><td>{menu}<tr><td><p>{legal}<td><h1>{title}</h1>{first}{rest}<td>{advert}</table>""",
    "flat": "<p>{menu}</p><h1>{title}</h1>{first}<p>Please share this.</p>{rest}<p>Imprint</p>",
    "headline apart": """<form><div class="page with-sidebar"><div class=a><h1>{title}</h1></div>
        <div class=b>{first}{rest}</div><div class=c>{comments}</div></div></form>""",
    "comments inside": "<article><h1>{title}</h1>{first}{rest}<div class=z><h3>Voices</h3>{comments}</div></article>",
    "state in class names": """<article class="post comments-open"><h1>{title}</h1><div class="text share-enabled">
        {first}{rest}</div></article><div id=comments>{comments}</div><footer>{legal}</footer>""",
    "in a widget": """<div class="widget blog"><div class=post><h3>{title}</h3><div class=body>{first}{rest}</div></div>
        <div class=comments>{comments}</div></div><div class="widget text">{legal}</div>""",
    "in a form": """<form><div class=m>{menu}</div><div class=c><h2>{title}</h2>{first}<div class=widget>{teaser}</div>
        {rest}</div><div class=l>{legal}</div></form>""",
    "lesser title in a header": """<header><h2>Site</h2></header><article><header><h2>{title}</h2><p>{byline}</header>
        {first}{rest}</article>""",
    "lesser title apart": "<div class=b><h2>{title}</h2><div class=c>{first}{rest}</div></div><div>{legal}</div>",
    "lead in a box": """<div class=b><h1>{title}</h1><div class=w>{byline}</div><div class=c>{first}</div>
        <div class=x>{advert}</div><div class=d>{rest}</div><div class=t><p>{teaser}</div></div>
        <div class=z>{comments}</div>""",
    "body in parts": """<div class=b><h1>{title}</h1><div class=c>{first}</div><div class=x>{advert}</div>
        <div class=c>{rest}</div></div><div class=sidebar>{teaser}</div>""",
}


def make_site_page(layout: str, page_no: int) -> tuple[str, str]:
    """Return a generated page's HTML and its expected article text."""
    title, *paragraphs = [
        prose(100 * page_no + i, 40 if i else 5) for i in range(3 + page_no % 4)
    ]
    comments = [
        f"<div class=q><b>Reader {i}</b><p>{prose(-page_no - i, 20)}</p></div>"
        for i in range(page_no % 4)
    ]
    page = LAYOUTS[layout].format(
        title=title,
        first=f"<p>{paragraphs[0]}</p>",
        rest="".join(f"<p>{paragraph}" for paragraph in paragraphs[1:]) + "</p>",
        menu=MENU,
        legal=LEGAL_TEXT,
        advert=f"Buy thing {page_no % 2}",
        comments="".join(comments),
        byline=f"By writer {page_no}",
        teaser=prose(5000 + page_no, 30),
    )
    return page, "\n".join([title, *paragraphs])


def induce_wrapper(*pages: str):
    return loads(
        dumps(finalize_wrapper(reduce(generalise, map(page_wrapper, pages), None)))
    )


def make_pages_df(spark, records):
    return make_df(
        spark,
        PAGES_SCHEMA,
        [dict(zip(PAGES_SCHEMA.names, record)) for record in records],
    )


def test_mismatches_become_text_slots_and_optional_or_repeated_elements():
    page_a = "<div id=top>Shop</div><table><tr><td>Ink</table>"
    page_b = "<div id=top>Shop</div><div class=sale>Sale</div><table><tr><td>Pen<tr><td>Nib</table>"
    assert (
        str(induce_wrapper(page_a))
        == "<html><div.top>(#fixed)</> <table><tr><td>(#fixed)</></></></>"
    )
    expected = "<html><div.top>(#fixed)</> <div.sale>(#fixed)</>? <table><tr><td>(#text)</></>+</></>"
    assert (
        str(induce_wrapper(page_a, page_b))
        == str(induce_wrapper(page_b, page_a))
        == expected
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_site_wrapper_extracts_only_article_text(layout):
    pages, articles = zip(*[make_site_page(layout, page_no) for page_no in range(12)])
    wrapper = induce_wrapper(*pages)
    assert tuple(extract_article_text(page, wrapper) for page in pages) == articles


def test_supports_multiple_layouts_per_host():
    pages, articles = zip(
        *[
            make_site_page(layout, i)
            for i in range(8)
            for layout in ("declared", "meaningless names")
        ]
    )
    wrapper = induce_wrapper(*pages)
    assert tuple(extract_article_text(page, wrapper) for page in pages) == articles


def test_keeps_recurring_headings_and_linked_headings_and_cells():
    layout = """<main><h1>{0}</h1><h2>Method</h2><p>{1}<h3><a href="#more">More {0}</a></h3>
        <table><tr><th>Source<td><a href=/x>Book {0}</a></table><p>End {0}<h2>Read next</h2><ul><li><a href=/y>Other"""
    pages = [layout.format(page_no, prose(page_no)) for page_no in range(6)]
    assert (
        extract_article_text(pages[0], induce_wrapper(*pages))
        == f"0\nMethod\n{prose(0)}\nMore 0\nSource\nBook 0\nEnd 0"
    )


def test_extracts_body_split_across_containers_with_same_class():
    layout = "<h1>{}</h1><div class=c><p>{}</div><div class=x>Buy now</div><div class=c><p>{}</div>"
    articles = [(f"Title {i}", prose(i, 200), prose(50 + i, 40)) for i in range(6)]
    pages = [layout.format(*article) for article in articles]
    assert extract_article_text(pages[0], induce_wrapper(*pages)) == "\n".join(
        articles[0]
    )


def test_does_not_fall_back_to_sidebar_when_article_is_missing():
    pages = [make_site_page("body in parts", page_no)[0] for page_no in range(6)]
    sidebar_page = f"<div class=sidebar>{prose(1)}</div>"
    assert (
        extract_article_text(sidebar_page, induce_wrapper(*pages, sidebar_page)) == ""
    )


def test_duplicate_articles_are_not_treated_as_boilerplate():
    page = "<article><h1>Title</h1><p>Body.</p><div class=box>An inset.</div><p>More.</p></article>"
    other_page = "<article><h1>Other</h1><p>Something else.</p></article>"
    for wrapper in (
        induce_wrapper(*[page] * 20),
        induce_wrapper(*[page] * 20, other_page),
    ):
        assert extract_article_text(page, wrapper) == "Title\nBody.\nAn inset.\nMore."


@pytest.mark.parametrize(
    "page, expected",
    [
        ("", ""),
        ("<nav><a href=/>Home</a></nav><footer>Bye</footer>", ""),
        ("plain   text, 1 < 2", "plain text, 1 < 2"),
        (
            "<p>caf&eacute; &#x1F600;&nbsp;&amp;lt; <b>bo</b>ld<br>next",
            "café 😀 &lt; bold\nnext",
        ),
        (
            '<title>T</title><script>x="</p>"</script><style>p{}</style><!-- <p>no --><P title="a>b">yes',
            "yes",
        ),
        (
            "<p>a<span hidden>x<span>y</span>z</span><button>Buy</button>b<div style='display: none'>c",
            "ab",
        ),
        (
            "<article><h2>H</h3><ul><li>a<li>b</ul><table><tr><td>c<td>d</table></b></div><p>e",
            "H\na\nb\nc\nd\ne",
        ),
        (
            "<article><h1><a href=/self>Linked title</a></h1><p>See <a href=/x>this</a> too.",
            "Linked title\nSee this too.",
        ),
        (
            "<main><h1>T</h1><section><p>one</section><section><p>two two two</section></main>",
            "T\none\ntwo two two",
        ),
        ("<p>cut off <a href=", "cut off"),
    ],
)
def test_extracts_text_without_wrapper(page, expected):
    assert extract_article_text(page) == expected


def test_very_deep_and_very_wide_pages_are_not_truncated():
    lines = [f"line {i}" for i in range(3000)]
    deep_page = "<article>" + "".join(f"<div>{line}" for line in lines)
    wide_page = "<article>" + "".join(
        f"<div class=c{i}x>{line}</div>" for i, line in enumerate(lines)
    )
    for page in (deep_page, wide_page):
        wrapper = induce_wrapper(page, page)
        assert len(wrapper.walk()) == len(page_wrapper(page).walk())
        assert extract_article_text(page, wrapper) == "\n".join(lines)


@pytest.mark.parametrize("layout", ["in a widget", "in a form"])
def test_learns_new_layout_regardless_of_existing_wrapper_size(layout):
    wide_page = "".join(f"<div class=c{i}x>Label {i}</div>" for i in range(400))
    pages, articles = zip(*[make_site_page(layout, page_no) for page_no in range(12)])
    for wrapper in (
        induce_wrapper(wide_page, wide_page, *pages),
        induce_wrapper(*pages, wide_page, wide_page),
    ):
        assert tuple(extract_article_text(page, wrapper) for page in pages) == articles
        assert len(wrapper.walk()) > 1200


def test_widget_is_classified_from_pages_containing_it_on_multi_layout_host():
    layouts = ("declared", "in a widget", "in a form", "body in parts")
    pages, articles = zip(
        *[make_site_page(layout, page_no) for layout in layouts for page_no in range(8)]
    )
    sidebar_page = f"<div class=sidebar>{prose(1)}</div>"
    login_page = f"<form class=entry>{prose(2)}</form>"
    wrapper = induce_wrapper(*pages, sidebar_page, login_page, login_page)
    assert tuple(extract_article_text(page, wrapper) for page in pages) == articles
    assert (
        extract_article_text(sidebar_page, wrapper)
        == extract_article_text(login_page, wrapper)
        == ""
    )


def test_removes_long_boilerplate_notice_among_many_shorter_paragraphs():
    articles = [[f"Title {i}", prose(i, 100), prose(50 + i, 100)] for i in range(6)]
    articles.append(["Long title", *[prose(100 + i, 8) for i in range(200)]])
    notice = prose(999, 40)
    pages = [
        f"<h1>{title}</h1><p>" + "<p>".join([first, notice, *rest])
        for title, first, *rest in articles
    ]
    wrapper = induce_wrapper(*pages)
    assert [
        extract_article_text(page, wrapper).split("\n") for page in pages
    ] == articles


@pytest.mark.parametrize("boxes", [5, 60, 300])
def test_optional_first_container_does_not_break_alignment_at_any_width(boxes):
    boilerplate = (
        "".join(f"<div class=c{i}x>Label {i}</div>" for i in range(boxes))
        + f"<div class=l>{LEGAL_TEXT}</div>"
    )
    articles = [f"Title {i}\n{prose(i)}" for i in range(8)]
    pages = [
        f"<div>{MENU}</div>" * (i < 7)
        + f"{boilerplate}<div class=b><h1>Title {i}</h1><p>{prose(i)}</div><div>Imprint"
        for i in range(8)
    ]
    wrapper = induce_wrapper(*pages)
    assert [extract_article_text(page, wrapper) for page in pages] == articles
    assert [term.pages for term in wrapper.body] == [7] + [8] * (boxes + 3)


@pytest.mark.parametrize("depth", [5, 70, 1500])
def test_respects_markup_nested_in_unclosed_divs_at_any_depth(depth):
    for layout in ("declared", "meaningless names", "in a widget"):
        pages, articles = zip(
            *[make_site_page(layout, page_no) for page_no in range(6)]
        )
        pages = [
            "<div>" * depth + page + "<div style='display:none'>Unseen</div>"
            for page in pages
        ]
        wrapper = induce_wrapper(*pages)
        assert tuple(extract_article_text(page, wrapper) for page in pages) == articles
        assert str(wrapper).startswith("<html>" + "<div>" * depth)


@pytest.mark.parametrize("start", ["", "<article>"])
def test_extracts_full_article_from_unclosed_divs_and_excludes_comments(start):
    lines = [prose(i, 20) for i in range(100)]
    comments = (
        "<div class=comments><div class=q>First!</div><div class=q>Second.</div></div>"
    )
    page = (
        f"{start}<h1>Title</h1>"
        + "".join(f"<div>{line}" for line in lines)
        + f"{comments}<footer>Bye</footer>"
    )
    assert extract_article_text(page).split("\n") == ["Title", *lines]


TAGS = "div p h1 article main header nav li td tr a section form script".split()
TAG_SOUP_STRATEGY = st.lists(
    st.sampled_from(
        [
            *[f"<{s}{tag}>" for tag in TAGS for s in ("", "/")],
            "<div class=x>",
            "a ",
            "b",
            "<",
        ]
    )
)


@settings(deadline=None, max_examples=300)
@given(st.lists(TAG_SOUP_STRATEGY.map("".join), min_size=1, max_size=4))
def test_tag_soup_yields_nonempty_whitespace_normalized_blocks(pages):
    wrapper = induce_wrapper(*pages)
    for text in filter(None, [extract_article_text(page, wrapper) for page in pages]):
        assert all(
            block and block == " ".join(block.split()) for block in text.split("\n")
        )


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    expected = []
    for page in stored(sample_dir, "pages"):
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n".join(
            filter(
                None,
                [" ".join(html.unescape(fragment).split()) for fragment in fragments],
            )
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert rows(queries.page_articles(spark, sample_dir)) == sorted(expected)


def test_merges_partial_wrappers_across_partitions_into_one_per_host(spark):
    samples = [make_site_page("meaningless names", page_no) for page_no in range(12)]
    urls = ["https://Shop.example/a", "http://user@shop.example:8080?q=1"]
    pages_df = make_pages_df(
        spark, [(i, urls[i % 2], page) for i, (page, _) in enumerate(samples)]
    ).repartition(6)
    wrappers_df = infer_wrappers(pages_df)
    assert rows(wrappers_df, "host", "pages") == [("shop.example", 12)]
    assert rows(extract_articles(pages_df, wrappers_df), "page_id", "text") == [
        (i, text) for i, (_, text) in enumerate(samples)
    ]


def test_returns_one_row_per_input_row(spark, long_text):
    url = "http://a.example/"
    records = [
        (None, None, None),
        (1, url, None),
        (2, "no url", "<p>a"),
        (3, url, "<p>b"),
        (3, url, "<p>b"),
    ]
    pages_df = with_conflicting_columns(
        make_pages_df(spark, [*records, (4, url, f"<p>{long_text}")])
    )
    actual = rows(extract_articles(pages_df), "page_id", "text")
    assert actual == [(None, ""), (1, ""), (2, "a"), (3, "b"), (3, "b"), (4, long_text)]
    assert rows(extract_articles(pages_df.limit(0))) == []
