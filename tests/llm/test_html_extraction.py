from __future__ import annotations

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from runwatch.llm.dom import Page
from runwatch.llm.html_extraction import extract_main_text
from runwatch.llm.queries import main_texts
from runwatch.llm.style_tree import select_main_text
from tests.builders import frame
from tests.comparison import values
from tests.llm.corpora import generate_text, read_sample_table, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"

# Synthetic layouts. In the first, only repetition across pages distinguishes boilerplate from the article.
LAYOUTS = {
    "opaque": """<div class=x1>{fixed}</div><div class=y><h1>{title}</h1><p class=z>{fixed}</p>{body}
        <div class=q>Print this page</div></div><div class=k><p>{fixed}<p>{fixed}!</div>""",
    "rotating": """<div id=a><a href=/>{noise}</a></div><div id=b><div id=c><h1>{title}</h1>
        <div id=d>{body}</div></div><div id=e>{noise}</div></div>""",
    "tables": "<table><tr><td>{fixed}<tr><td><a href=/x>{noise}</a><td><h1>{title}</h1>{body}<tr><td>{noise}</table>",
    "wrapped": """<form><div class="page has-sidebar"><header><h1>Site</h1></header><article class=post-{number}>
        <header><h1>{title}</h1></header>{body}<div class=shareButtons>{noise}</div></article>
        <div class=sidebar>{noise}</div><div id=comments><article><p>{long}</article></div></div></form>""",
    "blog": "<div class=k><h1>{fixed}</h1></div><article><h2>{title}</h2>{body}</article><div class=t>{long}</div>",
    "discussed": "<main><article><h1>{title}</h1>{body}</article><div class=t><p>{long}</div></main>",
}


def site(
    layout: str, num_pages: int, host: str | None = None
) -> list[tuple[str, str, str]]:
    """Generate a (URL, markup, expected main text) tuple for each page of a synthetic site."""
    pages = []
    for n in range(num_pages):
        blocks = [
            generate_text(100 * n + i, 5 if i == 0 else 25) + layout
            for i in range(3 + n % 3)
        ]
        markup = LAYOUTS[layout].format(
            fixed=generate_text(-1, 150),
            title=blocks[0],
            body="".join(f"<p>{block}</p>" for block in blocks[1:]),
            noise=generate_text(10**6 + n, 6),
            long=generate_text(10**7 + n, 300),
            number=n,
        )
        pages.append(
            (f"https://{host or layout}.example.com/{n}", markup, "\n\n".join(blocks))
        )
    return pages


def assert_extracted(spark, pages: list[tuple], **options) -> None:
    pages_df = frame(
        spark,
        PAGES_SCHEMA,
        [(n, url, markup) for n, (url, markup, _) in enumerate(pages)],
    )
    actual = values(
        extract_main_text(with_conflicting_columns(pages_df), **options),
        "page_id",
        "text",
    )
    assert actual == [(n, text) for n, (*_, text) in enumerate(pages)]


@pytest.mark.parametrize(
    "markup, text",
    [
        (
            "<p>a &amp;lt; b&nbsp;&#x1F600; \n c</p><p> </p><P>d<b>e</b><br>f<br> <br/>g",
            "a &lt; b 😀 c\n\nde f\n\ng",
        ),
        (
            '<title>t</title><script>x="</p><p>"</script><style>p{}</STYLE ><!-- <p>no --><p>yes',
            "yes",
        ),
        ('<p title="a > b">1 < 2 <3</p></div></li>', "1 < 2 <3"),
        (
            "<article>a<p>b</p>c<ul><li>d<li>e<ol><li>f</ol></ul></article>",
            "\n\n".join("abcdef"),
        ),
        (
            "<nav>n</nav><p>text</p><p hidden>h</p><form><p>f</form><aside>s</aside><footer>f",
            "text",
        ),
        ("<p>kept <a href='/x'>link</a><p>cut off <a href='", "kept link\n\ncut off"),
        ("<script>never closed <p>text", ""),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
    ids=range(8),
)
def test_extracts_main_text_without_site_template(markup, text):
    assert select_main_text(Page(markup), {}) == text


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                "<",
                ">",
                "/",
                "p",
                "<div ",
                "<li>",
                "</ul>",
                "<td>",
                "=",
                '"',
                "<!--",
                "&#",
                " ",
            ]
        )
    )
)
def test_malformed_html_yields_whitespace_normalized_blocks(fragments):
    text = select_main_text(Page("".join(fragments)), {})
    assert all(block == " ".join(block.split()) for block in text.split("\n\n"))


@pytest.mark.parametrize("max_broadcast_nodes", [0, 10**6])
def test_removes_boilerplate_per_host(spark, max_broadcast_nodes):
    pages = [page for layout in LAYOUTS for page in site(layout, 12)]
    assert select_main_text(Page(pages[0][1]), {}) != pages[0][2]
    assert_extracted(spark, pages, max_broadcast_nodes=max_broadcast_nodes)


@pytest.mark.parametrize("smaller, count", [("rotating", 10), ("wrapped", 12)])
def test_handles_host_with_two_layouts(spark, smaller, count):
    assert_extracted(spark, site("opaque", 30, "both") + site(smaller, count, "both"))


def test_extracts_untitled_wrapped_content_on_host_with_titled_layout(spark):
    texts = [generate_text(n, 40) for n in range(5)]
    untitled_pages = [
        ("https://both.example.com/", f"<form><div><p>{text}</div></form>", text)
        for text in texts
    ]
    assert_extracted(spark, site("opaque", 30, "both") + untitled_pages)


@pytest.mark.parametrize("max_broadcast_nodes", [0, 10**6])
def test_removes_boilerplate_from_rare_layouts_on_large_host(
    spark, max_broadcast_nodes
):
    pages = (
        site("opaque", 12, "large")
        + site("wrapped", 1, "large")
        + site("rotating", 1300, "large")
    )
    assert_extracted(
        spark,
        [*pages, (None, "<p>no host", "no host")],
        max_broadcast_nodes=max_broadcast_nodes,
    )


def test_keeps_node_shared_only_by_duplicates_of_one_article(spark):
    (url, markup, text), *other_pages = site("rotating", 200)
    quotation = generate_text(-2, 30)
    markup_with_quote = markup.replace(
        "</p></div>", f"</p><blockquote>{quotation}</blockquote></div>"
    )
    duplicates = [
        (
            url,
            f"{markup_with_quote}<div class=ad>{generate_text(n, 5)}</div>",
            f"{text}\n\n{quotation}",
        )
        for n in range(5)
    ]
    assert_extracted(spark, other_pages + duplicates)


def test_duplicate_articles_are_not_treated_as_boilerplate(spark):
    rotating_pages = site("rotating", 20)
    discussed_pages = site("discussed", 2)
    assert_extracted(
        spark,
        rotating_pages
        + rotating_pages[:1] * 10
        + site("wrapped", 1) * 8
        + discussed_pages
        + discussed_pages[:1] * 2,
    )


def test_keeps_text_under_nodes_unique_to_one_page(spark):
    pages = site("rotating", 150)
    unique_id_pages = [
        (url, markup.replace("<p>", f"<p id={'x' * n}y>"), text)
        for n, (url, markup, text) in enumerate(pages)
    ]
    assert_extracted(spark, unique_id_pages)


def test_handles_edge_case_rows(spark):
    long_text = generate_text(0, 200_000)
    pages = [
        (None, None, ""),
        ("http://a.example", "", ""),
        ("http://a.example", None, ""),
    ]
    assert_extracted(
        spark,
        [
            *pages,
            (None, "<p>no host", "no host"),
            ("not a url", f"<p>{long_text}", long_text),
        ],
    )
    assert_extracted(spark, [])


def test_report_on_sample_data(spark, medium_folder):
    def extract_article(markup: str) -> str:
        parts = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", part)).split())
                    for part in parts
                ),
            )
        )

    expected = [
        (page["page_id"], extract_article(page["html"]))
        for page in read_sample_table(medium_folder, "pages")
    ]
    actual = values(main_texts(spark, medium_folder), "page_id", "text", "n_chars")
    assert actual == [(page_id, text, len(text)) for page_id, text in expected]


@pytest.mark.parametrize(
    "html, blocks",
    [
        ("<p>a <span hidden>x <span>y</span> <b>z</b></span>b</p>", ["a b"]),
        (
            '<p>a <A href="/x" style="DISPLAY: NONE">x</a><i aria-hidden="true">y</i>b',
            ["a b"],
        ),
        (
            '<p>a <input type="hidden"><img hidden>b <span class="none hidden">c</span>',
            ["a b c"],
        ),
        ("<p>a <span hidden>never closed</p><p>b</p>", ["a", "b"]),
    ],
)
def test_ignores_text_in_hidden_inline_elements(html, blocks):
    assert [block.text for block in Page(html).blocks] == blocks
