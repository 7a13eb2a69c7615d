"""Tests for HTML parsing and main text extraction. All pages built here are synthetic."""

import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from ledgerloom.llm.dom import parse_html
from ledgerloom.llm.extraction import extract_main_text, build_site_style_tree
from ledgerloom.llm.queries import page_texts
from tests.comparing import assert_same_rows
from tests.llm.made_up import generate_text


def pages(spark, rows):
    df = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    return df.withColumns(
        {name: lit(0) for name in ("text", "site", "page_key", "nodes", "n_chars")}
    )


def line(seed, num_words=25):
    return " ".join(generate_text(seed, num_words).split())


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<p>a <b>b</b>c\n d<br>e<P>f", ["a bc d", "e", "f"]),
        (
            "&lt;p&gt; &amp;amp; &#233;&#x41;&nosuch; 1 < 2",
            ["<p> &amp; éA&nosuch; 1 < 2"],
        ),
        (
            '<title>t</title><script>"</p>"</SCRIPT><style>p{}</style>a<!-- <p>b -->c',
            ["ac"],
        ),
        ('<a title="a > b" href=it\'s>c</a><?xml?>', ["c"]),
        ("<ul><li>a<li>b<ul><li>c</ul></ul></div>d</p>e", ["a", "b", "c", "d", "e"]),
        ("a<script>never closed", ["a"]),
        ("a<div class='never closed", ["a"]),
        pytest.param(
            "<div>" * 50_000 + "deep" + "</p>" * 50_000 + "<a b=" * 50_000,
            ["deep"],
            id="deep",
        ),
        pytest.param("&#" + "9" * 5000 + ";", ["\ufffd"], id="long reference"),
    ],
)
def test_parses_text_blocks_from_malformed_html(markup, blocks):
    assert [block.text for block in parse_html(markup)[1]] == blocks


@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/=\"' x&;",
                "<p>",
                "</p>",
                "<li>",
                "<td>",
                "</ul>",
                "<a>",
                "<!--",
                "<div/>",
            ]
        )
    )
)
@settings(deadline=None, database=None)
def test_arbitrary_markup_parses_to_valid_tree(fragments):
    elements, _ = parse_html("".join(fragments))
    assert all(element.parent < index for index, element in enumerate(elements))


@pytest.mark.parametrize("max_nodes", [0, 1000])
def test_entropy_alone_removes_site_boilerplate(spark, spread_out, max_nodes):
    def make_page(n):
        header = f"<div>{line(1)}</div>"
        sidebar = (
            f"<div class=x{n}><p>{line(2)}<p>{line(3 + n % 2)}<h4>Day {n}</h4></div>"
        )
        paragraphs = [line(100 * n + k) for k in range(2 + n % 3)]
        body = "".join(f"<p>{text}</p>" for text in paragraphs[1:])
        return (
            f"{header}<div><h2>{paragraphs[0]}</h2>{body}</div>{sidebar}<div>{line(5, 400)}</div>",
            " ".join(paragraphs),
        )

    rows = [
        (n, f"https://{'Big' if n % 2 else 'big'}.example/{n}", *make_page(n))
        for n in range(1, 41)
    ]
    # The big site's boilerplate is this site's main text, so it must be kept here.
    rows.append((99, "https://small.example/", f"<div>{line(1)}</div>", line(1)))
    result_df = extract_main_text(
        pages(spark, [row[:3] for row in rows]),
        use_markup=False,
        max_broadcast_nodes=max_nodes,
    )
    assert_same_rows(result_df.collect(), [(n, url, text) for n, url, _, text in rows])


def test_importance_scores_match_hand_computed_values(spark):
    rows = [
        (n, "a.example", f"<h1>same</h1><h2>{n % 2}</h2><h3>{n}{'<br>' * n}</h3>")
        for n in range(4)
    ]
    scores = build_site_style_tree(pages(spark, rows)).drop("node").collect()
    expected = [
        (4, 1, 1 / 3, 1 / 3),
        (4, 1, 1 / 3, 2 / 3),
        (4, 1, 1 / 3, 1),
        (4, 4, 1, 1),
    ]
    assert sorted(map(tuple, scores)) == [pytest.approx(row) for row in expected]


def test_removes_boilerplate_by_markup_and_handles_edge_cases(spark):
    boilerplate = (
        "<header>Site</header><nav>Home</nav><div class='cookie-notice'>Accept</div><div id=topAd>Buy</div>"
        "<aside>More</aside><form>Search<button>Go</button></form><span style='display: none'>Unseen</span>"
        "<span class=sponsored>Buy</span>"
        f"<section class=comments><article><p>{line(1, 300)}</article></section><footer>End</footer>"
    )
    cases = [
        (
            f"<h1>Title</h1><p>Body <a>link</a> text</p><ul><li><a>Elsewhere</a></ul>{boilerplate}",
            "Title Body link text",
        ),
        (
            f"<form><p>Intro<article><header><h1>Title</h1></header>Body{boilerplate}</article></form>",
            "Title Body",
        ),
        ("<div class='has-sidebar'><table><tr><td>One<td>Two</table></div>", "One Two"),
        (
            f"<div class=a>Offer</div><div class=b><h1>Title</h1></div><div class=c>Lead</div><div class=d><p>{line(2)}"
            "</div><div class=d><p>End</div><div class=e><div><p>Nice post</div><div><p>Thanks</div></div>",
            f"Title Lead {line(2)} End",
        ),
        ("just text", "just text"),
        (
            "".join(f"<p>{n}</p>" for n in range(50_000)),
            " ".join(map(str, range(50_000))),
        ),
        (boilerplate, ""),
        ("", ""),
        (None, ""),
    ]
    rows = [
        (n, [None, "", f"http://{n}.example"][n % 3], *case)
        for n, case in enumerate(cases)
    ]
    rows += [(None, "http://twice.example", "<h1>A</h1><p>B", "A B")] * 2
    rows += [
        (100 + n, f"http://copies.example/{n}", "<h1>Same</h1><p>Again", "Same Again")
        for n in range(30)
    ]
    article_template = "<article><p>{}</p><div>Follow us</div></article>"
    rows += [
        (200 + n, f"http://news.example/{n}", article_template.format(line(n)), line(n))
        for n in range(9)
    ]
    result_df = extract_main_text(pages(spark, [row[:3] for row in rows]))
    assert_same_rows(result_df.collect(), [(n, url, text) for n, url, _, text in rows])


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(pages(spark, [])).collect() == []


def test_query_extracts_articles_from_sample_pages(spark, sample_dir):
    def build_expected_row(page):
        article_html = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())
        return page["page_id"], page["url"], text, len(text)

    expected = map(
        build_expected_row, pq.read_table(f"{sample_dir}/pages.parquet").to_pylist()
    )
    assert_same_rows(page_texts(spark, sample_dir).collect(), expected)


def test_handles_invalid_utf8(spark):
    # The URL and HTML deliberately contain invalid UTF-8 bytes.
    raw_df = spark.createDataFrame(
        [(1, b"http://a\xff.example/", b"<p>x\xffy</p>")], ["page_id", "url", "html"]
    )
    extracted_df = extract_main_text(
        raw_df.selectExpr("page_id", "string(url) AS url", "string(html) AS html")
    )
    assert tuple(extracted_df.selectExpr("binary(url)", "text").first()) == (
        b"http://a\xff.example/",
        "x\ufffdy",
    )
