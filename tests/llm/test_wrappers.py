"""Tests for main-text extraction by wrapper induction. All pages are synthetic."""

from itertools import count

import pytest

from featureloom.llm import wrappers
from featureloom.llm.page_trees import ElementSignature, Page
from featureloom.llm.wrappers import (
    LayoutNode,
    WrapperNode,
    extract_main_text,
    extract_host_texts,
    matching_size,
)
from tests.llm.corpora import generate_words, spelled, with_conflicting_columns
from tests.support import assert_same_rows, make_df

PAGES_SCHEMA = "page_id long, url string, html string"


def shape(tag: str, *children: LayoutNode) -> LayoutNode:
    return LayoutNode(ElementSignature(tag), children)


def generate_article(rng) -> list[str]:
    return [" ".join(generate_words(rng, 12)) for _ in range(rng.randrange(2, 9))]


def generate_non_semantic_page(rng, lines: list[str]) -> str:
    """Generate a page with no semantic markup to distinguish boilerplate from content."""
    links = "".join(
        f"<div><a href='/{word}'>{word}</a></div>" for word in generate_words(rng, 8)
    )
    return (
        "<div><div>The Daily Example</div><div>All the news since last week</div></div>"
        + rng.choice(["", f"<section>{links}</section>"])
        + f"<div><h1>{lines[0]}</h1><div>Print this page</div><p>{'<p>'.join(lines[1:])}"
        + "<p>Thank you for reading.</div>"
        + f"<table><tr><td>{'Long terms of use. ' * 60}<td>Served in {rng.random():.4f} s</table>"
    )


def test_simple_tree_matching_preserves_order_and_ancestry():
    root = WrapperNode(ElementSignature("a"))
    first = shape(
        "a", shape("b", shape("x"), shape("y")), shape("c"), shape("d", shape("x"))
    )
    second = shape(
        "a", shape("c"), shape("b", shape("y")), shape("x"), shape("d", shape("x"))
    )
    assert len(list(root.absorb(first))) == matching_size(first, root, {}) == 7
    assert matching_size(second, root, {}) == 5
    assert [node.label.tag for node in root.absorb(second)] == list("acbyxdx")
    assert matching_size(first, root, {}) == matching_size(second, root, {}) == 7


def test_learns_template_from_pages_on_same_host(spark, rng, as_if_large):
    articles = [generate_article(rng) for _ in range(150)]
    urls = ["https://news.test/a", "http://user@NEWS.test:80?b"]
    rows = [
        (n, urls[n % 2], generate_non_semantic_page(rng, lines))
        for n, lines in enumerate(articles)
    ]
    rows.append((150, "https://alone.test/", rows[0][2]))
    result_df = extract_main_text(
        make_df(spark, PAGES_SCHEMA, rows), cohort_bytes=100_000
    ).orderBy("page_id")
    *same_host_texts, single_page_text = [row.text for row in result_df.collect()]
    assert same_host_texts == ["\n".join(lines) for lines in articles]
    assert "Print this page" in single_page_text


def test_detects_template_despite_many_duplicate_pages(spark, rng):
    articles = [generate_article(rng) for _ in range(20)]
    pages = [
        (generate_non_semantic_page(rng, lines), "\n".join(lines)) for lines in articles
    ]
    html, text = pages[0]
    pages += 500 * [(html, text)] + [(f"{html}<!-- {n} -->", text) for n in range(500)]
    rows = [(n, "//news.test", *page) for n, page in enumerate(pages)]
    result_df = extract_main_text(
        make_df(spark, PAGES_SCHEMA, rows), cohort_bytes=50_000
    )
    assert_same_rows(
        result_df, [(page_id, url, text) for page_id, url, _, text in rows]
    )


def test_constant_text_detection_is_independent_of_cohorts(spark, rng):
    articles = [
        generate_article(rng) + ["Shared by many."] * (n % 20 < 17) for n in range(200)
    ]
    pages = [
        lines + ["Shared by nearly all."] * (n % 20 > 0)
        for n, lines in enumerate(articles)
    ]
    rows = [
        (n, "//news.test", generate_non_semantic_page(rng, lines))
        for n, lines in enumerate(pages)
    ]
    result_df = extract_main_text(
        make_df(spark, PAGES_SCHEMA, rows), cohort_bytes=20_000
    ).orderBy("page_id")
    assert [row.text for row in result_df.collect()] == list(map("\n".join, articles))


def test_removes_boilerplate_that_varies_between_pages(rng):
    def make_html(lines: list[str]) -> str:
        noise = [" ".join(generate_words(rng, 40)) for _ in range(7)]
        return (
            f"<div class='page has-sidebar'><header><h1>{noise[0]}</h1></header>"
            f"<div id=cookieNotice>{noise[1]}</div>"
            f"<main><article><header><h1>{lines[0]}</h1></header>"
            f"<div class='ad-slot'>{noise[2]}</div><p>{'</p><p>'.join(lines[1:])}</p>"
            f"<form><p>{noise[3]}</form></article><section class=comments><article>{noise[4]}"
            f"</article></section></main><aside>{noise[5]}</aside><footer>{noise[6]}</footer></div>"
        )

    articles = [generate_article(rng) for _ in range(10)]
    assert extract_host_texts([Page(make_html(lines)) for lines in articles]) == list(
        map("\n".join, articles)
    )


@pytest.mark.parametrize("tag", ["div", "main"])
@pytest.mark.parametrize("pages", [1, 10])
def test_extracts_main_content_instead_of_article_teasers(rng, tag, pages):
    def make_page(lines: list[str]) -> Page:
        teasers = "".join(
            f"<article><p>{' '.join(generate_words(rng, 3))}</article>"
            for _ in range(2)
        )
        return Page(
            f"<{tag}><h1>{lines[0]}</h1><p>{'<p>'.join(lines[1:])}</{tag}>{teasers}"
        )

    articles = [generate_article(rng) for _ in range(pages)]
    assert extract_host_texts(list(map(make_page, articles))) == list(
        map("\n".join, articles)
    )


def test_single_page_extraction_uses_article_containing_title():
    html = f"<div>{'Long terms of use. ' * 60}</div><div><article><h1>a</h1><p>b</article></div>"
    assert extract_host_texts([Page(html)]) == ["a\nb"]


def test_article_duplicates_and_revisions_are_not_treated_as_template(rng):
    lines = generate_article(rng)
    articles = [[*lines, f"Version {min(i, 6)}"] for i in range(20)]
    pages = [Page(f"<article><p>{'<p>'.join(lines)}") for lines in articles]
    assert extract_host_texts(pages) == list(map("\n".join, articles))


def test_generated_ids_do_not_make_alignment_quadratic(rng, monkeypatch):
    comparisons, ids = count(), map(spelled, count())

    def counting_matching_size(*args) -> int:
        assert next(comparisons) < 100_000
        return matching_size(*args)

    def make_page(lines: list[str]) -> Page:
        body = "".join(f"<p id={next(ids)}>{line}" for line in lines)
        return Page(
            f"<div class=top>The Daily Example</div><div class=story>{body}</div>"
        )

    monkeypatch.setattr(wrappers, "matching_size", counting_matching_size)
    articles = [
        [" ".join(generate_words(rng, 8)) for _ in range(2_000)] for _ in range(8)
    ]
    assert extract_host_texts(list(map(make_page, articles))) == list(
        map("\n".join, articles)
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p>a &amp;lt; b&#33; &copy;\n\t c </p>", "a &lt; b! © c"),
        (
            "<title>t</title><script>x='</p><p>'</script><style>p{}</style><!-- <p>c --><p>a",
            "a",
        ),
        ("<P><b>one<br><p>t<i>w</i>o<br>lines<br> <br>three", "one\ntwo lines\nthree"),
        ("<p title='a>b'>1 < 2<span hidden>no</span><button>no</button></x>", "1 < 2"),
        (
            "<article><ul><li>a<li>b<ul><li>c</ul></ul>d<p><a href=x>link</a>",
            "a\nb\nc\nd\nlink",
        ),
        ("plain text <p unfinished", "plain text"),
        ("<div>" * 5_000 + "deep", "deep"),
        ("<nav>menu only</nav>", ""),
    ],
    ids=range(8),
)
def test_handles_malformed_and_edge_case_html(html, text):
    assert extract_host_texts([Page(html)]) == [text]


def test_handles_edge_case_rows(spark):
    long_page_lines = [f"line {i}" for i in range(30_000)]
    rows = [
        (1, None, "<p>a", "a"),
        (1, None, "<p>a", "a"),
        (None, "?", None, ""),
        (2, "", "", ""),
    ]
    rows.append(
        (
            3,
            "//long.test",
            "<p>".join(["", *long_page_lines]),
            "\n".join(long_page_lines),
        )
    )
    result_df = extract_main_text(
        with_conflicting_columns(make_df(spark, PAGES_SCHEMA, rows))
    )
    assert_same_rows(
        result_df, [(page_id, url, text) for page_id, url, _, text in rows]
    )
    assert extract_main_text(make_df(spark, PAGES_SCHEMA, [])).collect() == []
