"""Tests for site template (boilerplate) removal, using synthetic pages."""

from __future__ import annotations

import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from pixelferry.llm import extract_main_text, site_templates
from pixelferry.llm.page import Page
from tests.llm import corpora
from tests.llm.corpora import PAGES_SCHEMA, create_df, generate_text

LONG_TEXT = generate_text(1, 40)
HTML_FRAGMENTS = (
    "< > </ <p> </p> <a <div> </div> <header> <h1> <article> x ' \" = &".split()
)


def extract_texts_by_page(spark, rows):
    return dict(
        extract_main_text(create_df(spark, rows, PAGES_SCHEMA))
        .select("page_id", "text")
        .collect()
    )


def make_non_semantic_page(*paragraphs):
    """Build a page whose template can only be detected by its repetition across pages."""
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    return f"<div class=x1>{generate_text('top', 200)}</div>{body}<div class=x2><p>{generate_text('end')}</p></div>"


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("", ""),
        ("just  text", "just text"),
        (
            "<p>a &amp; b&nbsp;&lt;c&gt; &#x41;&#66; &copy 1 < 2</p>",
            "a & b <c> AB © 1 < 2",
        ),
        (
            "<p><b>bo</b>ld\n  text<br>next<p>a <a href='x>y'>link</a>",
            "bold text\nnext\na link",
        ),
        (
            "<title>t</title><script>x='</p><p>no'</script><style>p{}</style><!-- <p>no -->a",
            "a",
        ),
        ("<ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table>", "a\nb\nc\nd\ne"),
        (
            "<nav>n</nav><header>h</header><p>a</p><aside>s</aside><footer>f</footer>",
            "a",
        ),
        (
            "<div>x</div><ARTICLE><h1>T</h1><p>a</p><div class='ad-slot'>buy</div></ARTICLE>",
            "T\na",
        ),
        ("<article><header><h1>T</h1><p>by me</p></header><p>a</p></article>", "T\na"),
        (
            f"<article><p>a</p></article><div id=comments><article>{LONG_TEXT}</article></div>",
            "a",
        ),
        (
            f"<article><p>a</p></article><div id=comments><article><p>{LONG_TEXT}</article></div>",
            "a",
        ),
        (
            f"<div><h1>T</h1><p>a</p></div><div class=comments><p>{LONG_TEXT}</p></div>",
            "T\na",
        ),
        ("<article><p>story</p><article><p>me too</p></article></article>", "story"),
        ("<p>a</p><form><label>mail</label>Join us<button>go</button></form>", "a"),
        (
            f"<form><div class=menu>m</div><h1>T</h1><p>{LONG_TEXT}</p></form>",
            f"T\n{LONG_TEXT}",
        ),
        (
            "<div class='page has-sidebar'><p>a</p><div class=sideBar-widget>s</div></div>",
            "a",
        ),
        (
            "<p hidden>x</p><p style='display: none'>y</p><div role=navigation>n</div><p>a",
            "a",
        ),
        ("<div><a>1</a> | <a>2</a> | <a>3</a></div><p>a</p>", "a"),
        (
            f"<div>site</div><div><h1>T</h1><div><p>{LONG_TEXT}</p></div></div>",
            f"T\n{LONG_TEXT}",
        ),
        (
            f"<section><p>{LONG_TEXT}</p></section><section><p>end</p></section>",
            f"{LONG_TEXT}\nend",
        ),
        (
            f"<div><h1>T</h1><p>{LONG_TEXT}</p></div><div><p>{LONG_TEXT}<p>{LONG_TEXT}</div>",
            f"T\n{LONG_TEXT}",
        ),
        (
            f"<table><tr><td>side<td>{LONG_TEXT}<br><br>end<td>buy</table>",
            f"{LONG_TEXT}\nend",
        ),
        ("<form><nav>n</nav><article><p>a</p></article></form>", "a"),
        ("<nav>only</nav><div class=cookie-notice><p>We use cookies.</p></div>", ""),
        ("<p>a&#" + "9" * 5000 + ";", "a\N{REPLACEMENT CHARACTER}"),
    ],
    ids=lambda value: value[:40],
)
def test_extracts_main_text_without_template(html, text):
    assert Page(html).main_text((), ()) == text


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_yields_normalized_text(fragments):
    for line in Page(" ".join(fragments)).main_text((), ()).splitlines():
        assert line and line == " ".join(line.split())


@pytest.mark.parametrize(
    "unit", ["<div>x", "<a b='", "<!--", "<", "<form><h1>x<p>", "<a><span>", "<script "]
)
def test_parses_adversarial_html_in_linear_time(unit):
    start_time = time.process_time()
    Page(unit * 30_000).main_text((), ())
    assert time.process_time() - start_time < 5


def test_templates_are_learned_and_removed_per_host(spark, large_plans):
    rows = [
        (n, f"https://A.example/{n}", make_non_semantic_page(generate_text(n, 30)))
        for n in range(12)
    ]
    rows.append((99, "https://b.example/", make_non_semantic_page("Alone.")))
    texts = extract_texts_by_page(spark, rows)
    assert (
        texts.pop(99) == f"{generate_text('top', 200)}\nAlone.\n{generate_text('end')}"
    )
    assert texts == {n: generate_text(n, 30) for n in range(12)}


def test_keeps_shared_article_text_but_removes_site_wide_boilerplate(spark):
    def make_page(n):
        quote = "<p>An old saying.</p>" * (n % 3 == 0)
        return f"<article><p>{generate_text(n)}</p>{quote}<p>Tell your friends.</p></article>"

    texts = extract_texts_by_page(
        spark, [(n, "//a.example", make_page(n)) for n in range(20)]
    )
    assert texts == {
        n: generate_text(n) + "\nAn old saying." * (n % 3 == 0) for n in range(20)
    }


def test_duplicate_and_revised_articles_are_not_treated_as_templates(spark):
    duplicates = [
        (n, "//a.example", f"<p>{LONG_TEXT}</p><div class=ad>{n}</div>")
        for n in range(10)
    ]
    revisions = [
        (n, "//b.example", f"<article><p>{LONG_TEXT}<p>v{n}") for n in range(10, 20)
    ]
    texts = extract_texts_by_page(spark, duplicates + revisions)
    assert texts == {n: LONG_TEXT + f"\nv{n}" * (n >= 10) for n in range(20)}
    assert (
        not site_templates(create_df(spark, duplicates, PAGES_SCHEMA)).first().recurring
    )


def test_keeps_republished_article_without_semantic_markup(spark):
    def make_page(n):
        article = f"<div><h1>T{min(n, 5)}</h1><p>{generate_text(min(n, 5))}</p></div>"
        return f"<div>{LONG_TEXT}</div>{article}<div>{generate_text(f'advert {n}', 9)}</div>"

    texts = extract_texts_by_page(
        spark, [(n, "//a.example", make_page(n)) for n in range(9)]
    )
    assert texts == {n: f"T{min(n, 5)}\n{generate_text(min(n, 5))}" for n in range(9)}


def test_handles_edge_case_rows(spark):
    large_text = generate_text(2, 200_000)
    rows = [
        (1, None, None),
        (None, "no url", "<p>a"),
        *[(3, "//h", f"<p>{large_text}")] * 2,
        (4, "", ""),
    ]
    result_df = extract_main_text(
        corpora.with_conflicting_columns(create_df(spark, rows, PAGES_SCHEMA))
    )
    expected = [(1, ""), (3, large_text), (3, large_text), (4, ""), (None, "a")]
    assert corpora.collect_sorted_rows(result_df, "page_id", "text") == expected
    corpora.assert_conflicting_columns_preserved(result_df)
    assert extract_texts_by_page(spark, []) == {}
