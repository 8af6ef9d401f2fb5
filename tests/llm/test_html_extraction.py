"""Tests for HTML template inference and text extraction. All sites and pages are synthetic."""

import re
from html import unescape
from random import Random

from tests.builders import read_table, create_df_from_tuples
from tests.comparison import assert_rows_equal
from tests.llm.corpus import generate_text, collect_dicts, with_conflicting_columns
from tradestrata.llm import queries
from tradestrata.llm.html_extraction import infer_templates, extract_main_text

BOILERPLATE_TEXT = (
    "This site is brought to you by people who never tire of saying so. " * 9
)


def create_pages_df(spark, rows):
    return with_conflicting_columns(
        create_df_from_tuples(spark, rows, "page_id long, url string, html string")
    )


def extract_texts(spark, rows):
    extracted = collect_dicts(
        extract_main_text(
            create_pages_df(spark, [(n, *row) for n, row in enumerate(rows)])
        )
    )
    return [row["text"] for row in sorted(extracted, key=lambda row: row["page_id"])]


def make_non_semantic_page(paragraphs, teaser):
    """Build a page with no semantic tags or class names to identify its sections."""
    body = "".join(f"<p>{paragraph}" for paragraph in paragraphs)
    return (
        f'<div class="x"><div class="y">{BOILERPLATE_TEXT}</div>'
        f'<div class="z" id="z{len(body)}">{body}<div class="w">Tell your friends</div></div>'
        f'<div class="v">{teaser}</div></div>'
    )


def test_template_identifies_article_in_non_semantic_markup(spark, any_limits):
    rng = Random(1)
    articles = [
        [generate_text(rng, 40) for _ in range(rng.randint(2, 5))] for _ in range(12)
    ]
    articles.append(["A brief note"])
    for paragraphs in articles[:7]:
        paragraphs.append("A sentence that many articles happen to end with")
    pages = [
        make_non_semantic_page(paragraphs, generate_text(rng, 9))
        for paragraphs in articles
    ]
    rows = [(f"HTTPS://news.example.test:80/{n}", html) for n, html in enumerate(pages)]
    *texts, fallback_text = extract_texts(
        spark, [*rows, *rows[-1:] * 30, ("//other.example.test", pages[-1])]
    )
    assert texts == [
        "\n".join(paragraphs) for paragraphs in articles + articles[-1:] * 30
    ]
    assert BOILERPLATE_TEXT.strip() in fallback_text


def test_template_excludes_inconsistently_ordered_elements(spark):
    def make_page(host, page_id):
        parts = ['<div class="a">first</div>', '<div class="b">second</div>']
        step = -1 if host == "swaps.test" and page_id % 2 else 1
        return page_id, host, "".join(parts[::step]) + f"<p>{page_id}"

    expected_counts = {"swaps.test": 0, "stays.test": 2}
    rows = [
        make_page(host, page_id) for host in expected_counts for page_id in range(8)
    ]
    templates = collect_dicts(infer_templates(create_pages_df(spark, rows)))
    assert {
        row["host"]: len(row["fixed_texts"]) for row in templates
    } == expected_counts


def test_preserves_article_duplicated_across_all_host_pages(spark):
    rows = [
        ("copies.test", f"<!-- {n} --><article><h1>Title</h1><p>Text") for n in range(9)
    ]
    assert extract_texts(spark, rows) == ["Title\nText"] * 9


def test_removes_boilerplate_and_parses_malformed_html(spark):
    cases = {
        None: "",
        "": "",
        "just  text &amp;\n more&#33; 1 < 2 &unknown;": "just text & more! 1 < 2 &unknown;",
        "<title>t</title><style>p{}</style><SCRIPT>a='</p><p>'</SCRIPT ><p>one<p>two": "one\ntwo",
        "<p title='a > b'>in<b>line</b> <a href=x>link</a><!-- <p>no --> &lt;p&gt;": (
            "inline link <p>"
        ),
        "<header>h</header><nav>n</nav><main><p>text<aside>a</aside></main><footer>f": "text",
        "<article><header><h1>Title</h1></header><p>a<br>b<ul><li>c<li>d</ul>": "Title\na\nb\nc\nd",
        "<article><p>text<div class='top-ad'>x</div><form>f</form><p hidden>h</article>": "text",
        "<div class=cookie-notice>c</div><p>text<div id=comments><article>said</article>": "text",
        "<form><div class='page sidebar-left'><main><p class='lead shadow'>text</main>": "text",
        "<h1>Title</h1><ul><li><a href=/>Home</a> |</ul><div><p>the much longer text": (
            "Title\nthe much longer text"
        ),
        "</div></p><svg/><button>press</button><select><p>text<script>cut off": "text",
        "<div>" * 50_000 + "deep" + "</span>" * 50_000 + "<a b='": "deep",
        "<article>" + "<p>é\U0001f600" * 50_000: "\n".join(["é\U0001f600"] * 50_000),
    }
    urls = [None, "", "not a url", *(f"http://{n}.test" for n in range(len(cases) - 3))]
    assert extract_texts(spark, zip(urls, cases, strict=True)) == list(cases.values())


def test_handles_duplicate_null_rows_and_empty_input(spark):
    assert_rows_equal(
        extract_main_text(create_pages_df(spark, [(None,) * 3] * 2)),
        [(None, None, "")] * 2,
    )
    assert extract_main_text(create_pages_df(spark, [])).isEmpty()


def test_query_extracts_articles_from_sample_data(spark, sample_dir):
    def extract_article(html):
        inner_html = re.sub(
            "</?b>", "", html.partition("<article>")[2].partition("</article>")[0]
        )
        blocks = (
            " ".join(unescape(block).split())
            for block in re.split("<[^>]*>", inner_html)
        )
        text = "\n".join(filter(None, blocks))
        return text, len(text)

    rows = read_table(sample_dir("sf0.1"), "pages")
    expected = [
        (row["page_id"], row["url"], *extract_article(row["html"])) for row in rows
    ]
    assert_rows_equal(queries.html_extraction(spark, sample_dir("sf0.1")), expected)
