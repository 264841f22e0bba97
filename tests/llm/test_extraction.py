"""Tests for main text extraction from HTML pages. All sites and reader comments are synthetic."""

import html
import re
from random import Random
from weakref import WeakSet

import pytest
from pyspark.sql import functions as F

from spendreach.llm import jobs
from spendreach.llm.dom import parse_page
from spendreach.llm.extraction import extract_main_text, extract_host
from spendreach.llm.tables import PAGES
from spendreach.llm.wrappers import SiteTemplate
from spendreach.sources.tables import create_local_dataframe, read_table
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import assert_rows_equal, connect_duckdb


def extract(*pages):
    trees = [parse_page(page) for page in pages]
    return list(map(SiteTemplate(trees).extract, trees))


def story(number):
    return [
        generate_text(number, 5),
        *(generate_text(100 * number + n, 40) for n in range(1, 3 + number % 4)),
    ]


def to_html(blocks):
    return f"<h1>{blocks[0]}</h1>" + "".join(f"<p>{block}</p>" for block in blocks[1:])


def unmarked_page(number, site="Daily Uqbar"):
    """Build a page with no tags or attributes that distinguish the article from boilerplate."""
    links = "".join(
        f"<div><a href='/{n}'>{generate_text(number + n, 3)}</a></div>"
        for n in range(5)
    )
    ad = "<div><p>Half price this week.</p></div>" if number % 2 else ""
    return f"""<body><div><h1>{site}</h1></div>{ad}<div>{links}</div>
        <div><div>{to_html(story(number))}<p>Follow {site} for more.</p></div>
        <div><p>{generate_text(number + 50, 12)}</p></div></div><div><p>{site}: {generate_text(0, 400)}</p></div>"""


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("", []),
        ("just  words", ["just words"]),
        ("<p>a &amp;lt; b&nbsp;&#233;&#x1F600; &copy\n\t c</p>", ["a &lt; b é😀 © c"]),
        (
            "<P>un<B>bro</B>ken <a href=x>link</a><p>next<br>line",
            ["unbroken link", "next", "line"],
        ),
        (
            "<title>t</title><script>x='</p><p>y'</script><style>p{}</style><!-- c -->z",
            ["z"],
        ),
        ("<ul><li>a<li>b<ul><li>c</ul><li>d</ul>", list("abcd")),
        ("<article>a<table><tr><td>b<td>c<tr><td>d</table></b></div>e", list("abcde")),
        (
            "<p>a <span hidden>x<span>y</span>z</span>b<p style='display: none'>x<p>c",
            ["a b", "c"],
        ),
        (
            "<div><h2 id=related-work>a</h2><p>b</p><div class='topAd'>x</div></div>",
            ["a", "b"],
        ),
        ("<nav>x</nav><form><h1>a</h1><p>b</p><form>x</form></form>", ["a", "b"]),
        (
            "<div class=has-sidebar><article>a</article><div class=sidebar>x y z</div></div>",
            ["a"],
        ),
        (
            "<article><header><h1>a</h1>x</header><p>b<footer>x</footer></article>",
            ["a", "b"],
        ),
        (
            "<article>a</article><div id=comments><article>so much longer</article></div>",
            ["a"],
        ),
        (
            "<main><section><p>a long part</section><section><p>b</section>",
            ["a long part", "b"],
        ),
        (
            "<article><p>a<p>a<ul><li><a href=1>x</a><li><a href=2>y</a></ul></article>",
            ["a", "a"],
        ),
        ("<nav>only a menu</nav>", []),
        ("<p>cut off <a href=/in/a/li", ["cut off"]),
        ("<![if x]>a<![bogus[ b ]]> 1 < 2", ["a 1 < 2"]),
    ],
)
def test_extracts_text_from_single_page(page, blocks):
    assert extract(page) == [blocks]


def test_learns_template_without_semantic_markup():
    assert extract(*map(unmarked_page, range(1, 7))) == list(map(story, range(1, 7)))
    assert extract(unmarked_page(1)) != [story(1)]


def test_removes_unmarked_inline_ads_and_keeps_republished_articles():
    ads = ["Buy hats.", "Buy boots.", "Buy gloves."] * 2
    pages = [
        f"<article>{to_html(story(n))}<div>{text}</div>" for n, text in enumerate(ads)
    ]
    assert extract(*pages) == list(map(story, range(6)))
    assert extract("<article><p>a<div><a href=/x>Buy hats.</a></div><p>b") == [
        ["a", "b"]
    ]

    articles = [story(n % 2) for n in range(6)]
    pages = [
        f"<p>{n}<article><div>{'</div><div>'.join(blocks)}"
        for n, blocks in enumerate(articles)
    ]
    assert extract(*pages) == articles


def test_duplicates_and_shared_paragraphs_are_not_treated_as_boilerplate():
    duplicates = [story(1)] * 6
    versions = [[*story(1), f"Update {n}."] for n in range(6)]
    with_shared_paragraph = [
        [*story(n), "Prices may vary."][: 9 if n else -1] for n in range(6)
    ]
    for articles in (duplicates, versions, with_shared_paragraph):
        pages = [
            f"<nav>{n}</nav><article>{to_html(blocks)}"
            for n, blocks in enumerate(articles)
        ]
        assert extract(*pages) == articles


def test_preserves_all_text_in_wide_and_deeply_nested_pages():
    blocks = [generate_text(seed, 3) for seed in range(3000)]
    wide_html = "".join(f"<p class='{block[:9]}'>{block}" for block in blocks)
    deep_html = "".join(f"<div>{block}" for block in blocks)
    assert extract(f"<article>{wide_html}", f"<article>{deep_html}") == [blocks, blocks]


@pytest.mark.parametrize(
    "lengths", [[20] * 6, [40] * 6, [40, 3, 4, 5, 6, 7], range(300, 306)]
)
def test_removes_trailing_disclaimer_regardless_of_section_count(lengths):
    def build_page(blocks):
        sections = (
            f"<h2>{title}</h2><p>{text}"
            for title, text in zip(blocks[::2], blocks[1::2])
        )
        return f"<article>{''.join(sections)}<div class=legal>No liability is accepted.</div>"

    articles = [
        [generate_text(1000 * n + k, 9) for k in range(2 * size)]
        for n, size in enumerate(lengths)
    ]
    assert extract(*map(build_page, articles)) == articles


def test_malformed_html_does_not_raise():
    rng = Random(0)
    fragments = "<p> </p> <div> </div> <article> <h1> <li> <td> <a </a> <nav> <svg> <!-- <![ x".split()
    fragments += [
        "&#x110000;",
        "&#" + "9" * 5000 + ";",
        " href=",
        "<?",
        "</",
        *'<>&"\0',
    ]
    for _ in range(200):
        assert (
            len(extract(*("".join(rng.choices(fragments, k=40)) for _ in range(3))))
            == 3
        )


def test_extracts_normalized_host(spark):
    urls = [
        "HTTPS://me@WWW.Example.org:80/a?b",
        "example.org#c//d",
        "//m.example.org",
        "",
        None,
    ]
    urls_df = create_local_dataframe(spark, [(url,) for url in urls], "url string")
    hosts = [row[0] for row in urls_df.select(extract_host("url")).collect()]
    assert hosts == ["example.org", "example.org", "m.example.org", "", ""]


def test_learns_template_per_host_regardless_of_page_count(spark):
    sites = dict(enumerate(["big"] * 200 + ["small"] * 5, start=1))
    rows = [
        (n, f"https://{site}.example/{n}", unmarked_page(n, site))
        for n, site in sites.items()
    ]
    result_df = extract_main_text(
        create_local_dataframe(spark, rows, PAGES.schema), cohort_pages=25
    )
    assert_rows_equal(result_df.drop("url"), [(n, "\n".join(story(n))) for n in sites])


def test_duplicate_rows_do_not_disrupt_template_learning(spark):
    page_ids = [*range(1, 7), *[3] * 3000]
    rows = [(n, f"https://site.example/{n}", unmarked_page(n)) for n in page_ids]
    result_df = extract_main_text(create_local_dataframe(spark, rows, PAGES.schema))
    assert_rows_equal(
        result_df.drop("url"), [(n, "\n".join(story(n))) for n in page_ids]
    )


def test_extracts_text_for_duplicates_with_distinct_ids_and_urls(spark):
    page_seeds = list(enumerate([*range(1, 7), *[3] * 3000]))
    rows = [
        (page_id, f"https://site.example/{page_id}", unmarked_page(seed))
        for page_id, seed in page_seeds
    ]
    result_df = extract_main_text(create_local_dataframe(spark, rows, PAGES.schema))
    assert_rows_equal(
        result_df.drop("url"),
        [(page_id, "\n".join(story(seed))) for page_id, seed in page_seeds],
    )


def test_removes_boilerplate_from_large_pages(spark):
    script = f"<script>{'x' * 4 * 2**20}</script>"
    rows = [
        (n, f"https://site.example/{n}", unmarked_page(n) + script) for n in range(1, 7)
    ]
    result_df = extract_main_text(create_local_dataframe(spark, rows, PAGES.schema))
    assert_rows_equal(
        result_df.drop("url"), [(n, "\n".join(story(n))) for n in range(1, 7)]
    )


def test_cohort_shares_template_across_arrow_batches(spark):
    rows = [(n, f"https://site.example/{n}", unmarked_page(n)) for n in range(1, 7)]
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    result_df = extract_main_text(create_local_dataframe(session, rows, PAGES.schema))
    assert_rows_equal(
        result_df.drop("url"), [(n, "\n".join(story(n))) for n in range(1, 7)]
    )


def test_site_template_retains_at_most_one_tree():
    live_trees = WeakSet()

    class LazyPages:
        def __iter__(self):
            for n in range(1, 7):
                assert len(live_trees) <= 1
                live_trees.add(tree := parse_page(unmarked_page(n)))
                yield tree

    assert list(map(SiteTemplate(LazyPages()).extract, LazyPages())) == list(
        map(story, range(1, 7))
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    long_text = generate_text(1, 200_000)
    rows = [
        (1, "u", None),
        (2, None, ""),
        (None, None, "<p>a"),
        *[(3, "v", f"<p>{long_text}")] * 2,
    ]
    result_df = extract_main_text(
        with_conflicting_columns(
            create_local_dataframe(spark, rows, PAGES.schema), "text"
        )
    )
    assert_rows_equal(
        result_df,
        [(1, "u", ""), (2, None, ""), (None, None, "a"), *[(3, "v", long_text)] * 2],
    )
    assert extract_main_text(create_local_dataframe(spark, [], PAGES.schema)).isEmpty()


def test_extracts_sample_articles_with_and_without_semantic_tags(spark, sample_dir):
    def extract_article_text(page):
        blocks = re.split(
            "</?(?:h1|p|br)>", re.search("<article>(.*)</article>", page, re.S)[1]
        )
        texts = (
            " ".join(html.unescape(block.replace("<b>", "")).split())
            for block in blocks
        )
        return "\n".join(filter(None, texts))

    pages = (
        connect_duckdb(sample_dir)
        .execute("SELECT page_id, url, html FROM pages")
        .fetchall()
    )
    expected = [
        (page_id, url, extract_article_text(page)) for page_id, url, page in pages
    ]
    assert_rows_equal(
        jobs.page_text(spark, sample_dir), [(*row, len(row[2])) for row in expected]
    )

    unmarked_html = F.regexp_replace(
        "html", '(?<=[</])(nav|article|footer|div class="ad")>', "div>"
    )
    result_df = extract_main_text(
        read_table(spark, sample_dir, PAGES).withColumn("html", unmarked_html)
    )
    assert len(set(map(tuple, result_df.collect())) & set(expected)) > 0.95 * len(
        expected
    )
