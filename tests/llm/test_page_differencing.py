"""All pages in these tests are synthetic."""

import html
import random
import re
from functools import cache
from os.path import commonprefix

import pytest

from taxaspark.llm import queries
from taxaspark.llm.html_lines import extract_article_text, extract_lines
from taxaspark.llm.page_differencing import (
    longest_common_subsequence,
    extract_main_text,
)
from tests.llm.support import (
    assert_clashing_columns_kept,
    generate_text,
    read_parquet_rows,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_rows, table

PAGE_SCHEMA = "page_id long, url string, html string"


def story(seed: int) -> str:
    return " ".join(generate_text(seed, 40).split())


def make_unmarked_page(site: str, seed: int) -> str:
    """Build a page whose boilerplate can only be detected by diffing it against another page from the same site."""
    return f"<p>Welcome to {site}<p>Today at {site}<p>{story(seed)}<p>More of {site}<p>{story(-seed - 1)}<p>© {site}"


def test_longest_common_subsequence_matches_recursive_reference():
    rng = random.Random(0)
    for _ in range(300):
        a, b = ([rng.randrange(5) for _ in range(rng.randrange(14))] for _ in range(2))

        @cache
        def lcs_length(i, j, a=tuple(a), b=tuple(b)):
            if i == len(a) or j == len(b):
                return 0
            return (
                1 + lcs_length(i + 1, j + 1)
                if a[i] == b[j]
                else max(lcs_length(i + 1, j), lcs_length(i, j + 1))
            )

        positions, b_iter = longest_common_subsequence(a, b), iter(b)
        assert positions == sorted(set(positions)) and len(positions) == lcs_length(
            0, 0
        )
        assert all(a[position] in b_iter for position in positions)


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (None, ""),
        ("plain  \n text", "plain text"),
        ("<p>a &amp;lt; b &#233;&#xE9; &copy; 1 < 2</p>", "a &lt; b éé © 1 < 2"),
        pytest.param(
            f"&#{'0' * 5000}65;&#{'9' * 5000};", "A\ufffd", id="endless references"
        ),
        ("<P>in<B>line</B><br>next<p>open<div>box", "inline next open box"),
        (
            '<title>t</title><script>a="</p>"</script><style>p{}</style><!-- <p>no</p> --><p title="a>b">yes',
            "yes",
        ),
        ("<p>whole</p><script>never closed", "whole"),
        (
            "<nav>n</nav><header>h</header><p>story</p><aside>a</aside><form>f</form><footer>f</footer>",
            "story",
        ),
        (
            '<div class="ad">buy</div><div id="cookieNotice">ok</div><div class="lead has-sidebar">story</div>',
            "story",
        ),
        (
            "<div>outside</div><article><header><h1>Title</h1></header><p>story</article>",
            "Title story",
        ),
        (
            '<article><p>story<div class="comments"><p>first!</div><article>reply</article><p>end</article>',
            "story end",
        ),
        (
            '<p>a <span hidden>x</span>b<div style="display: none">y</div><p>c<button>go</button>',
            "a b c",
        ),
        (
            "<ul><li><a>Home</a><li><a>News</a></ul><div><p>see <a>it</a><ul><li>one<li>two</ul>",
            "see it one two",
        ),
        (
            "<div>an offer</div><div><h1>Title</h1><div><p>the story</div></div><div>a remark</div>",
            "Title the story",
        ),
        ("<form><main><p>story</p></main><p>imprint</p></form>", "story"),
        (
            '<div class="sidebar-layout"><h1>Title</h1><p>story</p><div class="ad">buy</div></div>',
            "Title story",
        ),
        (
            "<div><h1>Site</h1></div><div><h1>Title</h1><p>story</div><div>remark</div>",
            "Title story",
        ),
        ("<header><h1>The site's long name</h1></header><p>story", "story"),
        (
            '<div class="a">offer</div><div class="b">the story</div><div class="b">ends</div>',
            "the story ends",
        ),
    ],
)
def test_extracts_article_text_using_markup_only(page, text):
    assert extract_article_text(extract_lines(page), set()) == text


def test_removes_boilerplate_per_host_and_section_across_block_boundaries(spark):
    sites = [
        ("big.test", "news"),
        ("big.test", "shop"),
        ("big.test", "news"),
        ("small.test", "news"),
    ]
    page_specs = [(n, *sites[n % 4]) for n in range(1, 41)]
    rows = [
        (n, f"https://{host}/{section}/{n}", make_unmarked_page(host + section, n))
        for n, host, section in page_specs
    ]
    extracted_df = extract_main_text(table(spark, PAGE_SCHEMA, rows), block_pages=3)
    expected = [(n, f"{story(n)} {story(-n - 1)}", 4) for n, *_ in page_specs]
    assert_same_rows(extracted_df.select("page_id", "text", "n_shared_lines"), expected)


def test_preserves_article_with_duplicate_pages_and_shared_paragraphs(spark):
    def make_page(seed):
        return f"<article><p>A common saying.<p>{story(seed)}<div>Tell your friends</div></article>"

    rows = [
        (1, "http://a.test/1", make_page(1)),
        (2, "http://a.test/1?print", make_page(1)),
        (3, "http://a.test/2", make_page(2)),
    ]
    extracted_df = extract_main_text(table(spark, PAGE_SCHEMA, [*rows, rows[0]]))
    expected = [
        (n, f"A common saying. {story(seed)}")
        for n, seed in [(1, 1), (1, 1), (2, 1), (3, 2)]
    ]
    assert_same_rows(extracted_df.select("page_id", "text"), expected)


@pytest.mark.parametrize("block_pages", [2, 256])
def test_consecutive_duplicates_are_each_diffed_against_a_distinct_page(
    spark, block_pages
):
    rows, expected = [], []
    for host, counter_template in [("exact.test", ""), ("counted.test", "{} views")]:
        for n in range(9):
            rows.append(
                (
                    n,
                    f"http://{host}/a?utm={n}",
                    f"{make_unmarked_page(host, 1)}<p>{counter_template.format(n)}",
                )
            )
            expected.append(
                (
                    rows[-1][1],
                    f"{story(1)} {story(-2)} {counter_template.format(n)}".strip(),
                    4,
                )
            )
        rows.append((9, f"http://{host}/b", make_unmarked_page(host, 5)))
        expected.append((rows[-1][1], f"{story(5)} {story(-6)}", 4))
    extracted_df = extract_main_text(table(spark, PAGE_SCHEMA, rows), block_pages)
    assert_same_rows(extracted_df.select("url", "text", "n_shared_lines"), expected)


@pytest.mark.parametrize("block_pages", [1, 7])
def test_reference_page_selection_matches_brute_force_per_host(spark, block_pages):
    rng, rows, expected = random.Random(0), [], []
    for host in range(30):
        pages, n_lines = [], rng.randint(4, 15)
        for _ in range(rng.randint(1, 8)):
            pages += [
                ["x" * n for n in rng.sample(range(1, n_lines), rng.randint(1, 3))]
            ] * rng.choice([1, 1, 9])
        urls = [f"http://{host}.test/{n:03}" for n in range(len(pages))]
        for page_id, lines in enumerate(pages):
            candidates = [
                (
                    max(lines, key=len) not in other_lines,
                    len(commonprefix([urls[page_id], urls[n]])),
                    -abs(page_id - n),
                    -n,
                    other_lines,
                )
                for n, other_lines in enumerate(pages)
                if set() < set(lines) & set(other_lines) < set(lines)
            ]
            shared_indices = (
                longest_common_subsequence(
                    list(map(len, lines)), list(map(len, max(candidates)[-1]))
                )
                if candidates
                else []
            )
            rows.append((page_id, urls[page_id], "<p>" + "<p>".join(lines)))
            expected.append(
                (
                    urls[page_id],
                    " ".join(
                        line for n, line in enumerate(lines) if n not in shared_indices
                    ),
                )
            )
    assert_same_rows(
        extract_main_text(table(spark, PAGE_SCHEMA, rows), block_pages).select(
            "url", "text"
        ),
        expected,
    )


def test_extraction_handles_edge_cases(spark):
    lines = [f"line {n}" for n in range(30_000)]
    rows = [
        (1, None, "<p>no address"),
        (2, "http://a.test/x", None),
        (None, "junk", ""),
        (4, "http://a.test/long", "<p>menu<p>" + "<p>".join(lines)),
        (5, "http://a.test/deep", "<p>menu" + "<div>" * 20_000 + "bottom"),
    ]
    extracted_df = extract_main_text(
        with_clashing_columns(table(spark, PAGE_SCHEMA, rows))
    )
    expected = [
        (1, "no address"),
        (2, ""),
        (None, ""),
        (4, " ".join(lines)),
        (5, "bottom"),
    ]
    assert_same_rows(extracted_df.select("page_id", "text"), expected)
    assert_clashing_columns_kept(extracted_df)
    assert collect_rows(extract_main_text(table(spark, PAGE_SCHEMA, []))) == []


def test_query_extracts_full_article_text(spark, data_dir):
    def get_expected_text(page):
        inner_html = "".join(re.findall("(?s)<article>(.*)</article>", page or ""))
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    expected = [
        (page["page_id"], page["url"], get_expected_text(page["html"]))
        for page in read_parquet_rows(data_dir, "pages")
    ]
    assert_same_rows(
        queries.extract_page_texts(spark, data_dir).drop("n_shared_lines"),
        [(*row, len(row[2])) for row in expected],
    )
