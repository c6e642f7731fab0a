"""All pages and URLs in these tests are synthetic."""

import html
import random
import re
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from carrel.llm.alignment import longest_common_subsequence
from carrel.llm.articles import extract_article_lines
from carrel.llm.html_lines import parse_lines
from carrel.llm.page_text import extract_main_text
from carrel.llm.queries import page_texts
from carrel.session import temporary_settings
from tests.llm.support import (
    LONG_TEXT,
    generate_text,
    sample_column,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, rows_of


def make_pages(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "page_id bigint, url string, html string", rows)
    )


def make_unmarked_page(section: str, *paragraphs: str) -> str:
    """Build a page whose markup doesn't distinguish boilerplate from content."""
    lines = [f"Welcome to {section}", *paragraphs, f"All about {section}, since 1999"]
    return "".join(f"<div>{line}</div>" for line in lines)


def extract_main_lines(page: str, *neighbours: str) -> list[str]:
    return extract_article_lines(
        parse_lines(page), [parse_lines(other) for other in neighbours]
    )


@given(st.text("abcd", max_size=25), st.text("abce", max_size=25))
def test_alignment_is_a_longest_common_subsequence(first, second):
    lengths = [0] * (len(second) + 1)
    for item in first:
        prev = lengths[:]
        for n, other in enumerate(second):
            lengths[n + 1] = (
                prev[n] + 1 if item == other else max(prev[n + 1], lengths[n])
            )
    indices = longest_common_subsequence(first, second)
    remaining = iter(second)
    assert indices == sorted(set(indices)) and len(indices) == lengths[-1]
    assert all(first[index] in remaining for index in indices)


@pytest.mark.parametrize(
    "page, lines",
    [
        (
            "<p>a <b>b</b>c\n\t d &amp;lt; &#x41;&nbsp;</p>tail",
            ["a bc d &lt; A", "tail"],
        ),
        ("<p><b>one<br><p>two<br>too<br> <br>three", ["one", "two too", "three"]),
        (
            "<title>t</title><style>p{}</style><script>x='</p>'</script><!-- c -->seen",
            ["seen"],
        ),
        ("<ul><li>a<li>b</ul><table><tr><td>c<td>d</table>", ["a", "b", "c", "d"]),
        ('<p hidden>a<p style="display: none">b<p>c<![odd[ d ]]></i>', ["c"]),
        ("<div>" * 5000 + "deep", ["deep"]),
    ],
    ids=range(6),
)
def test_parse_lines_handles_malformed_html(page, lines):
    assert [line.text for line in parse_lines(page)] == lines


@given(
    st.lists(
        st.sampled_from([*'<>/&#![-=" x1', "p", "div", "<a>", "</p>", "<br>", "<svg>"])
    )
)
def test_parser_handles_arbitrary_markup(fragments):
    assert all(
        line == line.strip() != ""
        for line in extract_main_lines("".join(fragments), "<p>x</p>")
    )


def test_diffing_pages_detects_unmarked_boilerplate():
    page = make_unmarked_page("news", "First story.", "Its end.")
    other = make_unmarked_page("news", "Second story.")
    assert extract_main_lines(page, other) == ["First story.", "Its end."]
    assert len(extract_main_lines(page)) == 4


def test_boilerplate_detection_ignores_duplicate_pages():
    page = make_unmarked_page("news", generate_text(1, 50))
    other = make_unmarked_page("news", generate_text(2, 50))
    assert extract_main_lines(page, page, page + "<p>12:05</p>", other) == [
        generate_text(1, 50)
    ]


def test_removes_shared_notices_but_keeps_shared_sentences():
    def make_page(seed: int) -> str:
        return (
            f'<form class="has-sidebar"><header>Site</header><div class="x1">Buy {seed}</div>'
            f"<article><header><h1>Title {seed}</h1></header><p>{generate_text(seed, 40)}</p>"
            '<p>As they say.</p><div class="x2">Follow us</div>'
            f'<ol id="list" class="userComments"><li>Nice {seed}</ol>'
            f"</article><aside>See also {seed}</aside></form>"
        )

    assert extract_main_lines(make_page(1), make_page(2)) == [
        "Title 1",
        generate_text(1, 40),
        "As they say.",
    ]


LAYOUTS = {
    "nested": '<div class="a">{menu}</div><div class="b"><div class="c">{title}{text}</div>'
    '<div class="d">{comments}</div></div><div class="e">{advert}</div>'
    '<div class="f">{legal}</div>',
    "title apart": '<div id="a"><h1>Site</h1>{menu}{advert}</div><div id="b">{title}</div>'
    '<div id="c">{text}</div><div id="d">{comments}</div><div id="e">{legal}</div>',
    "no classes": "<div>{menu}</div><div>{title}{text}</div><div>{comments}</div>"
    "<div>{legal}</div>",
    "table": "<table><tr><td>{menu}<td>{title}{text}<td>{advert}<tr><td>{comments}</table>{legal}",
    "headers": '<header>{advert}</header><div class="post"><header>{title}</header>{text}</div>',
    "flat": "{menu}{advert}{title}{text}{legal}",
}


@pytest.mark.parametrize("layout", LAYOUTS.values(), ids=LAYOUTS)
def test_extracts_article_from_layouts_without_semantic_names(layout):
    def make_blocks(seed: int) -> list[str]:
        return [
            f"Title {seed}",
            generate_text(seed, 25),
            f"Part {seed}",
            f"item {seed}",
            generate_text(-seed, 9),
        ]

    def make_page(seed: int) -> str:
        title, *text = make_blocks(seed)
        return layout.format(
            menu=f'<ul><li><a href="/">Home</a><li><a href="/n">Next: {seed}</a></ul>',
            title=f"<h1>{title}</h1>",
            text="<p>{}</p><h2>{}</h2><ul><li>{}</ul><blockquote>{}</blockquote>".format(
                *text
            ),
            comments="".join(
                f"<div><p>{generate_text(9 * seed + n, 60)}</p></div>" for n in range(3)
            ),
            advert=f"<p>{generate_text(50 + seed, 12)}</p>",
            legal=f"<p>{generate_text(99, 80)}</p>",
        )

    assert extract_main_lines(make_page(1), make_page(2), make_page(3)) == make_blocks(
        1
    )


# Maps each host to its article HTML template and the expected extracted text. {0} is the title,
# {1} to {3} are paragraphs, and {4} is page-specific text that is not part of the article.
FULL_TEXT_TEMPLATE = "{0}|{1}|{2}|{3}"
HOSTS = {
    "remark": (
        '<h1>{0}</h1><div class="content has-sidebar"><p>{1}<p>{2}<p>{3}</div>',
        FULL_TEXT_TEMPLATE,
    ),
    "category": (
        '<h1>{0}</h1><article class="post category-social"><p>{1}<p>{2}<p>{3}',
        FULL_TEXT_TEMPLATE,
    ),
    "two-classes": (
        '<h1>{0}</h1><div class="column social"><p>{1}<p>{2}<div class="x ad">{4}</div><p>{3}',
        FULL_TEXT_TEMPLATE,
    ),
    "anchor": (
        '<article><h1>{0}</h1><p>{1}<section id="related-work"><p>{2}</section><p>{3}</article>',
        FULL_TEXT_TEMPLATE,
    ),
    "wrapped": (
        "<div><h1>{0}</h1></div><div><p>{1}</div><div><p>{2}</div><div><p>{3}</div>",
        FULL_TEXT_TEMPLATE,
    ),
    "continued": (
        "<div><h1>{0}</h1><p>{1}<p>{2}</div><div><p>{3}</div>",
        FULL_TEXT_TEMPLATE,
    ),
    "lead": (
        '<div class="a"><h1>{0}</h1><p>{1}</div>'
        '<div class="b"><div><p>{2}</div><div><p>{3}</div></div>',
        FULL_TEXT_TEMPLATE,
    ),
    "byline": (
        '<div class="a"><h1>{0}</h1><p>By {0}<p>{1}</div>'
        '<div class="b"><div><p>{2}</div><div><p>{3}</div></div>',
        "{0}|By {0}|{1}|{2}|{3}",
    ),
    "body-class": (
        '<h1>{0}</h1><p>{1}<div class="entry-content share"><p>{2}<p>{3}',
        FULL_TEXT_TEMPLATE,
    ),
    "ambiguous": (
        '<h1>{0}</h1><div class="notice"><p>{1}<p>{2}<p>{3}',
        FULL_TEXT_TEMPLATE,
    ),
    "last": (
        '<div><h1>{0}</h1><p>{1}<p>{2}<p class="last">{3}</div>',
        FULL_TEXT_TEMPLATE,
    ),
    "recipes": (
        "<article><h1>{0}</h1><h2>Ingredients</h2><ul><li>{1}<li>Salt</ul>"
        '<h2 class="t">Method</h2><p>{2}<p>Serve hot.<p class="x">Print this</article>',
        "{0}|Ingredients|{1}|Salt|Method|{2}|Serve hot.",
    ),
    "facts": (
        '<h1>{0}</h1><div class="a"><table><tr><th>Name<th>Use<tr><td>{1}<td>{2}</table></div>',
        "{0}|Name|Use|{1}|{2}",
    ),
    "discussed": (
        '<h1>{0}</h1><p>{1}<p>{2}<p>{3}<div class="z"><h3>Comments</h3><p>{4}</div>',
        FULL_TEXT_TEMPLATE,
    ),
    "interrupted": (
        '<h1>{0}</h1><div>0 comments</div><p>{1}<p><a href="#">Back to top</a><p>{2}<p>{3}',
        FULL_TEXT_TEMPLATE,
    ),
    "sources": (
        '<article><h1>{0}</h1><p>{1}<p>{2}<ol class="sources"><li><a href="/">{3}</a></ol>',
        FULL_TEXT_TEMPLATE,
    ),
    "short": (
        "".join(f"<div>{generate_text(n, 40)}</div>" for n in range(900, 910))
        + "<div>{0}",
        "{0}",
    ),
}


@pytest.fixture(scope="module")
def extracted(spark):
    """Return the actual and expected texts by host, with nine pages per host."""
    rows, expected = [], defaultdict(list)
    for host, (article, text) in HOSTS.items():
        for n in range(9):
            fields = [
                f"Title {n}",
                *(generate_text(10 * n + part, 60 - 9 * part) for part in range(1, 5)),
            ]
            article_html = article.format(*fields) + "</article></div>"
            page = f"<div>Welcome to us</div>{article_html}<div>Since 1999</div>"
            rows.append((len(rows), f"http://{host}/{n}", page))
            expected[host].append(text.format(*fields).replace("|", "\n\n"))
    actual = defaultdict(list)
    for row in sorted(extract_main_text(make_pages(spark, rows)).collect()):
        actual[row.url.split("/")[2]].append(row.text)
    return actual, expected


@pytest.mark.parametrize("host", HOSTS)
def test_keeps_full_article_and_removes_boilerplate(extracted, host):
    actual, expected = extracted
    assert actual[host] == expected[host]


def reference_page_texts(pages: list[list[str]]) -> list[str]:
    """Compute the expected texts of one host's flat pages. Shared lines must have the same order."""
    distinct_pages = {tuple(page) for page in pages if page}
    counts = Counter(line for page in pages for line in page)
    for line, count in counts.items():
        is_common = 16 * count >= sum(map(bool, pages))
        counts[line] *= is_common and sum(line in lines for lines in distinct_pages) > 1

    texts = []
    for n, page in enumerate(pages):
        template = {
            line
            for line in page
            if counts[line] >= 0.9 * max(map(counts.get, page)) > 0
        }
        content = set(page) - template
        overlaps = [
            common
            for other in pages[max(n - 4, 0) : n] + pages[n + 1 : n + 5]
            if (common := set(page) & set(other))
            and sum(map(len, common & content)) < 0.9 * sum(map(len, content))
        ]
        majority_lines = {
            line
            for line in page
            if 2 * sum(line in overlap for overlap in overlaps) >= len(overlaps)
        }
        boilerplate = majority_lines if overlaps else template
        indices = [index for index, line in enumerate(page) if line not in boilerplate]
        texts.append("\n\n".join(page[indices[0] : indices[-1] + 1] if indices else []))
    return texts


@pytest.mark.parametrize("partitions", [1, 8, 200])
def test_boilerplate_removal_matches_reference_implementation(spark, partitions):
    rng, rows, expected = random.Random(5), [], []
    for host, size in enumerate([1, 2, 5, 20, 120]):
        pages = []
        while len(pages) < size:
            section = len(pages) // 25
            header = [f"Site {host}", f"Section {section}", f"Offer {rng.randrange(3)}"]
            article = [
                generate_text(rng.randrange(10**6), rng.choice([2, 200]))
                for _ in range(2)
            ]
            page = [*header[rng.randrange(2) :], *article, "Goodbye"] * (
                rng.random() < 0.9
            )
            pages += [page] * rng.choice([1, 1, 1, 2, 12])
        for n, page in enumerate(pages):
            rows.append(
                (
                    len(rows),
                    f"http://h{host}/{n:03}",
                    "".join(f"<p>{line}" for line in page),
                )
            )
        expected += reference_page_texts(pages)
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": str(partitions)}):
        result = extract_main_text(make_pages(spark, rows))
        assert_same_rows(result.select("page_id", "text"), enumerate(expected))


def test_repetitive_pages_are_aligned_quickly():
    rng = random.Random(0)
    first, second = ([rng.randrange(2) for _ in range(20_000)] for _ in range(2))
    assert 16_000 < len(longest_common_subsequence(first, second)) < 16_500


def test_compares_pages_within_host_and_section_across_partitions(spark):
    sections = [
        "http://big.test/news",
        "https://WWW.big.test:8443/sport",
        "http://small.test/news",
    ]
    urls = [sections[n % 2] for n in range(200)] + [sections[2]] * 2
    rows = [
        (n, f"{url}/{n}#top", make_unmarked_page(url, generate_text(n, 20)))
        for n, url in enumerate(urls)
    ]
    result = extract_main_text(make_pages(spark, rows).repartition(5))
    assert_same_rows(
        result,
        [
            (n, url, generate_text(n, 20), len(generate_text(n, 20)))
            for n, url, _ in rows
        ],
    )
    partition_sizes = result.groupBy(spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_sizes) <= 26


def test_long_duplicate_runs_are_compared_with_pages_outside_the_run(spark):
    exact = [[generate_text(1, 50)]] * 40
    near = [[generate_text(2, 50), f"12:{n:02}"] for n in range(40)]
    among_empty = (
        [[generate_text(3, 50)], []] * 15
        + [[]] * 20
        + [[generate_text(4, 50)]]
        + [[]] * 20
    )
    unique = [[generate_text(n, 50)] for n in range(5, 35)]
    articles = [*exact, *near, *among_empty, *unique, *[[generate_text(35, 50)]] * 20]
    rows = [
        (
            n,
            f"http://a.test/{n:03}",
            make_unmarked_page("news", *article) if article else "",
        )
        for n, article in enumerate(articles)
    ]
    duplicate_only_rows = [
        (-n, f"http://b.test/{n}", make_unmarked_page("news", "Only story."))
        for n in range(1, 4)
    ]
    full_text = "Welcome to news\n\nOnly story.\n\nAll about news, since 1999"
    result = extract_main_text(
        make_pages(spark, rows + duplicate_only_rows).repartition(5)
    )
    expected = [
        *enumerate(map("\n\n".join, articles)),
        *((n, full_text) for n, *_ in duplicate_only_rows),
    ]
    assert_same_rows(result.select("page_id", "text"), expected)


def test_edge_case_rows_and_empty_table(spark):
    rows = [
        ((1, "http://a.test/1", None), ""),
        ((2, "http://a.test/2", ""), ""),
        ((3, None, "<p>same</p><p>one 😀</p>"), "same\n\none 😀"),
        ((4, None, "<p>same</p><p>two</p>"), "same\n\ntwo"),
        ((None, "::not a url", "<nav>menu</nav>text"), "text"),
        ((5, "http://b.test/", "<p>twice</p>"), "twice"),
        ((5, "http://b.test/", "<p>twice</p>"), "twice"),
        (
            (6, "http://c.test/1", make_unmarked_page("c", *LONG_TEXT.split())),
            LONG_TEXT.replace(" ", "\n\n"),
        ),
        ((7, "http://c.test/2", make_unmarked_page("c", LONG_TEXT)), LONG_TEXT),
    ]
    result = extract_main_text(make_pages(spark, [page for page, _ in rows]))
    assert_same_rows(result, [(*page[:2], text, len(text)) for page, text in rows])
    assert rows_of(extract_main_text(make_pages(spark, []))) == []


def test_extracts_articles_from_sample_pages(spark, sample):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n\n".join(
            " ".join(html.unescape(b).split()) for b in blocks if b.strip()
        )

    expected = [
        (n, extract_article(page))
        for n, page in sample_column(sample, "pages", "html").items()
    ]
    assert_same_rows(page_texts(spark, sample).select("page_id", "text"), expected)
