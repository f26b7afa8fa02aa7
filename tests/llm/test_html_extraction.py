"""Test wrapper induction on sites with known article text. All pages are synthetic."""

import html
import random
import re
import time

import pytest

from tests.comparing import assert_rows_equal
from tests.helpers import create_df
from tests.llm.helpers import LONG_TEXT, read_rows, sentence, with_conflicting_columns
from tillworks.llm import queries
from tillworks.llm.html_extraction import extract_main_text
from tillworks.llm.page_tree import parse_page
from tillworks.llm.tree_matching import ShapeRegistry
from tillworks.llm.wrappers import extract_article_texts


def create_pages_df(spark, rows):
    return with_conflicting_columns(
        create_df(spark, rows, "page_id BIGINT, url STRING, html STRING")
    ).repartition(3)


def extract_texts(*pages: str) -> list[str]:
    return extract_article_texts([parse_page(page) for page in pages])


def generate_non_semantic_page(rng: random.Random) -> tuple[str, str]:
    """Return (HTML, article text) for a page whose boilerplate can only be detected by comparing pages."""
    blocks = [sentence(rng, 30) for _ in range(rng.randint(2, 6))]
    optional_section = (
        "<section class='k0'>This site is closed on Sundays.</section>"
        * rng.randint(0, 1)
    )
    page = (
        f"<div class='k1'>The Daily Example, all the news since long ago</div>{optional_section}"
        f"<div class='k2'><div class='k3'><h2>{blocks[0]}</h2>{''.join(f'<p>{block}' for block in blocks[1:])}"
        f"<p>Tell your friends about us.</div><div class='k4'>{sentence(rng, 5)}</div></div>"
        f"<ul><li><a href='/a'>{sentence(rng, 60)}</a></ul><div>Printed on recycled electrons.</div>"
    )
    return page, "\n".join(blocks)


def test_query_extracts_corpus_articles(spark, medium_dir):
    def get_expected_text(page):
        blocks = re.split(
            "</?(?:h1|p|b|br)>",
            re.search("<article>(.*)</article>", page, re.DOTALL)[1],
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    rows = read_rows(medium_dir, "pages", "page_id", "url", "html")
    expected = [
        (page_id, url, get_expected_text(page), len(get_expected_text(page)))
        for page_id, url, page in rows
    ]
    assert_rows_equal(queries.page_texts(spark, medium_dir), expected)


def test_induces_templates_for_large_and_small_hosts(spark, as_if_large):
    rng = random.Random(1)
    hosts = ["big"] * 380 + ["small"] * 20
    rows = [
        (page_id, f"https://{host}.test/{page_id}", *generate_non_semantic_page(rng))
        for page_id, host in enumerate(hosts)
    ]
    assert "Tell your friends" in extract_texts(rows[0][2])[0]
    actual_df = extract_main_text(
        create_pages_df(spark, [row[:3] for row in rows]), cohort_pages=40
    )
    assert_rows_equal(
        actual_df.select("page_id", "text"), [(row[0], row[3]) for row in rows]
    )


def test_handles_edge_case_pages(spark):
    long_page = "<article>" + "".join(
        f"<p>{line}</p>" for line in LONG_TEXT.split("\n")
    )
    rows = [
        (1, None, None, ""),
        (2, "http://a.test/", "", ""),
        (None, "no scheme", "just  text \U0001f3d5", "just text \U0001f3d5"),
        *[(3, "http://b.test/", "<p>Thrice the same row.", "Thrice the same row.")] * 3,
        (4, "http://c.test/", long_page, LONG_TEXT),
        (5, "http://d.test/", "<div>" * 20_000 + "deep", "deep"),
        (6, "http://d.test/", "<div><b>" * 20_000 + "deeper", "deeper"),
    ]
    actual_df = extract_main_text(create_pages_df(spark, [row[:3] for row in rows]))
    assert_rows_equal(
        actual_df, [(page_id, url, text, len(text)) for page_id, url, _, text in rows]
    )
    assert extract_main_text(create_pages_df(spark, [])).isEmpty()


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>a &amp;amp; b&#233;&#x21; &lt;i&gt; \n\t c", "a &amp; bé! <i> c"),
        ("<p>un<b>bro</i>ken<p>next</b> one<br>line", "unbroken\nnext one\nline"),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- c -->seen<![weird]><p hidden>no",
            "seen",
        ),
        (
            "<P TITLE='a > b' data-x=y>1 < 2<svg/><!--> and <svg><title>icon</title></svg>3",
            "1 < 2 and 3",
        ),
        ("<table><tr><td>a<td>b<tr><td>c</table>", "a\nb\nc"),
        (
            "<header>site</header><article><header><h1>Title</h1></header><ul><li>a<li>b</ul></article>",
            "Title\na\nb",
        ),
        (
            "<div class='has-sidebar'><main><p>story<aside>side</aside><form>find</form></main></div>",
            "story",
        ),
        (
            "<article><p>story</article><div id='comments'><article><p>a far longer comment</article></div>",
            "story",
        ),
        (
            "<div><h1>Title</h1></div><div><p>A much longer story.</div>",
            "Title\nA much longer story.",
        ),
    ],
)
def test_extracts_text_from_single_page(page, text):
    assert extract_texts(page) == [text]


@pytest.mark.parametrize(
    "unit",
    ["<", "<a ", "&", "<!--", '<a href="', "<script ", "<script>", "</b>", "<li>", "9"],
)
def test_parses_malformed_html_in_linear_time(unit):
    start = time.process_time()
    assert extract_texts("<p>Before.</p>&#" + unit * 50_000)[0].startswith("Before.")
    assert time.process_time() - start < 10


def test_duplicate_articles_and_repeated_content_lines_are_not_boilerplate():
    duplicate_pages = [
        f"<nav>{i}</nav><article><h1>Same</h1><p>Story.</article>" for i in range(9)
    ]
    assert extract_texts(*duplicate_pages) == ["Same\nStory."] * 9
    assert (
        extract_texts(*(f"<nav>{i}</nav><p>Story." for i in range(9))) == ["Story."] * 9
    )
    articles = [f"{i}\nStory {i}." + "\nThanks." * (i % 2) for i in range(12)]
    pages = [
        f"<article><h1>{article.replace(chr(10), '</h1><p>')}<div>Print this</div></article>"
        for article in articles
    ]
    assert extract_texts(*pages) == articles


def test_tree_matching_finds_largest_ordered_match():
    rng, registry = random.Random(2), ShapeRegistry()
    labels = {}

    def build_random_tree(depth):
        label = rng.choice("ab")
        shape_id = registry.number(
            label,
            [
                build_random_tree(depth - 1)
                for _ in range(rng.randint(0, 3) if depth else 0)
            ],
        )
        labels[shape_id] = label
        return shape_id

    def brute_force_match(left_ids, right_ids):
        if not left_ids or not right_ids:
            return 0
        labels_match = labels[left_ids[0]] == labels[right_ids[0]]
        head_score = (
            1
            + brute_force_match(
                registry.children(left_ids[0]), registry.children(right_ids[0])
            )
            if labels_match
            else 0
        )
        return max(
            head_score + brute_force_match(left_ids[1:], right_ids[1:]),
            brute_force_match(left_ids[1:], right_ids),
            brute_force_match(left_ids, right_ids[1:]),
        )

    for _ in range(100):
        left = build_random_tree(3)
        right = build_random_tree(3)
        assert registry.match(left, right)[0] == brute_force_match((left,), (right,))
