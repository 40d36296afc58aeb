"""Test article extraction across HTML layouts, using synthetic pages and comments."""

import html
import math
import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    preserves_conflicting_columns,
    prose,
    read_snapshot_rows,
    with_conflicting_columns,
)
from tests.made_up import make_dataframe
from tidebook.llm import queries
from tidebook.llm.html_text import Densities, extract_text, main_text
from tidebook.llm.html_tree import Page

PARAGRAPHS = [prose(1, 60), "Short.", prose(2, 45), prose(3, 80)]
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{prose(n, 3)}</a>' for n in range(12))
    + "</ul>"
)
COMMENTS = "".join(f"<div><p>{prose(n, 150)}</p></div>" for n in range(20, 26))
REPLIES = "".join(
    f'<div><b>Reader</b><p>{prose(n, 80)}</p><div><a href="#">Reply</a></div></div>'
    for n in (30, 31)
)
LAYOUTS = {
    "declared": "<header><h1>Site</h1></header><nav>{links}</nav><main><article>{text}<aside>{noise}</aside></article>"
    '<section id="comments">{comments}</section></main><footer>{noise}</footer>',
    "named": '<div class="page has-sidebar"><div id="cookieNotice">{noise}</div><div class="post">{first}'
    '<div class="ad-slot">{noise}</div>{second}</div><div class="comment-list">{comments}</div></div>',
    "anonymous": '<div class="a">{links}</div><div class="b">{text}</div><div class="c">Imprint {links}</div>',
    "table": "<table><tr><td>{links}<td>{text}<td>{links}<tr><td>Imprint</table>",
    "split": '<div>{links}</div><div><div class="x">{first}</div>{links}<div class="x">{second}</div></div>',
    "bare": "<head><title>Title</title><style>p {{}}</style></head>{text}<script>a = '</p>'</script><!-- {noise} -->",
    "link_box_inside": "{links}<article>{first}{links}{second}<form><p>{noise}<input></form></article>",
    "hidden": '<div>{text}<p hidden>{noise}</p><p style="display: none">{noise}</p><noscript><p>{noise}</noscript>',
    "in_a_form": "<form>{links}<article>{text}</article></form>",
    "hashed_names": '<div><div id="header"><h1>Site</h1>{noise}</div><div class="c3ad9f xAd7">{text}</div></div>',
    "sections": "<div>{links}</div><div><section>{first}</section><section>{second}</section></div>",
    "replies_inside": "<article>{text}<div><h3>6 Comments</h3>{comments}</div><article>{noise}</article></article>",
    "teasers": "<div>{text}</div><div><article><p>Read on</p></article><article>{links}</article></div>",
    "comments_after_a_heading": "<main>{first}<h2>Comments</h2>{comments}{second}</main>",
    "comments_under_a_main_heading": '<article>{text}<div class="comments"><h1>Comments</h1>{comments}</div></article>',
    "reply_links": '<div class="a">{text}<button>Reply</button><div class="b">'
    + REPLIES
    + "</div></div>",
    "labelled": '<article>{first}<div aria-label="Advertisement">{noise}</div><div aria-hidden="true">{noise}</div>'
    '{second}<div itemprop="comment">{noise}</div></article>',
}


def text_of(page: str) -> str:
    return main_text(page.encode())


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    first, second = (
        "".join(f"<p>{text}</p>" for text in half)
        for half in (PARAGRAPHS[:2], PARAGRAPHS[2:])
    )
    parts = {
        "first": first,
        "second": second,
        "links": LINKS,
        "comments": COMMENTS,
        "noise": prose(9, 70),
    }
    assert text_of(LAYOUTS[layout].format(text=first + second, **parts)) == "\n\n".join(
        PARAGRAPHS
    )


@pytest.mark.parametrize(
    "wrapper",
    [
        '<div class="content-sidebar-wrap">',
        '<div class="post comments-open">',
        '<form id="page">',
    ],
)
def test_keeps_boilerplate_like_wrapper_containing_headline(wrapper):
    headline = prose(8, 5)
    text = "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS)
    sidebar = f'<div class="sidebar"><h3>Site</h3><p>{prose(9, 300)}</p></div>'
    page = f"<title>{headline} | Site</title>{wrapper}<div><h2>{headline}</h2>{text}</div>{sidebar}"
    assert text_of(page) == "\n\n".join([headline, *PARAGRAPHS])


def test_keeps_article_section_titled_comments():
    blocks = [PARAGRAPHS[0], "Comments", PARAGRAPHS[2]]
    assert text_of(
        "<article><p>{}</p><h2>{}</h2><p>{}</p></article>".format(*blocks)
    ) == "\n\n".join(blocks)


def make_page_without_hints(seed: int) -> tuple[str, list[str]]:
    """Return a page with no semantic container tags or class names, along with its article's text blocks."""
    rng = random.Random(seed)

    def random_text(min_words: int, max_words: int) -> str:
        return prose(rng.getrandbits(32), rng.randint(min_words, max_words))

    def div(*parts: str) -> str:
        return (
            (f'<div class="c{rng.getrandbits(16)}">' if seed % 2 else "<div>")
            + "\n".join(parts)
            + "</div>"
        )

    def add_markup(text: str) -> str:
        inline_templates = rng.choices(
            ["{}", '<a href="/">{}</a>', "<em>{}</em>"], [40, 1, 1], k=len(text.split())
        )
        block_template = (
            "<div>{}</div>"
            if seed % 5 == 0
            else rng.choice(["<p>{}</p>"] * 5 + ["<ul><li>{}</ul>"])
        )
        return block_template.format(" ".join(inline_templates).format(*text.split()))

    headline = random_text(5, 9)
    blocks = [random_text(3, 120) for _ in range(rng.randint(3, 12))]
    body = "".join(map(add_markup, blocks))
    article = div(f"<h1>{headline}</h1>", div(body) if seed % 3 else body)
    comments = div(
        *(
            div(f"<b>{random_text(1, 2)}</b><p>{random_text(10, 90)}</p>")
            for _ in range(rng.randint(0, 12))
        )
    )
    header = div(f"<h1>{random_text(1, 1)}</h1>", LINKS)
    notice = div(f"<p>{random_text(20, 40)}</p>")
    sidebar = div(random_text(20, 50), LINKS)
    page = f"<title>{headline}</title>{header}{notice}{div(article, comments, sidebar)}{div(random_text(10, 30))}"
    return page, [headline, *blocks]


def test_text_density_alone_extracts_nearly_all_articles_exactly():
    pages = list(map(make_page_without_hints, range(300)))
    assert sum(
        text_of(page) == "\n\n".join(blocks) for page, blocks in pages
    ) >= 0.95 * len(pages)


@pytest.mark.parametrize(
    ("body", "expected"),
    [
        ("<p> a \n\t b&nbsp;&amp;lt; &#x1F41F;&eacute; </p>", "a b &lt; 🐟é"),
        (
            '<p>in<b>li</b>ne <a href="/">link</a><br>same<br> <br>next',
            "inline link same\n\nnext",
        ),
        ("<h1>Title</h2><p><b>open<p>second</b> bold", "Title\n\nopen\n\nsecond bold"),
        ("<p>start<ul><li>x<li>y</ul>end", "start\n\nx\n\ny\n\nend"),
        (
            "<header><h1>Own</h1></header><p>1 < 2</div></p><![odd]><p>cut <a hre",
            "Own\n\n1 < 2\n\ncut",
        ),
        ("<p>cut in a reference &am", "cut in a reference &am"),
        pytest.param(f"<p>a&#{'9' * 5000};b", "a\ufffdb", id="endless_reference"),
    ],
)
def test_handles_blocks_character_references_and_malformed_markup(body, expected):
    assert text_of(f"<article>{body}") == expected


def test_density_matches_formula_and_sums_over_children():
    page = Page('<div><p>123456<a href="/">7890</a></p><p>1234567890</p></div>')
    densities, link_ratio = Densities(page), 5 / 21
    log_base = math.log(20 / 16 * 4 + link_ratio * 20 + math.e)
    assert densities.density[1] == pytest.approx(
        20 / 3 * math.log(21 / 5 * 3, log_base)
    )
    assert densities.sum[1] == pytest.approx(
        densities.density[2] + densities.density[4]
    )


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/&\"'= x",
                *"<p> </p> <a <article> <h1> <!-- <![ <li> <br> <title> &#".split(),
            ]
        )
    )
)
def test_arbitrary_markup_yields_normalized_text(fragments):
    assert all(
        block == " ".join(block.split())
        for block in text_of("".join(fragments)).split("\n\n")
    )


def test_returns_one_row_per_edge_case_page(spark):
    paragraphs = [prose(n, 10) for n in range(20_000)]
    pages = {
        None: "",
        "": "",
        "<nav>menu</nav>": "",
        "plain 🐟": "plain 🐟",
        "<div>" * 20_000 + "deep": "deep",
    }
    pages |= {
        tag + tag.join(paragraphs): "\n\n".join(paragraphs) for tag in ("<p>", "<div>")
    }
    pages_df = make_dataframe(
        spark,
        "page_id bigint, text int, html string",
        [(None, 7, page) for page in [*pages, ""]],
    )
    actual = extract_text(with_conflicting_columns(pages_df)).collect()
    assert Counter((row.text, row.n_chars) for row in actual) == Counter(
        (t, len(t)) for t in [*pages.values(), ""]
    )
    assert preserves_conflicting_columns(actual)
    assert extract_text(pages_df.limit(0)).collect() == []


def test_extracts_articles_from_snapshot_pages(spark, corpus):
    def extract_article(page: str) -> str:
        article_html = re.sub(
            r"<[^>]*\Z", "", page.partition("<article>")[2].partition("</article>")[0]
        )
        blocks = (
            html.unescape(re.sub("<[^>]*>", " ", block))
            for block in re.split("</?(?:p|h1)>", article_html)
        )
        return "\n\n".join(" ".join(block.split()) for block in blocks if block.strip())

    expected = {
        (*key, extract_article(page))
        for *key, page in read_snapshot_rows(corpus, "pages", "page_id", "url", "html")
    }
    assert {row[:3] for row in queries.page_texts(spark, corpus).collect()} == expected
