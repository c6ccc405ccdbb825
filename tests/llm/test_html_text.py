from __future__ import annotations

import html
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stagewright.llm import jobs
from stagewright.llm.html_text import extract_main_text, extract_host_texts
from stagewright.llm.suffix_array import SuffixArray
from tests.llm.corpus import apply_random_edits, random_text, sample_rows
from tests.support import assert_rows_equal, get_data_folder, get_physical_plan

PAGES_SCHEMA = "page_id long, url string, html string"


def to_html_paragraphs(text: str) -> str:
    return "".join(f"<p>{line}</p>" for line in text.split("\n"))


def make_article_text(seed: int) -> str:
    return "\n".join(
        random_text(10 * seed + n, length) for n, length in enumerate([40, 1, 25])
    )


def make_non_semantic_page(text: str, visitors: int = 0) -> str:
    """Build a synthetic page without semantic markup, so only repetition identifies boilerplate."""
    return (
        "<div class=a><div>Home</div><div>News of the day</div></div>"
        f"<div class=b>{to_html_paragraphs(text)}<div class=c>Tell a friend</div></div>"
        f"<div class=d>You are visitor number {visitors} to the best site on the whole web</div>"
    )


@given(
    st.lists(st.lists(st.integers(0, 2), max_size=14), max_size=6), st.integers(1, 6)
)
@settings(deadline=None)
def test_suffix_array_matches_brute_force_substring_search(streams, depth):
    windows = [
        {tuple(s[pos : pos + depth]) for pos in range(len(s) - depth + 1)}
        for s in streams
    ]
    window_counts = Counter(
        window for stream_windows in windows[1:] for window in stream_windows
    )
    tokens = np.array([token for stream in streams for token in stream], np.uint64)
    suffix_array = SuffixArray(
        tokens, np.array(list(map(len, streams)), np.int64), depth
    )
    starts, counts = suffix_array.repeats(np.arange(len(streams)) > 0, 2)
    actual = [
        (tuple(tokens[pos : pos + depth]), count) for pos, count in zip(starts, counts)
    ]
    assert sorted(actual) == sorted(
        entry for entry in window_counts.items() if entry[1] > 1
    )


def test_removes_repeated_boilerplate_without_semantic_markup():
    pages = [make_non_semantic_page(make_article_text(n), visitors=n) for n in range(2)]
    assert "News of the day" in extract_host_texts(pages[:1])[0]
    assert extract_host_texts(pages) == [make_article_text(0), make_article_text(1)]


def test_removes_unique_ad_when_other_ads_in_same_slot_repeat():
    ads = [f"<div class=e>{random_text(500 + n, 8)}</div>" for n in (0, 0, 1)]
    pages = [
        f"<div>{to_html_paragraphs(make_article_text(n))}</div>{ad}"
        for n, ad in enumerate(ads)
    ]
    assert extract_host_texts(pages) == [make_article_text(n) for n in range(3)]


def test_duplicate_articles_and_quotations_are_not_boilerplate():
    quotation = random_text(999, 30)
    texts = [make_article_text(n) for n in range(6)] + [
        make_article_text(0),
        apply_random_edits(make_article_text(1), 1, 1),
    ]
    texts += [f"{make_article_text(n)}\n{quotation}" for n in range(6, 9)]
    assert (
        extract_host_texts(
            [make_non_semantic_page(text, n) for n, text in enumerate(texts)]
        )
        == texts
    )
    assert (
        extract_host_texts(
            [f"<article>{to_html_paragraphs(text)}</article>" for text in texts]
        )
        == texts
    )
    revisions = [f"{make_article_text(0)}\n{random_text(n, 3)}" for n in range(8)]
    assert (
        extract_host_texts(
            [f"<article>{to_html_paragraphs(text)}</article>" for text in revisions]
        )
        == revisions
    )


def test_removes_notice_repeated_in_every_article():
    notice = "<p>Support our work by becoming a member.</p>"
    pages = [
        f"<article>{to_html_paragraphs(make_article_text(n))}{notice}</article>"
        for n in range(5)
    ]
    assert extract_host_texts(pages) == [make_article_text(n) for n in range(5)]


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<p>a\n <b>b</b>c&nbsp;&amp;amp; &lt;p&gt; &#x1F600;</p>",
            "a bc &amp; <p> 😀",
        ),
        (
            "<title>t</title><style>p{}</style><script>'</p>'</SCRIPT>a<!-- <p>b -->c",
            "ac",
        ),
        ("<p><b>one<br><p>two<ul><li>three<li>four</ul>", "one\ntwo\nthree\nfour"),
        ('<p title="a > b">1 < 2 <3</p></div></p><p>end <a href="', "1 < 2 <3\nend"),
        (
            "<header>site</header><nav>m</nav><p>a</p><aside>s</aside><footer>f</footer>",
            "a",
        ),
        (
            "<p>a <button>Buy</button>b<span hidden>c</span></p><form><p>Name</p></form>",
            "a b",
        ),
        (
            "<article><header><h1>Title</h1><p>by me</p></header><p>a</p></article>",
            "Title\na",
        ),
        (
            '<article>a<div class="ad-slot">x</div>b<p id="cookieNotice">y</p></article>z',
            "a\nb",
        ),
        (
            '<body class="sidebar"><article class="has-comments">a</article>'
            '<section id="comments"><article>a much longer comment</article></section>',
            "a",
        ),
        ("<nav><a>unclosed<article><h1>Title</h1>a</article>", "Title\na"),
        ("<div>x</div><main><p>a</p></main><div>a longer text beside it</div>", "a"),
        ("<form><div><h1>Title</h1></div><p>a</p><nav>m</nav></form>", "Title\na"),
        ("<span><article>a</span><p>b</p></article>", "a\nb"),
        ("<nav>nothing but a menu</nav>", ""),
        ('<p>a <span class="ad">x</span>b <span class="comment">c</span></p>', "a b c"),
        (
            "<p>a <my-term>b</my-term></p><amp-ad>x</amp-ad><cookie-bar><p>y</p></cookie-bar>",
            "a b",
        ),
        ('<article>a<div itemprop="comment">x</div></article>', "a"),
        (
            '<p id="sitefooter">x</p><p class="shadow loading">a</p><p class="adbox">y</p>',
            "a",
        ),
        (
            "<article><p>a<section><h3>Comments (2)</h3><div>x</div><p>y</section>b",
            "a\nb",
        ),
        (
            "<div><p>a</p><p>b</p></div><div><h2>12 Kommentare</h2>a much longer one</div>",
            "a\nb",
        ),
        ("<article><p>a</p><h2>Comments</h2><p>b</p></article>", "a\nComments\nb"),
        (
            "<article>a<section><h2>Comments in C</h2>b</section></article>",
            "a\nComments in C\nb",
        ),
        (
            "<div><p>a longer text</p><p>© b</p></div><div>© 2020 x</div>",
            "a longer text\n© b",
        ),
    ],
)
def test_extracts_text_from_single_page(page, text):
    assert extract_host_texts([page]) == [text]


HTML_FRAGMENTS = [
    *"<>/=\"' a&#;!-",
    "<p>",
    "<nav>",
    "</nav>",
    "<article>",
    "<a ",
    "<div>",
    "</div>",
]


@given(
    st.lists(
        st.sampled_from(
            [*HTML_FRAGMENTS, "<h2>Comments", "</h2>", "<amp-ad>", "</amp-ad>"]
        )
    )
)
@settings(deadline=None, max_examples=300)
def test_malformed_html_yields_normalized_text(fragments):
    for text in extract_host_texts(["".join(fragments), "".join(fragments[1:])]):
        assert not text or all(
            line == " ".join(line.split()) != "" for line in text.split("\n")
        )


def test_parses_pathological_markup_in_linear_time():
    patterns = [
        "<a ",
        '<a b="',
        "<!--",
        "<script ",
        "<div>x",
        "</p>",
        "<article>x",
        "&#11",
    ]
    patterns += [
        "<nav><article>x",
        "<b><nav>",
        "<article><nav>x</nav>",
        "<div><h2>Comments",
    ]
    pages = [pattern * 30_000 for pattern in patterns] + ["&#" + "1" * 30_000]
    assert len(extract_host_texts(pages)) == len(pages)


def test_slices_large_host_and_processes_hosts_independently(
    spark, frame, no_broadcast
):
    texts = [make_article_text(n) for n in range(150)] + [random_text(1, 100_000)]
    urls = [
        f"{['https://Big', 'http://me@big'][n % 2]}.example:{n}/x?y"
        for n in range(len(texts))
    ]
    rows = [
        (n, urls[n], make_non_semantic_page(text, n)) for n, text in enumerate(texts)
    ]
    expected = list(zip(range(len(texts)), urls, texts))
    for n, host in enumerate(["one.example", "two.example"], 200):
        rows.append(
            (
                n,
                f"//{host}",
                f"<div><p>{texts[n - 200]}</p></div><p>{random_text(7, 9)}</p>",
            )
        )
        expected.append(
            (n, f"//{host}", f"{' '.join(texts[n - 200].split())}\n{random_text(7, 9)}")
        )
    edge_cases = [
        (None, None, None),
        (300, "", ""),
        (300, None, "plain"),
        (300, None, "plain"),
    ]
    pages_df = frame(rows + edge_cases, PAGES_SCHEMA).selectExpr(
        "*", "1 AS host", "2 AS slice", "3 AS text"
    )
    tables_before = spark.catalog.listTables()
    result_df = extract_main_text(pages_df, slice_bytes=200_000)
    assert (
        "Bucketed: true" in get_physical_plan(result_df)
        and spark.catalog.listTables() == tables_before
    )
    assert_rows_equal(
        result_df, expected + [(n, url, page or "") for n, url, page in edge_cases]
    )


def make_host_with_rare_duplicates() -> tuple[list[str], list[str]]:
    """Return 600 synthetic pages plus duplicates, and the expected text of each.

    A whole line counts as repeated when it occurs on two pages; a phrase within a line needs six.
    """
    lines = {n: random_text(7001, 9) for n in range(6)} | {
        n: random_text(7002, 9) for n in range(6, 11)
    }
    pages = [
        f"<div>{to_html_paragraphs(make_article_text(n))}</div><p>{lines.get(n, '')}</p>"
        for n in range(600)
    ]
    pages[6:11] = [
        f"<div>{to_html_paragraphs(make_article_text(n))}</div><h6>{lines[n]}</h6>"
        for n in range(6, 11)
    ]
    texts = [make_article_text(n) for n in range(600)]
    for seed, page_ids in enumerate([range(11, 17), range(17, 22), range(22, 23)]):
        for n in page_ids:
            line = f"{random_text(7010 + seed, 4)} {n} {random_text(7020 + seed, 4)}"
            pages[n] += f"<div class={'xyz'[seed]}>{line}</div>"
            texts[n] += f"\n{line}" if len(page_ids) < 6 else ""
    # Duplicate pages, whether exact or with a different menu, do not count towards either threshold.
    for exact_id, menu_variant_id in [(6, 7), (17, 18), (22, 22)]:
        pages += [pages[exact_id]] * 200
        pages += [
            f"<nav>{random_text(n, 3)}</nav>{pages[menu_variant_id]}"
            for n in range(100)
        ]
        texts += [texts[exact_id]] * 200 + [texts[menu_variant_id]] * 100
    return pages, texts


@pytest.mark.parametrize("slice_bytes", [5_000, 400_000, 10_000_000])
def test_counts_repeats_per_host_regardless_of_slice_size(frame, slice_bytes):
    pages, texts = make_host_with_rare_duplicates()
    pages_df = frame(
        [(n, "//big.example", page) for n, page in enumerate(pages)], PAGES_SCHEMA
    )
    result_df = extract_main_text(pages_df, slice_bytes=slice_bytes)
    assert_rows_equal(result_df.select("page_id", "text"), enumerate(texts))


@pytest.mark.parametrize("slice_bytes", [30_000, 10_000_000])
def test_removes_boilerplate_from_small_section_of_large_host(frame, slice_bytes):
    dated_footers = [
        f"<div class=f>{random_text(8001, 12)} {n} {random_text(8002, 12)}</div>"
        for n in range(2)
    ]
    menus = ["<div class=m><div>Start</div><div>Our team</div></div>"] * 2
    ads = [f"<div class=e>{random_text(8003 + n, 8)}</div>" for n in (0, 0, 1)]
    blocks_longer_than_article = [f"<div class=t>{random_text(8005, 150)}</div>"] * 2
    boilerplate = dict(
        enumerate([*dated_footers, *menus, *ads, *blocks_longer_than_article])
    )
    texts = [make_article_text(n) for n in range(597)] + [
        apply_random_edits(make_article_text(50), 1, 1)
    ]
    texts += [f"{make_article_text(n)}\n{random_text(8006, 30)}" for n in (598, 599)]
    pages = [
        f"<div>{to_html_paragraphs(text)}</div>{boilerplate.get(n, '')}"
        for n, text in enumerate(texts)
    ]
    pages_df = frame(
        [(n, "//big.example", page) for n, page in enumerate(pages)], PAGES_SCHEMA
    )
    result_df = extract_main_text(pages_df, slice_bytes=slice_bytes)
    assert_rows_equal(result_df.select("page_id", "text"), enumerate(texts))


def test_distinguishes_short_republished_article_from_longer_footer_on_large_host():
    texts = [make_article_text(n) for n in range(300)] + [
        f"{make_article_text(0)} again"
    ]
    footer = f"<div class=f>{random_text(8007, 100)}</div>"
    assert (
        extract_host_texts(
            [f"<div>{to_html_paragraphs(text)}</div>{footer}" for text in texts]
        )
        == texts
    )


def test_single_page_slices_handle_notices_ad_slots_and_deep_nesting(frame):
    notice = "<p>Support our work by becoming a member.</p>"
    ads = [f"<div class=e>{random_text(500 + n, 8)}</div>" for n in (0, 0, 1)]
    pages_by_host = {
        "//a.example": [
            f"<article>{to_html_paragraphs(make_article_text(n))}{notice}</article>"
            for n in range(5)
        ],
        "//b.example": [
            f"<div>{to_html_paragraphs(make_article_text(n))}</div>{ad}"
            for n, ad in enumerate(ads)
        ],
        "//c.example": ["<div>" * 30_000 + to_html_paragraphs(make_article_text(0))],
    }
    rows = [
        (n, url, page)
        for url, pages in pages_by_host.items()
        for n, page in enumerate(pages)
    ]
    result_df = extract_main_text(
        frame([*rows, (None, None, None)], PAGES_SCHEMA), slice_bytes=1
    )
    assert_rows_equal(
        result_df,
        [(n, url, make_article_text(n)) for n, url, _ in rows] + [(None, None, "")],
    )


def test_handles_empty_input(frame):
    assert extract_main_text(frame([], PAGES_SCHEMA)).isEmpty()


def test_job_extracts_articles_from_sample_data(spark):
    expected = []
    for page_id, url, page in sample_rows(
        "pages", "page_id", "url", "html", scale="sf0.1"
    ):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(jobs.html_main_text(spark, get_data_folder("sf0.1")), expected)
