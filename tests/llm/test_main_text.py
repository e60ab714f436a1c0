import html
import random
import re
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from termtide.llm.html_blocks import parse_page
from termtide.llm.main_text import TemplateConfig, extract_main_text
from termtide.llm.queries import page_main_text
from termtide.llm.suffix_array import build_suffix_array
from tests.compare import assert_rows_equal, rows_of
from tests.llm.corpus import random_words

PAGES_SCHEMA = "page_id bigint, url string, html string"
# All pages and their text are synthetic.
MENU_HTML = "".join(
    f"<div><a>{item}</a></div>"
    for item in ("Home", "World news", "Sport", "Weather", "Contact us")
)
LEGAL_NOTICE = "All rights reserved by the owners of this site and their heirs"


def make_article_text(seed, length: int = 40) -> str:
    return " ".join(random_words(seed, length))


def run_extraction(spark, rows, *args, **kwargs):
    return extract_main_text(
        spark.createDataFrame(rows, PAGES_SCHEMA), *args, **kwargs
    ).select("page_id", "text")


@given(st.lists(st.integers(0, 2), min_size=1, max_size=60), st.integers(1, 9))
def test_suffix_array_is_sorted_up_to_depth(tokens, depth):
    order, ranks = build_suffix_array(np.array(tokens, np.uint64), depth)
    prefixes = [tuple(tokens[start : start + depth]) for start in range(len(tokens))]
    assert [prefixes[start] for start in order] == sorted(prefixes)
    assert ranks.tolist() == [
        sorted(set(prefixes)).index(prefix) for prefix in prefixes
    ]


@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <li> <td> <tr> <b> </div> <![x <!-- <script> &#x110000; &amp < a".split()
        )
    )
)
def test_malformed_html_never_raises(fragments):
    assert all(
        text and text == " ".join(text.split())
        for text in parse_page("".join(fragments))[0]
    )


@pytest.mark.parametrize("part_bytes", [2 << 20, 3_000])
def test_removes_untagged_boilerplate_regardless_of_host_partitioning(
    spark, part_bytes
):
    quote, rows, expected = make_article_text("quote"), [], []
    for page_id in range(40):
        blocks = [
            f"The {make_article_text(page_id)}",
            *[quote] * (page_id < 11),
            make_article_text(-page_id - 1),
        ]
        promotion = f"<div>{make_article_text('promotion', 12)}</div>" * (page_id >= 28)
        body = (
            "".join(f"<div>{block}</div>" for block in blocks[:-1])
            + f"<div>{blocks[-1]} {LEGAL_NOTICE}</div>"
        )
        rows.append(
            (page_id, f"http://News.test/{page_id}", MENU_HTML + body + promotion)
        )
        expected.append((page_id, "\n".join(blocks)))
    rows += [(100 + i, "http://news.test/copy", rows[20][2]) for i in range(30)]
    expected += [(100 + i, expected[20][1]) for i in range(30)]
    rows.append((200, "http://other.test/", f"<div>{LEGAL_NOTICE}</div>"))
    assert_rows_equal(
        run_extraction(spark, rows, part_bytes=part_bytes),
        [*expected, (200, LEGAL_NOTICE)],
    )


def test_removes_article_text_only_if_shared_by_nearly_all_articles(spark):
    quoted = [
        [make_article_text(n), *[make_article_text("quote", 15)] * (n < 8)]
        for n in range(12)
    ]
    mirrored = [[f"{make_article_text('mirrored')} {n}"] for n in range(12)]
    rows = [
        (n, "http://a.test", f"<article><p>{'<p>'.join(blocks)}<p>{LEGAL_NOTICE}")
        for n, blocks in enumerate(quoted)
    ]
    rows += [
        (n, "http://b.test", f"<article>{blocks[0]}")
        for n, blocks in enumerate(mirrored, 12)
    ]
    assert_rows_equal(
        run_extraction(spark, rows), enumerate(map("\n".join, quoted + mirrored))
    )


def test_removes_footer_from_both_short_and_long_articles(spark):
    articles = [
        make_article_text(page_id, 3 if page_id % 2 else 90) for page_id in range(12)
    ]
    rows = [
        (page_id, "http://a.test", f"<article><p>{text}<p>{LEGAL_NOTICE}")
        for page_id, text in enumerate(articles)
    ]
    assert_rows_equal(run_extraction(spark, rows), enumerate(articles))


@pytest.mark.parametrize("part_bytes", [2 << 20, 2_000])
def test_boilerplate_removal_matches_naive_ngram_counting(spark, part_bytes):
    rng, rows, expected = random.Random(4), [], []
    for host, num_pages in enumerate([1, 2, 3, 7, 20, 70]):
        shared_phrases = [
            random_words(f"{host} {i}", rng.randint(1, 12), 30) for i in range(6)
        ]

        def draw_phrase() -> list[str]:
            return (
                rng.choice(shared_phrases)
                if rng.random() < 0.6
                else random_words(rng.random(), rng.randint(1, 9), 30)
            )

        pages = [
            [
                draw_phrase() + draw_phrase() * rng.randint(0, 1)
                for _ in range(rng.randint(1, 5))
            ]
            for _ in range(num_pages)
        ]
        streams = [
            tuple(f"| {' | '.join(map(' '.join, page))} |".split()) for page in pages
        ]
        counts = Counter(
            ngram
            for tokens in set(streams)
            for ngram in {tokens[i : i + 8] for i in range(len(tokens) - 7)}
        )
        for page, stream in zip(pages, streams):
            starts = [
                i
                for i in range(len(stream))
                if counts[stream[i : i + 8]] >= max(3, 0.3 * len(set(streams)))
            ]
            flagged, offset, cleaned_blocks = (
                {start + step for start in starts for step in range(8)},
                1,
                [],
            )
            for block in page:
                runs = [
                    list(run)
                    for _, run in groupby(
                        range(offset, offset + len(block)), flagged.__contains__
                    )
                ]
                retained_runs = [
                    run
                    for run in runs
                    if run[0] not in flagged or len(run) < min(8, len(block))
                ]
                cleaned_blocks.append(
                    " ".join(
                        stream[position] for run in retained_runs for position in run
                    )
                )
                offset += len(block) + 1
            rows.append(
                (
                    len(rows),
                    f"http://h{host}.test",
                    "".join(f"<p>{' '.join(block)}" for block in page),
                )
            )
            expected.append((len(expected), "\n".join(filter(None, cleaned_blocks))))
    result = (
        extract_main_text(
            spark.createDataFrame(rows, PAGES_SCHEMA), part_bytes=part_bytes
        )
        .toArrow()
        .sort_by("page_id")
    )
    assert (
        list(zip(result["page_id"].to_pylist(), result["text"].to_pylist())) == expected
    )
    assert sum(map(bool, result["template_chars"].to_pylist())) > 20


def test_extracts_article_despite_misleading_markup_and_teasers(spark):
    teaser = "<article>Teaser</article>"
    comment_html = f"<p>{make_article_text('others', 150)}"
    layouts = [
        '<div class="layout sidebar-right"><article>{}</article><div class="sidebar">Links</div></div><p>Loose',
        '<div class="layout sidebar-right"><article>{}</article></div>' + teaser,
        '<div class="layout sidebar"><article>{}</article></div>',
        "<form><nav>Menu</nav><article>{}</article></form>",
        "<form><nav>Menu</nav><div>{}</div></form>",
        '<article class="post comments-open">{}</article><div id="comments">'
        + comment_html,
        "<main>{}</main>" + teaser,
        "<main>{}" + teaser + "</main>",
        "<div>{}</div>" + teaser,
        '<article><section id="social-policy">{}</section><div class="share-this"><a>Share it</a></div></article>',
        '<article>{}</article><div class="fancy-comments">' + comment_html,
        '<div>{}</div><section id="comments"><article>'
        + f"{comment_html}</article><article>{comment_html}",
    ]
    rows = [
        (
            n,
            f"http://h{n}.test",
            layout.format(f"<h1>Title</h1><p>{make_article_text(n)}</p>"),
        )
        for n, layout in enumerate(layouts)
    ]
    rows.append(
        (
            99,
            "http://bare.test",
            f"<nav>Menu</nav><form>Sign up</form><footer>{LEGAL_NOTICE}</footer>",
        )
    )
    assert_rows_equal(
        run_extraction(spark, rows),
        [
            *[(n, f"Title\n{make_article_text(n)}") for n in range(len(layouts))],
            (99, ""),
        ],
    )


def test_markup_heuristics_remove_boilerplate_from_single_page(spark):
    page = """<html><head><title>Tab</title><style>p {}</style><script>var a = "</p><p>code";</script></head>
        <body class="sidebar"><header>Site</header><nav><ul><li>Menu<li>More</ul></nav><p id="cookie-notice">Cookies
        <div class="has-sidebar"><article><header><h1>Fish &amp; chips</h1></header>
        <p>One   <b>bo</b>ld&nbsp;line<span class="ad">Buy</span>,
           wrapped&#33;<br>Second<!-- hidden --><p class="ad">Buy<p>a &lt;b&gt; c<div hidden>No</div>
        <aside>Related</aside><form>Sign up</form><ul><li>x<li>y</ul><footer>Tags</footer></article></div>
        <section id="comments"><article>First!</article></section><div>Loose words</div><footer>Legal"""
    expected = "Fish & chips\nOne bold line, wrapped!\nSecond\na <b> c\nx\ny"
    assert rows_of(run_extraction(spark, [(1, "http://a.test", page)])) == [
        (1, expected)
    ]
    assert (
        "Menu"
        in run_extraction(
            spark, [(1, "http://a.test", page)], TemplateConfig(use_markup=False)
        )
        .first()
        .text
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    long_text = make_article_text("long", 400_000)
    rows = [
        (1, "http://a.test", None),
        (2, "", ""),
        *[(None, "::", "<p>twice")] * 2,
        (3, "http://b.test", long_text),
    ]
    rows += [
        (page_id, None, f"<p>{LEGAL_NOTICE}<p>{page_id}") for page_id in range(4, 9)
    ]
    pages_df = spark.createDataFrame(rows, PAGES_SCHEMA).withColumns(
        {name: lit(0) for name in ("host", "parts", "text")}
    )
    expected = [
        (1, ""),
        (2, ""),
        *[(None, "twice")] * 2,
        (3, long_text),
        *[(n, f"{LEGAL_NOTICE}\n{n}") for n in range(4, 9)],
    ]
    assert_rows_equal(extract_main_text(pages_df), expected, "page_id", "text")
    assert run_extraction(spark, []).count() == 0


def test_job_extracts_exact_article_text_from_sample_data(spark, data_dir):
    input_dir, expected = str(data_dir / "sf0.1"), []
    for page_id, url, page in rows_of(spark.read.parquet(f"{input_dir}/pages.parquet")):
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(fragment).split())
            for fragment in fragments
            if fragment.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(
        page_main_text(spark, input_dir), expected, "page_id", "url", "text", "n_chars"
    )


def test_preserves_text_when_host_has_only_duplicate_pages(spark):
    rows = [
        (page_id, "http://mirror.test", f"<p>{LEGAL_NOTICE}") for page_id in range(200)
    ]
    pages_df = spark.createDataFrame(rows, PAGES_SCHEMA).repartition(50)
    assert_rows_equal(
        extract_main_text(pages_df, part_bytes=100), [(LEGAL_NOTICE,)] * 200, "text"
    )
