"""Test main text extraction on synthetic pages, and the suffix array against n-gram counts."""

import html
import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.builders import load_rows
from tests.comparing import assert_rows_equal
from tests.llm.corpus import generate_text, table, with_conflicting_columns
from trackside.llm import html_extraction, plans
from trackside.llm.html_blocks import parse_blocks
from trackside.llm.html_extraction import ExtractionRules, extract_main_text
from trackside.llm.suffix_array import TokenStream
from trackside.schemas import LONG, STRING, build_schema

PAGES_SCHEMA = build_schema(page_id=LONG, url=STRING, html=STRING)


def generate_sentence(seed: int, n_words: int = 25) -> str:
    return generate_text(seed, n_words).replace("\n", " ")


def extract_texts(spark, rows, **rules):
    pages_df = with_conflicting_columns(table(spark, PAGES_SCHEMA, rows))
    return extract_main_text(pages_df, ExtractionRules(**rules)).select(
        "page_id", "text"
    )


@pytest.mark.parametrize("run_tokens", [1, 3, 4, 8])
def test_repeated_ngrams_are_counted_by_distinct_page(run_tokens):
    rng = random.Random(run_tokens)
    pages = [
        rng.choices([0, 1, 2**32 - 1], [5, 3, 1], k=rng.randrange(80))
        for _ in range(30)
    ]
    ngrams_by_page = [
        set(zip(*(tokens[start:] for start in range(run_tokens)))) for tokens in pages
    ]
    page_counts = Counter(
        ngram for ngrams in ngrams_by_page for ngram in ngrams
    ).values()
    stream = TokenStream([np.array(tokens, np.uint32) for tokens in pages], run_tokens)
    for min_pages in (1, 2, 5):
        actual = stream.pages_with(stream.repeated_runs(min_pages))
        assert sorted(actual) == sorted(
            count for count in page_counts if count >= min_pages
        )


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<p>a <b>b</b>c<br>d\n\t&nbsp;e<P>f", ["a bc d e", "f"]),
        ("&lt;f&gt; &amp;amp; &#233;&#x41;", ["<f> &amp; éA"]),
        (
            "<title>t</title><script>x = '</p>'</SCRIPT><!-- <p>y -->1 < 2<style>z",
            ["1 < 2"],
        ),
        (
            "<div title='a > b'>x</span></div>y<ul><li>1<li>2</ul><a href=\"",
            ["x", "y", "1", "2"],
        ),
        ("<p>x <span class='ad'>buy</span><svg/> y<button>z</button></p><!--", ["x y"]),
        (
            "<div>" * 50_000 + f"&#{'9' * 5000};" + "</b>" * 50_000,
            ["\N{REPLACEMENT CHARACTER}"],
        ),
    ],
    ids=["text", "references", "unshown", "broken", "inline furniture", "hostile"],
)
def test_parses_html_into_text_blocks(page, expected):
    assert [" ".join(block.words) for block in parse_blocks(page)] == expected


@pytest.mark.parametrize("part_pages", [1024, 3])
def test_detects_boilerplate_by_repetition_regardless_of_host_partitioning(
    spark, part_pages
):
    def build_page(*blocks: str) -> str:
        return "".join(f"<div>{block}</div>" for block in blocks)

    menu = generate_sentence(1000, 90)
    footer = generate_sentence(1001, 40)
    rows, expected = [], []
    for n in range(24):
        # Each ad appears on two pages, and the footer differs by one word on every page.
        article = [f"Title {n}", generate_sentence(n), generate_sentence(100 + n)]
        body = build_page(
            menu,
            generate_sentence(2000 + n // 2, 12),
            *article,
            f"{footer} Visitor {n}",
        )
        rows.append(
            (n, f"https://{'News' if n % 2 else 'user@news'}.example:80/{n}", body)
        )
        expected.append((n, "\n\n".join(article)))
    rows += [(30, "http://news.example/copy", rows[0][2])]
    rows += [(31, "//news.example", build_page(menu, footer))]
    rows += [
        (32, "http://news.example/edit", rows[5][2].replace("Title 5", "Title five"))
    ]
    rows += [(33, "http://other.example/", build_page(menu))]
    # Near-duplicate pages keep their ad, because it appears on the same few pages as the article.
    ad_text = generate_sentence(2002, 12)
    expected[5] = (5, f"{ad_text}\n\n{expected[5][1]}")
    expected += [(30, expected[0][1]), (31, "")]
    expected += [(32, expected[5][1].replace("Title 5", "Title five"))]
    assert_rows_equal(
        extract_texts(spark, rows, part_pages=part_pages), [*expected, (33, menu)]
    )


@pytest.mark.parametrize("part_pages", [4096, 256])
def test_detects_unmarked_ads_on_large_host(spark, part_pages):
    def build_page(n: int, title: str) -> str:
        # Synthetic boilerplate: each ad appears on two pages, and each notice on 1% of pages.
        blocks = [
            generate_sentence(10_000 + n // 2, 12),
            title,
            generate_sentence(n, 50),
        ]
        return "".join(
            f"<div>{block}</div>"
            for block in [*blocks, generate_sentence(20_000 + n % 100, 12)]
        )

    rows = [
        (n, f"https://big.example/{n}", build_page(n, f"Title {n}"))
        for n in range(3000)
    ]
    expected = [(n, f"Title {n}\n\n{generate_sentence(n, 50)}") for n in range(3000)]
    # Exact duplicates are spread across all partitions, but still count as one page.
    rows += [(n, f"https://big.example/{n}", rows[0][2]) for n in range(3000, 3100)]
    expected += [(n, expected[0][1]) for n in range(3000, 3100)]
    # Near-duplicates lose the notice, but an ad on three pages is indistinguishable from content.
    rows.append((3100, "https://big.example/edit", build_page(5, "Title five")))
    expected[5] = (5, f"{generate_sentence(10_002, 12)}\n\n{expected[5][1]}")
    expected.append((3100, expected[5][1].replace("Title 5", "Title five")))
    assert_rows_equal(extract_texts(spark, rows, part_pages=part_pages), expected)


def test_shuffles_counts_only_for_possibly_repeated_ngrams(spark, monkeypatch):
    shuffled_ngrams = spark.sparkContext.accumulator(0)
    original_sum_runs = html_extraction._sum_runs

    def counting_sum_runs(bucket):
        shuffled_ngrams.add(sum(map(len, bucket["runs"].to_pylist())))
        return original_sum_runs(bucket)

    monkeypatch.setattr(html_extraction, "_sum_runs", counting_sum_runs)
    # Each synthetic page has a notice shared with one other page, and 500 words of unique text.
    bodies = [
        f"<p>{generate_sentence(900 + n // 2, 12)}<p>{generate_sentence(n, 500)}"
        for n in range(40)
    ]
    rows = [(n, f"https://big.example/{n}", body) for n, body in enumerate(bodies)]
    assert_rows_equal(
        extract_texts(spark, rows, part_pages=4),
        [(n, generate_sentence(n, 500)) for n in range(40)],
    )
    assert 0 < shuffled_ngrams.value < 40 * 20


def test_classifies_unique_blocks_by_markup(spark):
    quote = generate_sentence(500)
    notice = generate_sentence(501, 12)

    def build_page(n: int) -> str:
        # The user comments and ads are synthetic.
        return f"""<body class="has-sidebar"><header>Site {n}</header><div id="cookieBar">c{n}</div>
            <main><div>Teaser {n}</div><article><header><h1>Head {n}</h1></header>
            <p>{generate_sentence(n, 60)}<p>{quote if n < 3 else ""}<p hidden>h{n}<p><a href="/">Link {n}</a>
            <div class="inline ad-slot">Buy {n}</div><p>{notice}</p><footer>f{n}</footer></article>
            <section class="comments"><article>{generate_sentence(50 + n, 200)}</article></section></main>
            <aside>a{n}</aside><form>Name {n}</form>"""

    rows = [(n, f"https://blog.example/{n}", build_page(n)) for n in range(6)]
    expected_blocks = [
        [f"Head {n}", generate_sentence(n, 60), *[quote] * (n < 3), f"Link {n}"]
        for n in range(6)
    ]
    assert_rows_equal(
        extract_texts(spark, rows), enumerate(map("\n\n".join, expected_blocks))
    )


def test_removes_short_labels_and_comments_despite_opaque_css_classes(spark):
    def build_page(n: int) -> str:
        # The user comments are synthetic.
        return f"""<div class="a1"><h1>The Site</h1><div><p>{generate_sentence(900, 12)}</div></div>
            <div class="b2"><p>{generate_sentence(300 + n, 9)}</div>
            <div class="c3"><div><h1>Head {n}</h1><p>Lead {n}</div><div><p>{generate_sentence(n, 80)}</div>
            <div><span><i></i></span><b>Tell friends</b></div></div>
            <div class="d4"><p>{generate_sentence(100 + n, 40)}<p>{generate_sentence(200 + n, 40)}</div>"""

    rows = [(n, f"https://plain.example/{n}", build_page(n)) for n in range(5)]
    expected = [f"Head {n}\n\nLead {n}\n\n{generate_sentence(n, 80)}" for n in range(5)]
    assert_rows_equal(extract_texts(spark, rows), enumerate(expected))


def test_handles_edge_case_rows(spark):
    shared_text = generate_sentence(1)
    long_text = generate_sentence(2, 200_000)
    rows = [
        (None, None, None),
        (1, "http://a.example/", ""),
        (
            2,
            None,
            f"<p>{shared_text}</p><p>one</p><div><a>Home</a> | <a>About</a></div>",
        ),
        (3, "no address", f"<p>{shared_text}</p><p>two</p>"),
        *[(4, "http://b.example/", long_text)] * 2,
    ]
    expected = [
        (None, ""),
        (1, ""),
        (2, f"{shared_text}\n\none"),
        (3, f"{shared_text}\n\ntwo"),
    ]
    assert_rows_equal(extract_texts(spark, rows), expected + [(4, long_text)] * 2)
    assert_rows_equal(extract_texts(spark, []), [])


def test_extracts_articles_from_sample_pages(spark, system_dir):
    expected = []
    for row in load_rows(system_dir, "pages"):
        article = re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1]
        blocks = (
            html.unescape(re.sub("<.*?>", " ", paragraph)).split()
            for paragraph in article.split("<p>")
        )
        text = "\n\n".join(" ".join(words) for words in blocks if words)
        expected.append((row["page_id"], row["url"], text, len(text)))
    actual_df = plans.page_texts(spark, system_dir)
    assert_rows_equal(actual_df.select("page_id", "url", "text", "n_chars"), expected)
