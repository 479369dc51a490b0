"""Test that extraction removes repeated templates and boilerplate markup but preserves articles."""

import html
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    PAGE_SCHEMA,
    collect_by_id,
    make_df,
    random_words,
    read_dataset_rows,
)
from tillstream.llm import queries
from tillstream.llm.arrays import lengths_to_offsets
from tillstream.llm.html_blocks import parse_blocks
from tillstream.llm.html_extraction import extract_main_text
from tillstream.llm.suffix_array import count_streams_per_ngram, build_suffix_array


def random_text(seed, count=30):
    return " ".join(random_words(seed, count))


def extract_texts(spark, pages, **options):
    rows_by_id = collect_by_id(
        extract_main_text(make_df(spark, pages, PAGE_SCHEMA), **options)
    )
    return [rows_by_id[page_id][1] for page_id, *_ in pages]


@given(
    st.lists(st.lists(st.integers(0, 2), max_size=30), max_size=5), st.integers(1, 4)
)
def test_suffix_array_is_sorted_and_counts_streams_per_ngram(streams, length):
    joined = sum(streams, [])
    tokens = np.array(joined, np.uint64)
    assert build_suffix_array(tokens).tolist() == sorted(
        range(len(joined)), key=lambda i: joined[i:]
    )
    ngram_sets = (
        {tuple(x[i : i + length]) for i in range(len(x) - length + 1)} for x in streams
    )
    offset_counts = zip(
        *count_streams_per_ngram(
            tokens, lengths_to_offsets([*map(len, streams)]), length
        )
    )
    counts = {tuple(joined[i : i + length]): count for i, count in offset_counts}
    assert counts == Counter(ngram for ngrams in ngram_sets for ngram in ngrams)


FRAGMENTS = (
    "<p> </p> <a> </div> <li> <br> <![ <!-- <script> <nav &# 99999999999 ; > x".split()
)


@given(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join))
def test_any_text_parses_into_trimmed_blocks(text):
    blocks, outline = parse_blocks(text)
    assert len(blocks) == len(outline.slots)
    assert all(block and block == " ".join(block.split()) for block in blocks)


@pytest.mark.parametrize("shard_pages", [256, 4])
def test_removes_template_without_markup_hints_for_any_shard_size(spark, shard_pages):
    def make_page(page_id):
        advert = random_text(f"advert {page_id % 15}")
        blocks = [
            random_text("top"),
            random_text(page_id),
            advert,
            random_text(-page_id - 100),
            random_text("bottom"),
        ]
        return "".join(f"<div{' class=box' * (x == advert)}>{x}</div>" for x in blocks)

    pages = [(n, f"http://site.example/{n}", make_page(n)) for n in range(30)]
    pages.append((99, "http://other.example/", make_page(0)))
    *texts, other_host_text = extract_texts(spark, pages, shard_pages=shard_pages)
    assert texts == [f"{random_text(n)}\n{random_text(-n - 100)}" for n in range(30)]
    assert random_text("top") in other_host_text


def test_keeps_duplicates_and_quotes_but_removes_line_shared_by_all_articles(spark):
    bodies = [
        [random_text(n), random_text("quote", 9)][: 1 + (n < 3)] for n in range(9)
    ]
    bodies += [[random_text("copy")]] * 4
    pages = []
    for tag in ("article", "div"):
        for body in bodies:
            paragraphs = "".join(
                f"<p>{text}" for text in [*body, random_text("follow us", 8)]
            )
            markup = (
                f"<div>{random_text('top')}</div><{tag} class=text>{paragraphs}</{tag}>"
            )
            pages.append((len(pages), f"http://{tag}.example/", markup))
    assert extract_texts(spark, pages) == ["\n".join(body) for body in bodies] * 2


def test_detects_boilerplate_from_markup_on_single_page_hosts(spark):
    body = random_text(1)
    article = (
        f"<h1>Caf&eacute; &amp;\n <i>b</i>ar</h1><p>{body}<ul><li>one<li>t<br>wo</ul>"
    )
    boilerplate = (
        "<title>t</title><style>p{}</style><script>x='</p>'</script><!-- c --><nav>Menu</nav>"
        "<header><h1>Site</h1></header><div id=cookieNotice>Accept</div><aside>Aside</aside>"
        "<p hidden>no</p><form>Name<button>Go</button></form><footer>Legal</footer>"
    )
    comments = (
        f"<section class=comments><article><p>{random_text(2, 99)}</article></section>"
    )
    layouts = [
        f"{boilerplate}<article>{article}<div class='ad-slot'>Buy</div></article>{comments}<p>stray",
        f"{boilerplate}<main>{article}{comments}</main><div>{random_text(3)}</div>",
        f"<article><header>{article.replace('<p>', '</header><p>')}<article>Reply",
        f"<ul><li><a href=/>Home</a></ul><div class=a>{article}</div><div class=b><p>{random_text(4, 40)}",
        f"<div class=post><header>{article.replace('<p>', '</header><p>')}"
        + "<a " * 100_000,
        f"<div><div>{article}</div><div><div>Ann<p>{random_text(5)}</div><div>Bo<p>{random_text(6)}</div></div>",
        f"<div><section>{article.replace('<ul>', '</section><section><ul>')}</div><p>{random_text(7)}",
        f"<body class=sidebar><form><div class='content-sidebar'>{article}</div></form>",
    ]
    pages = [(n, f"http://host{n}/", layout) for n, layout in enumerate(layouts)]
    assert extract_texts(spark, pages) == [f"Café & bar\n{body}\none\nt wo"] * len(
        layouts
    )


def test_removes_adverts_and_link_lists_inside_articles_and_tables(spark):
    links = "<ul><li><a href=/>More of this</a><li><a href=/>And that</a></ul>"
    pages, expected = [], []
    for page_id in range(24):
        first = random_text(page_id)
        second = random_text(-page_id - 100)
        advert = f"<div class=k7>{random_text(f'advert {page_id // 2 % 4}', 12)}</div>"
        article = f"<h2>Part {page_id}</h2><p>{first}</p>{advert}<p>{second}</p>{links}"
        table = f"<table><tr><td>{links}<td>{article}<td><div>{random_text(page_id + 500, 20)}</div></table>"
        markup = table if page_id % 2 else f"<article>{article}</article>"
        pages.append((page_id, f"http://host{page_id % 2}.example/", markup))
        expected.append(f"Part {page_id}\n{first}\n{second}")
    assert extract_texts(spark, pages) == expected


def test_returns_one_row_per_edge_case_input(spark):
    long_text = random_text(1, 300_000)
    pages = [(1, None, None), (2, "", ""), (None, "x", "plain")]
    pages += [(3, "http://a/", "<div>" * 9999 + long_text)]
    pages += [(4, "http://b/", f"<p>{random_text(2)}")] * 6 + [
        (5, "http://c/", "&#" + "1" * 5000 + ";")
    ]
    rows = extract_main_text(make_df(spark, pages, PAGE_SCHEMA)).collect()
    texts = ["", "", "plain", long_text, *[random_text(2)] * 6, "�"]
    assert Counter(row[:3] for row in rows) == Counter(
        (*x[:2], y) for x, y in zip(pages, texts)
    )
    assert extract_main_text(make_df(spark, [], PAGE_SCHEMA)).collect() == []


def test_query_extracts_articles_and_parses_each_page_once(spark, generated):
    result = queries.html_extraction(spark, generated)
    actual = collect_by_id(result)
    for page in read_dataset_rows(generated, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(x).split()) for x in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        assert actual[page["page_id"]][:3] == (page["url"], text, len(text))
    plan = (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert plan.count("MapInArrow") == 1
