"""Test substring deduplication against a brute-force comparison of all sliding windows."""

from tests.llm.support import assert_same_as_sql, collect_by_id, make_df, random_words
from tillstream.llm import queries, statements
from tillstream.llm.substring_dedup import (
    remove_repeated_passages,
    find_repeated_intervals,
)


def reference_substring_dedup(texts, width):
    seen, deduplicated = set(), {}
    for doc_id, text in sorted(texts.items()):
        words = text.split()
        windows = [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
        removed = {
            i + offset
            for i, x in enumerate(windows)
            if x in seen
            for offset in range(width)
        }
        deduplicated[doc_id] = (
            [word for i, word in enumerate(words) if i not in removed],
            len(removed),
        )
        seen.update(windows)
    return deduplicated


def test_removes_all_words_in_windows_seen_in_earlier_documents(spark):
    texts = {
        (-3) ** (n % 30) + n: " ".join(random_words(n, n, vocabulary=5))
        for n in range(150)
    }
    texts |= {
        10**15: " ".join(random_words(0, 200_000)),
        10**16: " ".join(random_words(0, 200_010)[-30:]),
    }
    actual = collect_by_id(
        remove_repeated_passages(make_df(spark, texts.items()), window_words=6)
    )
    assert {
        key: (text.split(), n) for key, (text, n) in actual.items()
    } == reference_substring_dedup(texts, 6)


def test_merges_overlapping_and_adjacent_windows_into_one_interval(spark):
    docs = make_df(
        spark, [(1, "a b c d"), (2, "e f g"), (3, "x a b c d e f g y b c d")]
    )
    assert collect_by_id(find_repeated_intervals(docs, window_words=3)) == {
        3: ([1, 9], [8, 12])
    }


def test_preserves_content_outside_repeated_passages(spark):
    rows = [
        (1, " a b c  a b c\n"),
        (2, "\tä\n\na  b\tc ö\n"),
        (3, "x  a b c\n"),
        (4, "a b c"),
    ]
    rows += [
        (5, "A b c"),
        (6, "a\xa0b c"),
        (7, None),
        (8, ""),
        (3, "x  a b c\n"),
        (None, "A b c"),
    ]
    assert collect_by_id(
        remove_repeated_passages(make_df(spark, rows), 3, carry=["starts"])
    ) == {
        1: (" a b c  a b c\n", 0, "extra"),
        2: ("\tä\n\nö\n", 3, "extra"),
        3: ("x", 3, "extra"),
        4: ("", 3, "extra"),
        5: ("A b c", 0, "extra"),
        6: ("a\xa0b c", 0, "extra"),
        7: (None, 0, "extra"),
        8: ("", 0, "extra"),
    }


def test_downstream_filter_does_not_evaluate_udf_twice(spark, capsys):
    remove_repeated_passages(make_df(spark, [(1, "a")])).filter("text != ''").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_df(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, generated):
    result = queries.substring_dedup(spark, generated)
    assert_same_as_sql(result, statements.REPEATED_WORDS, generated, "documents")
