"""Test segment matching and bit-parallel edit distance against a dynamic programming reference."""

from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import collect_by_id, make_df, random_words, read_dataset_rows
from tillstream.llm.__main__ import main
from tillstream.llm.decontamination import (
    min_substring_edit_distance,
    find_test_items,
    drop_contaminated_docs,
)

ITEM_SCHEMA = "item_id bigint, text string"
QUESTION = "Which of the élan's 3 moons rises first over the northern sea?"


def reference_edit_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, pattern_symbol in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_symbol in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_symbol != text_symbol),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


@given(st.text("abc", max_size=80), st.text("abcd", max_size=120))
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert min_substring_edit_distance(pattern, text) == reference_edit_distance(
        pattern, text
    )


def test_finds_all_items_within_max_edit_distance_across_blocks(spark):
    items = {n: random_words(n, 8 + n % 9, vocabulary=4) for n in range(30)}
    texts = {n: random_words(100 + n, 2 * n, vocabulary=4) for n in range(80)}
    distances = [
        (d, i, reference_edit_distance(x, y))
        for d, y in texts.items()
        for i, x in items.items()
    ]
    expected = [row for row in distances if row[2] <= len(items[row[1]]) // 4]
    docs = make_df(spark, [(key, " ".join(words)) for key, words in texts.items()])
    benchmark = make_df(
        spark, [(key, " ".join(words)) for key, words in items.items()], ITEM_SCHEMA
    )
    matches = find_test_items(docs, benchmark, block_bytes=1000)
    assert 50 < len(expected) < 2000
    assert sorted(map(tuple, matches.collect())) == expected
    clean_docs = drop_contaminated_docs(docs, benchmark, block_bytes=1000)
    assert collect_by_id(clean_docs).keys() == texts.keys() - {
        doc_id for doc_id, *_ in expected
    }


def test_matching_ignores_case_and_punctuation_and_handles_edge_cases(spark):
    reformatted = (
        "“WHICH of\nthe ÉLAN’S 3 moons — rises first,over\xa0the northern sea”"
    )
    long_text = " ".join([*random_words(0, 300_000), QUESTION.replace("rises", "sets")])
    rows = [(1, reformatted), (1, reformatted), (2, long_text), (3, None), (4, "")]
    rows += [(5, "yes"), (None, "no id")]
    items = [
        (7, QUESTION),
        (7, QUESTION),
        (None, QUESTION),
        (8, None),
        (9, ""),
        (10, "Yes."),
    ]
    matches = find_test_items(
        make_df(spark, rows), make_df(spark, items, ITEM_SCHEMA)
    ).collect()
    assert sorted(map(tuple, matches), key=str) == [
        (1, 7, 0),
        (1, None, 0),
        (2, 7, 1),
        (2, None, 1),
    ]


def test_empty_docs_or_benchmark_returns_no_matches(spark):
    for docs, items in ([], [(1, QUESTION)]), ([(1, QUESTION)], []):
        assert (
            find_test_items(
                make_df(spark, docs), make_df(spark, items, ITEM_SCHEMA)
            ).collect()
            == []
        )


def test_query_flags_all_verbatim_items_with_few_extra_matches(
    spark, generated, tmp_path
):
    main(["benchmark_leaks", "--data", generated, "--output", f"{tmp_path}/leaks"])
    actual = collect_by_id(spark.read.parquet(f"{tmp_path}/leaks"))
    items = read_dataset_rows(generated, "benchmark")
    n_contaminated = 0
    for doc in read_dataset_rows(generated, "documents"):
        verbatim_ids = {
            item["item_id"] for item in items if item["text"] in doc["text"]
        }
        assert verbatim_ids <= set(actual[doc["doc_id"]][1])
        n_contaminated += bool(verbatim_ids)
    assert (
        0
        < n_contaminated
        <= sum(flag for flag, *_ in actual.values())
        < 1.5 * n_contaminated
    )
