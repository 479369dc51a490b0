"""Test that each pipeline stage removes only the bad data seeded for it."""

import pytest

import corpus_pipeline
from tests.llm.support import collect_by_id, make_df, random_words
from tests.llm.test_toxicity import LABEL_SCHEMA, make_labelled_corpus
from tillstream.llm.queries import PIECE_MODEL_FILE, get_tokenizer_path
from tillstream.llm.sentence_pieces import decode_documents

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
ORIGINAL = " ".join(random_words("original", 200))
QUESTION = " ".join(random_words("question", 20))
PASSAGE = " ".join(ORIGINAL.split()[:60])
OWN_WORDS = " ".join(random_words("own", 30))
CLEAN_DOCS = {
    1000: ORIGINAL,
    1001: None,
    1002: "",
    1003: " ".join(random_words("long", 50_000)),
}
DIRTY_DOCS = {
    2000: ORIGINAL,
    2001: ORIGINAL.upper() + " more",
    2002: PASSAGE,
    2003: f"{OWN_WORDS}\n{PASSAGE} The end.",
    2004: f"As they ask: {QUESTION}?",
}


def make_documents_df(spark, texts):
    return make_df(
        spark, [(key, x, None, "web", x and len(x) or 0) for key, x in texts], SCHEMA
    )


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labelled_docs, labels = make_labelled_corpus()
    texts = [
        *labelled_docs,
        *CLEAN_DOCS.items(),
        *CLEAN_DOCS.items(),
        *DIRTY_DOCS.items(),
        (None, "no id"),
    ]
    make_documents_df(spark, texts).write.parquet(f"{corpus_dir}/documents.parquet")
    make_df(spark, labels, LABEL_SCHEMA).write.parquet(f"{corpus_dir}/labels.parquet")
    benchmark = make_df(spark, [(1, QUESTION)], "item_id bigint, text string")
    benchmark.write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_token_ids_decode_to_clean_documents(spark, corpus):
    encoded = corpus_pipeline.run(spark, corpus)
    expected = {
        key: text for key, text in make_labelled_corpus()[0] if key % 5
    } | CLEAN_DOCS
    expected[2003] = f"{OWN_WORDS}\nThe end."
    decoded = decode_documents(encoded, get_tokenizer_path(PIECE_MODEL_FILE))
    assert collect_by_id(decoded) == {
        key: (text or "",) for key, text in expected.items()
    }


def test_passage_removal_preserves_columns_and_updates_n_chars(spark, corpus):
    docs = make_documents_df(
        spark, [(1, ORIGINAL), (2, f"My own\nwords. {PASSAGE} The end.")]
    )
    actual = collect_by_id(corpus_pipeline.cut_repeated_passages(spark, docs, corpus))
    assert actual == {
        1: (ORIGINAL, None, "web", len(ORIGINAL)),
        2: ("My own\nwords. The end.", None, "web", 22),
    }


@pytest.mark.parametrize(("name", "apply"), corpus_pipeline.STAGES[:-1])
def test_stage_returns_document_schema_for_empty_input(spark, corpus, name, apply):
    result = apply(spark, make_documents_df(spark, []), corpus)
    assert ", ".join(map(" ".join, result.dtypes)) == SCHEMA
    assert result.collect() == []
