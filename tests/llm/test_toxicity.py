"""Evaluate the toxicity classifier on held-out documents."""

import pytest

from tests.llm.support import collect_by_id, make_df, random_words, read_dataset_rows
from tillstream.llm import queries
from tillstream.llm.toxicity import fit_toxicity, score_toxicity

LABEL_SCHEMA = "doc_id bigint, toxic int"
# Made-up insults for testing.
INSULTS = ["grubnozzle", "snarfwit", "blitherpox"]


def make_labelled_corpus():
    docs = [
        (n, " ".join(random_words(n, 60) + [INSULTS[n % 3]] * (n % 5 == 0)))
        for n in range(400)
    ]
    return docs, [(n, int(n % 5 == 0)) for n in range(400)]


def test_detects_insults_at_any_position_without_flagging_clean_texts(spark):
    docs, labels = make_labelled_corpus()
    docs += [docs[0], (None, "x"), (400, None)]
    labels += [(400, 0), (1, None), (None, 1)]
    model = fit_toxicity(make_df(spark, docs), make_df(spark, labels, LABEL_SCHEMA))
    long_text = " ".join(random_words(999, 100_000))
    texts = ["w1 SNARFWIT!", f"{long_text} grubnozzle, snarfwit"]
    texts += [long_text, "w2 w3", "", None, "x" * 999]
    rows = score_toxicity(
        make_df(spark, [(None, text) for text in texts]), model
    ).collect()
    assert [row.predicted for row in rows] == [1, 1, 0, 0, 0, 0, 0]
    assert all(0 <= row.score <= 1 for row in rows)


@pytest.mark.parametrize(
    ("labels", "predicted"), [([], 0), ([(1, 0)], 0), ([(0, 1), (5, 1)], 1)]
)
def test_predicts_constant_class_for_empty_or_single_class_labels(
    spark, labels, predicted
):
    docs = make_df(spark, make_labelled_corpus()[0][:9])
    model = fit_toxicity(docs, make_df(spark, labels, LABEL_SCHEMA))
    assert {row.predicted for row in score_toxicity(docs, model).collect()} == {
        predicted
    }
    assert score_toxicity(make_df(spark, []), model).collect() == []


def test_held_out_recall_and_precision_exceed_thresholds(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scores = collect_by_id(queries.toxicity_scores(spark, data_dir))
    labels = {
        row["doc_id"]: row["toxic"] for row in read_dataset_rows(data_dir, "labels")
    }
    pairs = [(toxic, scores[key][2]) for key, toxic in labels.items() if scores[key][0]]
    true_pos, false_neg, false_pos = (
        pairs.count(pair) for pair in [(1, 1), (1, 0), (0, 1)]
    )
    assert (
        true_pos / (true_pos + false_neg) > 0.85
        and true_pos / (true_pos + false_pos) > 0.9
    )
