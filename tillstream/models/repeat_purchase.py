"""Repeat purchase prediction, trained on purchase history and evaluated on a holdout period."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, exp, expm1, floor

from tillstream.models.holdout import HOLDOUT_DAYS, PurchaseDays, fit_customer_model
from tillstream.storage.scratch import save

# Number of probability bins used to compute AUC. Probabilities in the same bin count as ties.
_SCORE_BINS = 10_000


@dataclass(frozen=True)
class RepeatPurchaseEvaluation:
    """Each customer's predicted `probability` and `bought_again` label, and the holdout ROC AUC.

    `auc` is the probability that a repeat buyer scores higher than a customer who did not buy
    again. It is None unless both classes are present.
    """

    predictions: DataFrame
    auc: float | None


def _compute_auc(predictions: DataFrame) -> float | None:
    score_bin = floor(col("probability") * _SCORE_BINS)
    label = col("bought_again")
    bin_counts = predictions.groupBy(score_bin).agg(count_if(label), count_if(~label))
    concordant_pairs = positives = negatives = 0
    for _, bin_positives, bin_negatives in sorted(bin_counts.collect()):
        concordant_pairs += bin_positives * (negatives + bin_negatives / 2)
        positives += bin_positives
        negatives += bin_negatives
    return (
        concordant_pairs / (positives * negatives) if positives and negatives else None
    )


def predict_repeat_purchases(
    lines: DataFrame, horizon_days: int = HOLDOUT_DAYS
) -> RepeatPurchaseEvaluation:
    """Predict which customers buy in the last `horizon_days` of cleaned lines from earlier data.

    A logistic regression is trained with the cutoff shifted back by one horizon, so its labels
    come entirely from before the holdout period.
    """
    purchases = PurchaseDays.of(lines)
    cutoff = purchases.last_day - horizon_days
    train_df = purchases.until(cutoff).customers(cutoff - horizon_days)
    # Without usable training data, assume customers keep buying at their historical rate.
    fallback_probability = -expm1(
        -col("past_days") * horizon_days / (exp("tenure") + horizon_days)
    )
    bought_again = col("later_days") > 0
    probability = fit_customer_model(
        train_df, bought_again, "binomial", fallback_probability
    )
    predictions = save(
        purchases.customers(cutoff).select(
            "customer_id",
            probability.alias("probability"),
            bought_again.alias("bought_again"),
        )
    ).rows
    return RepeatPurchaseEvaluation(predictions, _compute_auc(predictions))
