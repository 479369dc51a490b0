"""Customer lifetime value (CLV) prediction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    exp,
    floor,
    least,
    lit,
    percentile_approx,
)

from tillstream.functions.money import round_to_cents
from tillstream.functions.numbers import ratio_or_zero
from tillstream.models.holdout import HOLDOUT_DAYS, PurchaseDays, fit_customer_model

# Prior weight, in purchase days, for shrinking a customer's daily spend toward the global mean.
PRIOR_DAYS = 3
# Prior weight, in purchase days, of the global large-order rate. High because such orders are rare.
PRIOR_DAYS_OF_LARGE_ORDERS = 100
# Daily spend in excess of this quantile of all purchase days counts as large-order spend.
LARGE_ORDER_QUANTILE = 0.99


def _estimate_spend_per_day(purchases: PurchaseDays) -> DataFrame:
    """Estimate spend per purchase day as capped spend plus large-order excess. The excess is
    noisier, so it follows the global excess ratio until the customer has a long history.
    """
    cap = purchases.rows.agg(percentile_approx("sales", LARGE_ORDER_QUANTILE)).first()[
        0
    ]
    capped = least("sales", lit(cap))
    excess = col("sales") - capped
    global_stats = purchases.rows.agg(
        avg(capped), ratio_or_zero(F.sum(excess), F.sum(capped))
    ).first()

    def smoothed_mean(value: Column, prior: Column, weight: int) -> Column:
        return (F.sum(value) + prior * weight) / (count("*") + weight)

    capped_mean = smoothed_mean(capped, lit(global_stats[0] or 0.0), PRIOR_DAYS)
    excess_mean = smoothed_mean(
        excess, capped_mean * global_stats[1], PRIOR_DAYS_OF_LARGE_ORDERS
    )
    return purchases.rows.groupBy("customer_id").agg(
        (capped_mean + excess_mean).alias("spend_per_day")
    )


def _estimate_retention_rate(purchases: PurchaseDays, period_days: int) -> float:
    """Estimate retention between the last two periods, weighted by purchase days in the earlier.

    Laplace smoothing keeps the rate below 1 and defined even when there is no history.
    """
    periods_ago = floor((purchases.last_day - col("day")) / period_days)
    customers = purchases.rows.groupBy("customer_id").agg(
        F.max(periods_ago == 0).alias("returned"),
        count_if(periods_ago == 1).alias("days"),
    )
    retained_days, total_days = customers.selectExpr(
        "sum(if(returned, days, 0))", "sum(days)"
    ).first()
    return ((retained_days or 0) + 1) / ((total_days or 0) + 2)


def predict_lifetime_values(
    lines: DataFrame, period_days: int = HOLDOUT_DAYS, yearly_discount: float = 0.1
) -> DataFrame:
    """Predict each customer's future spend from cleaned lines with finite sales.

    A Poisson regression trained on the last period predicts `expected_days`, the purchase days in
    the next period. Multiplying by `spend_per_day` gives `next_period_sales`. `lifetime_value`
    adds all later periods, each discounted and decayed by the estimated retention rate.
    """
    purchases = PurchaseDays.of(lines)
    train_df = purchases.customers(purchases.last_day - period_days)
    fallback_rate = col("past_days") * period_days / (exp("tenure") + period_days)
    rate = fit_customer_model(train_df, col("later_days"), "poisson", fallback_rate)
    expected_days = least(rate, lit(period_days))

    decay_factor = _estimate_retention_rate(purchases, period_days) / (
        1 + yearly_discount
    ) ** (period_days / 365)
    next_sales = expected_days * col("spend_per_day")
    customers = purchases.customers(purchases.last_day)
    predictions = customers.join(
        _estimate_spend_per_day(purchases), "customer_id"
    ).select(
        "customer_id",
        expected_days.alias("expected_days"),
        "spend_per_day",
        next_sales.alias("next_period_sales"),
        (next_sales / (1 - decay_factor)).alias("lifetime_value"),
    )
    return predictions.withColumns(
        {name: round_to_cents(col(name)) for name in predictions.columns[2:]}
    )
