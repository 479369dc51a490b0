"""Boundary-case tests for reports, checked against manually calculated results."""

from datetime import date

from tests.compare import assert_same_rows
from tests.samples import time_at, make_line, notice, write_datasets
from tillstream.plans import lines, messages, reports


def sale(price, day=0, **changes):
    """Build a single-unit invoice line dated `day` days after 1 March."""
    return make_line(
        quantity=1, unit_price=price, invoice_date=time_at(days=day), **changes
    )


def test_customer_rfm_assigns_equal_scores_to_ties(spark, tmp_path):
    sales = [
        sale(10, 0, customer_id=1),
        sale(10, 0, customer_id=2),
        sale(5, 2, customer_id=3),
    ]
    sales += [sale(5, 1, customer_id=3), sale(1, 0, customer_id=4, invoice_no="")]
    sales += [
        sale(1, 3, customer_id=4),
        sale(99, 3, customer_id=5),
        sale("nan", 9, customer_id=1),
    ]
    assert_same_rows(
        reports.customer_rfm(spark, write_datasets(tmp_path, invoice_lines=sales)),
        [
            ("1", 3, 1, 10.0, 1, 1, 2),
            ("2", 3, 1, 10.0, 1, 1, 2),
            ("3", 1, 1, 10.0, 3, 1, 2),
            ("4", 0, 2, 2.0, 4, 5, 1),
            ("5", 0, 1, 99.0, 4, 1, 5),
        ],
    )


def test_product_abc_starts_next_class_when_preceding_share_equals_threshold(
    spark, tmp_path
):
    prices = {"b": 40, "a": 40, "c": 15, "d": 5, "": 500, "None": 500}
    sales = [sale(price, stock_code=code) for code, price in prices.items()]
    assert_same_rows(
        reports.product_abc(spark, write_datasets(tmp_path, invoice_lines=sales)),
        [
            ("a", 40.0, 1, 0.4, "A"),
            ("b", 40.0, 2, 0.8, "A"),
            ("c", 15.0, 3, 0.95, "B"),
            ("d", 5.0, 4, 1.0, "C"),
        ],
    )


def test_spike_requires_seven_recent_days_nonzero_variance_and_three_stddevs(
    spark, tmp_path
):
    # The baseline has a mean of 10 and a sample standard deviation of 1.
    baseline = [9, 11, 9, 11, 9, 11, 10]
    cases = {
        "near": (baseline, 28, 12.99),
        "high": (baseline, 28, 13.01),
        "low": (baseline, 7, 6.99),
        "stale": (baseline, 29, 99),
        "flat": ([10] * 7, 7, 99),
    }
    sales = [
        sale(price, day, country=country)
        for country, (history, last_day, last_price) in cases.items()
        for day, price in [*enumerate(history), (last_day, last_price)]
    ]
    spikes_df = reports.sales_spikes(
        spark, write_datasets(tmp_path, invoice_lines=sales)
    )
    assert_same_rows(
        spikes_df.filter("sales_day > '2024-03-07'").drop("sales_day", "total_sales"),
        [
            ("near", 7, 10.0, 1.0, False),
            ("high", 7, 10.0, 1.0, True),
            ("low", 7, 10.0, 1.0, True),
            ("stale", 6, None, None, False),
            ("flat", 7, None, None, False),
        ],
        tolerance=1e-9,
    )


def test_price_outliers_excludes_exactly_twice_or_half_the_lower_median(
    spark, tmp_path
):
    sales = [*map(sale, [1.99, 2, 4, 5, 8, 8.01]), sale(900, stock_code="ALONE")]
    assert_same_rows(
        reports.price_outliers(spark, write_datasets(tmp_path, invoice_lines=sales)),
        [(1, "LAMP", 1.99, 4.0, "low"), (6, "LAMP", 8.01, 4.0, "high")],
    )


def test_guest_sale_requires_missing_customer_id_and_otherwise_valid_line(
    spark, tmp_path
):
    sales = [
        sale(6),
        sale(3, customer_id=""),
        sale(1, customer_id=None),
        sale(-1, customer_id=""),
    ]
    sales += [sale(50, customer_id="K1"), sale(2, 31, customer_id="")]
    assert_same_rows(
        lines.guest_sales(spark, write_datasets(tmp_path, invoice_lines=sales)).drop(
            "country"
        ),
        [(date(2024, 3, 1), 6.0, 4.0, 2, 0.4), (date(2024, 4, 1), 0.0, 2.0, 1, 1.0)],
    )


def test_notification_health_counts_repeated_paths_per_day_excluding_redeliveries(
    spark, tmp_path
):
    deliveries = [notice("a.csv", message_id=99)] * 3 + [
        *map(notice, ["a.csv", "x.txt", b"{"])
    ]
    deliveries.append(notice("a.csv", published_at=time_at(hours=14)))
    assert_same_rows(
        messages.notification_health(
            spark, write_datasets(tmp_path, notifications=deliveries)
        ),
        [(date(2024, 3, 1), 4, 2, 1, 1, 1), (date(2024, 3, 2), 1, 0, 0, 0, 0)],
    )


def test_price_history_tracks_changes_in_most_frequent_daily_price(spark, tmp_path):
    prices_by_day = {0: [3, 2], 1: [2, 2, 9], 4: [3, 3, 2], 5: [2]}
    sales = [
        sale(price, day) for day, prices in prices_by_day.items() for price in prices
    ]
    history_df = reports.product_price_history(
        spark, write_datasets(tmp_path, invoice_lines=sales)
    )
    assert_same_rows(
        history_df.drop("stock_code"),
        [
            (date(2024, 3, 1), date(2024, 3, 5), 2.0, None),
            (date(2024, 3, 5), date(2024, 3, 6), 3.0, 2.0),
            (date(2024, 3, 6), None, 2.0, 3.0),
        ],
    )
