"""Tests that approximate queries match exact results within their documented error bounds."""

from bisect import bisect_left, bisect_right

from tests.compare import exact_page_rank, collect_rows, fetch_sql_rows
from tillstream.plans import baskets, reports


def assert_close_counts(approx_rows, exact_rows, num_key_columns):
    estimates = {row[:num_key_columns]: row[num_key_columns:] for row in approx_rows}
    assert len(approx_rows) == len(exact_rows)
    for row in exact_rows:
        for estimate, exact_count in zip(
            estimates[row[:num_key_columns]], row[num_key_columns:], strict=True
        ):
            assert abs(estimate - exact_count) <= max(0.03 * exact_count, 1)


def test_distinct_customers(spark, data_dir):
    exact_rows = fetch_sql_rows(
        data_dir,
        """
        SELECT ['country_month', 'country', 'month', 'all'][grouping(country, sales_month) + 1],
            country, sales_month, count(DISTINCT customer_id), count(DISTINCT invoice_no)
        FROM (SELECT *, date_trunc('month', invoice_date)::DATE AS sales_month FROM {valid_lines})
        GROUP BY CUBE (country, sales_month)
        """,
    )
    assert_close_counts(
        collect_rows(reports.approx_distinct_customers(spark, data_dir)), exact_rows, 3
    )


def test_rolling_active_customers(spark, data_dir):
    exact_rows = fetch_sql_rows(
        data_dir,
        """
        WITH lines AS (SELECT invoice_date::DATE AS sold, customer_id FROM {valid_lines})
        SELECT today, count(*) FILTER (sold = today),
            count(DISTINCT customer_id) FILTER (sold = today),
            count(DISTINCT customer_id) FILTER (sold > today - 7), count(DISTINCT customer_id)
        FROM (SELECT DISTINCT sold AS today FROM lines) JOIN lines
            ON sold BETWEEN today - 29 AND today
        GROUP BY today
        """,
    )
    assert_close_counts(
        collect_rows(reports.approx_rolling_active_customers(spark, data_dir)),
        exact_rows,
        2,
    )


def test_sales_quantiles(spark, data_dir):
    query = "SELECT country, list(sales ORDER BY sales) FROM {finite_lines} GROUP BY country"
    sales_by_country = dict(fetch_sql_rows(data_dir, query))
    for country, count, *estimates in collect_rows(
        reports.approx_sales_quantiles(spark, data_dir)
    ):
        values = sales_by_country.pop(country)
        assert count == len(values) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = range(
                bisect_left(values, estimate) + 1, bisect_right(values, estimate) + 1
            )
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.001 * count + 1
            )
    assert not sales_by_country


def test_heavy_keys(spark, data_dir):
    exact_rows = fetch_sql_rows(
        data_dir,
        """
        SELECT kind, key, count(*), sum(count(*)) OVER (PARTITION BY kind)
        FROM (
            SELECT unnest(['customer', 'country', 'product']) AS kind,
                unnest([customer_id, country, stock_code]) AS key
            FROM {valid_lines}
        )
        GROUP BY kind, key
        """,
    )
    estimates = {
        row[:2]: row[2:]
        for row in collect_rows(reports.approx_heavy_keys(spark, data_dir))
    }
    for kind, key, line_count, total in exact_rows:
        if (kind, key) in estimates:
            estimate, reported_total = estimates.pop((kind, key))
            assert reported_total == total and line_count >= 0.004 * total
            assert abs(estimate - line_count) <= 0.001 * total
        else:
            assert line_count < 0.005 * total
    assert not estimates


def test_similar_invoices(spark, data_dir):
    exact_pairs = fetch_sql_rows(
        data_dir,
        """
        WITH members AS (
            SELECT *, count(*) OVER (PARTITION BY invoice_no) AS size FROM {baskets}
            QUALIFY size >= 8
        )
        SELECT a.invoice_no, b.invoice_no, count(*), count(*) / (a.size + b.size - count(*))
        FROM members a JOIN members b ON a.stock_code = b.stock_code AND a.invoice_no < b.invoice_no
        GROUP BY a.invoice_no, b.invoice_no, a.size, b.size
        HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
        """,
    )
    approx_pairs = collect_rows(baskets.approx_similar_invoices(spark, data_dir))
    false_negatives = set(exact_pairs) - set(approx_pairs)
    assert len(set(approx_pairs)) == len(approx_pairs) and set(approx_pairs) <= set(
        exact_pairs
    )
    assert len(false_negatives) <= 0.05 * len(exact_pairs) and all(
        pair[3] < 1 for pair in false_negatives
    )


def test_product_rank(spark, data_dir):
    query = "SELECT product_a, product_b, pair_baskets AS n FROM {product_pairs} WHERE n >= 3"
    actual = {
        row[0]: row[1:] for row in collect_rows(baskets.product_rank(spark, data_dir))
    }
    assert actual == exact_page_rank(fetch_sql_rows(data_dir, query))
