"""DataFrame transformations for sales, customer, product and data quality reports."""
