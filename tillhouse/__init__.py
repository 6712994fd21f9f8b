"""Incremental ELT, data quality and reporting for a shop's users, products and carts, on Apache Spark."""
