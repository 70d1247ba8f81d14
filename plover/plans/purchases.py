"""Purchases: exact customer totals, top spenders, product revenue and spend percentiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.operators.aggregates import exact_total, top_k
from plover.operators.sketches import approx_percentiles
from plover.sources.tables import read_table


def total_spend_by_customer(spark: SparkSession, base: str) -> DataFrame:
    """Exact decimal total per customer (refunds subtract), smallest total first."""
    return exact_total(read_table(spark, base, "purchases"), "customer_id", "amount")


def top_customers_by_spend(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` customers with the greatest exact total, ties by customer id."""
    totals = total_spend_by_customer(spark, base).where(F.col("total").isNotNull())
    order = [F.col("total").desc(), F.col("customer_id").asc()]
    return top_k(totals, order, k).select("rank", "customer_id", "total")


def product_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Order lines, exact revenue (positive amounts) and refunds (negative amounts) per product."""
    amount = F.col("amount")
    zero = F.lit(0).cast("decimal(22,2)")
    return read_table(spark, base, "purchases").groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum(F.when(amount > 0, amount)), zero).cast("decimal(22,2)").alias("revenue"),
        F.coalesce(F.sum(F.when(amount < 0, amount)), zero).cast("decimal(22,2)").alias("refunds"),
    )


def approx_customer_spend_percentiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of the customers' exact totals."""
    totals = read_table(spark, base, "purchases").groupBy("customer_id").agg(F.sum("amount").cast("double").alias("total")).select("total")
    return approx_percentiles(totals, "total", [0.5, 0.9, 0.99], "double")


TOTAL_SPEND_BY_CUSTOMER_SQL = """
SELECT customer_id, CAST(sum(amount) AS DECIMAL(22,2)) AS total FROM purchases GROUP BY customer_id
"""

TOP_CUSTOMERS_BY_SPEND_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total DESC, customer_id) AS INTEGER) AS rank, customer_id, total
FROM (SELECT customer_id, CAST(sum(amount) AS DECIMAL(22,2)) AS total FROM purchases GROUP BY customer_id)
WHERE total IS NOT NULL
ORDER BY total DESC, customer_id LIMIT 10
"""

PRODUCT_REVENUE_SQL = """
SELECT product_id, count(*) AS lines,
       CAST(coalesce(sum(CASE WHEN amount > 0 THEN amount END), 0) AS DECIMAL(22,2)) AS revenue,
       CAST(coalesce(sum(CASE WHEN amount < 0 THEN amount END), 0) AS DECIMAL(22,2)) AS refunds
FROM purchases GROUP BY product_id
"""
