"""Estimates from samples of whole orders: an order is kept or left out with all its line items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from approxframe.functions.hashing import in_sample, uniform_sql
from approxframe.sources.tables import read_table


def revenue_by_nation(orders: DataFrame, lines: DataFrame, customers: DataFrame, nations: DataFrame,
                      rate: float = 0.1) -> DataFrame:
    """Per customer nation: estimated orders and revenue, with standard error and 95% interval.

    Line items are sampled by their order's key in the scan and added up per order before the join, so only the sample is
    shuffled. Orders without line items are left out; an unknown customer or nation gives a null nation.
    """
    amount = F.coalesce(F.col("l_extendedprice") * (1 - F.col("l_discount")), F.lit(0.0))
    revenue = lines.where(in_sample("l_orderkey", rate)).groupBy("l_orderkey").agg(F.sum(amount).alias("revenue"))
    kept = orders.where(in_sample("o_orderkey", rate)).join(revenue, F.col("o_orderkey") == F.col("l_orderkey"))
    names = nations.groupBy("n_nationkey").agg(F.min("n_name").alias("n_name"))
    placed = (kept.join(customers, F.col("o_custkey") == F.col("c_custkey"), "left")
              .join(names, F.col("c_nationkey") == F.col("n_nationkey"), "left"))
    weight = 1.0 / rate
    totals = placed.groupBy("n_name").agg(
        (F.count("*") * weight).alias("orders_est"), (F.sum("revenue") * weight).alias("revenue_est"),
        F.sqrt(F.sum(F.col("revenue") * F.col("revenue")) * (weight * (weight - 1))).alias("std_error"))
    return totals.withColumns({"revenue_low": F.col("revenue_est") - 1.96 * F.col("std_error"),
                               "revenue_high": F.col("revenue_est") + 1.96 * F.col("std_error")})


def revenue_by_nation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue_by_nation(*[read_table(spark, tables_dir, t) for t in ("orders", "lineitem", "customer", "nation")])


REVENUE_BY_NATION_SQL = f"""
WITH revenue AS (
  SELECT l_orderkey, sum(coalesce(l_extendedprice * (1 - l_discount), 0)) AS r FROM lineitem GROUP BY l_orderkey),
placed AS (
  SELECT (SELECT min(n_name) FROM nation WHERE n_nationkey = c_nationkey) AS n_name, r
  FROM orders JOIN revenue ON l_orderkey = o_orderkey LEFT JOIN customer ON c_custkey = o_custkey
  WHERE {uniform_sql('o_orderkey')} < 0.1),
totals AS (
  SELECT n_name, 10.0::DOUBLE * count(*) AS orders_est, 10 * sum(r) AS revenue_est, sqrt(90 * sum(r * r)) AS std_error
  FROM placed GROUP BY n_name)
SELECT *, revenue_est - 1.96 * std_error AS revenue_low, revenue_est + 1.96 * std_error AS revenue_high FROM totals"""
