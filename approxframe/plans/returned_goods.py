"""The value of returned goods per month, estimated from a few orders of every month and price band."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from approxframe.functions.hashing import uniform_sql
from approxframe.operators.sampling import smallest_per_stratum
from approxframe.sources.tables import read_table

#: Width of a price band. Dear orders have dearer returns, so bands keep the spread within a stratum small.
BAND = 100_000


def returned_value(orders: DataFrame, lines: DataFrame, size: int = 100, seed: int = 42) -> DataFrame:
    """Per order month: orders, orders examined, estimated value of returned goods and its standard error.

    At most ``size`` orders (two or more) are examined per month and price band, chosen by a hash of their key; line items of other
    orders are dropped before they are added up. Strata examined whole add no error. Null months and prices are strata of their own.
    """
    if size < 2:
        raise ValueError(f"a standard error needs at least 2 orders per stratum, got {size}")
    strata = orders.select("o_orderkey", F.trunc("o_orderdate", "month").alias("month"),
                           F.floor(F.col("o_totalprice") / BAND).alias("band"))
    examined = smallest_per_stratum(strata, ["month", "band"], "o_orderkey", seed, size=size).checkpoint()
    amount = F.coalesce(F.col("l_extendedprice") * (1 - F.col("l_discount")), F.lit(0)).cast("double")
    returned = (lines.where("l_returnflag = 'R'").join(examined, F.col("l_orderkey") == F.col("o_orderkey"), "left_semi")
                .groupBy("l_orderkey").agg(F.sum(amount).alias("value")))
    valued = examined.join(returned, F.col("l_orderkey") == F.col("o_orderkey"), "left").fillna(0.0, ["value"])
    means = valued.groupBy("month", "band", "_size", "_keep").agg(F.avg("value").alias("mean"), F.var_samp("value").alias("variance"))
    size_, kept = F.col("_size"), F.col("_keep")
    error = F.when(kept < size_, size_ * (size_ - kept) * F.col("variance") / kept).otherwise(0.0)
    return means.groupBy("month").agg(
        F.sum(size_).alias("order_count"), F.sum(kept).alias("examined"), F.sum(size_ * F.col("mean")).alias("returned_est"),
        F.sqrt(F.sum(error)).alias("std_error"))


def returned_value_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return returned_value(read_table(spark, tables_dir, "orders"), read_table(spark, tables_dir, "lineitem"))


RETURNED_VALUE_SQL = f"""
WITH placed AS (SELECT o_orderkey, date_trunc('month', o_orderdate)::DATE AS month, floor(o_totalprice / {BAND}) AS band FROM orders),
ranked AS (SELECT *, count(*) OVER (PARTITION BY month, band) AS size,
                  row_number() OVER (PARTITION BY month, band ORDER BY {uniform_sql('o_orderkey')}, o_orderkey) AS place FROM placed),
valued AS (SELECT month, band, size, coalesce((SELECT sum(coalesce(l_extendedprice * (1 - l_discount), 0)) FROM lineitem
                                               WHERE l_orderkey = o_orderkey AND l_returnflag = 'R'), 0)::DOUBLE AS value
           FROM ranked WHERE place <= 100),
strata AS (SELECT month, size, count(*) AS kept, avg(value) AS mean, var_samp(value) AS variance FROM valued GROUP BY month, band, size)
SELECT month, sum(size)::BIGINT AS order_count, sum(kept)::BIGINT AS examined, sum(size * mean) AS returned_est,
       sqrt(sum(CASE WHEN kept < size THEN size * (size - kept) * variance / kept ELSE 0 END)) AS std_error
FROM strata GROUP BY month"""
