"""A small copy of the order tables in which rows still find the rows they refer to, for trial runs of joined queries."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from approxframe.functions.hashing import in_sample, uniform_sql
from approxframe.session import work_dir
from approxframe.sources.tables import read_table, table_path

TABLES = ("customer", "orders", "lineitem", "part", "supplier", "nation", "region")


def write_order_subset(spark: SparkSession, tables_dir: str, out_dir: str, rate: float = 0.1) -> DataFrame:
    """Write all seven tables to ``out_dir``, cut to a share of customers and what belongs to these, and list what was kept.

    Kept are the sampled customers, their orders, the line items of these, and the parts and suppliers that such a line item
    names; nations and regions stay whole. Rows keep all their columns, and repeated line items stay repeated. An order without a
    known customer goes, a line item with an unknown part or supplier stays. A rerun replaces the subset. Each
    table is written once and read back for the next, so nothing is joined twice. The list has ``table_name``, ``row_key`` (the first
    column) and ``row_count``.
    """
    def keep(name: str, rows: DataFrame) -> DataFrame:
        path = table_path(out_dir, name)
        rows.write.mode("overwrite").parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    def referred(name: str, key: str, rows: DataFrame, reference: str) -> DataFrame:
        """The rows of a table whose ``key`` some kept row refers to."""
        wanted = rows.select(F.col(reference).alias(key)).distinct()
        return read_table(spark, tables_dir, name).join(wanted, key, "left_semi").select(*read_table(spark, tables_dir, name).columns)

    kept = {"customer": keep("customer", read_table(spark, tables_dir, "customer").where(in_sample("c_custkey", rate)))}
    # The sample also decides which orders may have a kept customer, so the scan drops the others before the join.
    orders = read_table(spark, tables_dir, "orders").where(in_sample("o_custkey", rate))
    kept["orders"] = keep("orders", orders.join(kept["customer"], F.col("o_custkey") == F.col("c_custkey"), "left_semi"))
    lines = read_table(spark, tables_dir, "lineitem")
    kept["lineitem"] = keep("lineitem", lines.join(kept["orders"], F.col("l_orderkey") == F.col("o_orderkey"), "left_semi"))
    kept["part"] = keep("part", referred("part", "p_partkey", kept["lineitem"], "l_partkey"))
    kept["supplier"] = keep("supplier", referred("supplier", "s_suppkey", kept["lineitem"], "l_suppkey"))
    for name in ("nation", "region"):
        kept[name] = keep(name, read_table(spark, tables_dir, name))
    listed = [kept[name].groupBy(F.col(kept[name].columns[0]).cast("bigint").alias("row_key")).agg(F.count("*").alias("row_count"))
              .select(F.lit(name).alias("table_name"), "row_key", "row_count") for name in TABLES]
    return reduce(DataFrame.unionByName, listed)


def order_subset_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return write_order_subset(spark, tables_dir, work_dir(spark, "order-subset"))


ORDER_SUBSET_SQL = f"""
WITH c AS (SELECT * FROM customer WHERE {uniform_sql('c_custkey')} < 0.1),
o AS (SELECT * FROM orders WHERE o_custkey IN (SELECT c_custkey FROM c)),
l AS (SELECT * FROM lineitem WHERE l_orderkey IN (SELECT o_orderkey FROM o))
SELECT table_name, row_key::BIGINT AS row_key, count(*) AS row_count FROM (
  SELECT 'customer' AS table_name, c_custkey AS row_key FROM c
  UNION ALL SELECT 'orders', o_orderkey FROM o
  UNION ALL SELECT 'lineitem', l_orderkey FROM l
  UNION ALL SELECT 'part', p_partkey FROM part WHERE p_partkey IN (SELECT l_partkey FROM l)
  UNION ALL SELECT 'supplier', s_suppkey FROM supplier WHERE s_suppkey IN (SELECT l_suppkey FROM l)
  UNION ALL SELECT 'nation', n_nationkey FROM nation
  UNION ALL SELECT 'region', r_regionkey FROM region) GROUP BY ALL"""
