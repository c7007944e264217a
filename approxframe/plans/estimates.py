"""Estimates from samples of the ``readings`` table, and their accuracy.

Samples are keyed on ``reading_id`` with seed 42 unless stated: a row is in a
Bernoulli sample at rate p exactly when u(reading_id) < p (see
:mod:`approxframe.functions.hashing`), with weight 1/p. COUNT and SUM are
scaled by the weights; AVG, MIN and MAX are not.

Jobs that set an exact answer beside its estimate compute both in the same
scan with conditional aggregates (the sample is a predicate on the row), so
the comparison costs one pass and one shuffle of partial aggregates, with no
join between an exact and a sampled result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from approxframe.functions.estimators import (
    WEIGHT, est_avg, est_count, est_max, est_min, est_sum, exact_count, relative_error,
)
from approxframe.functions.hashing import below, uniform_hex, uniform_sql
from approxframe.functions.numbers import leading_number, number_sql
from approxframe.operators import sampling
from approxframe.operators.aggregates import aggregate, measure_summary, with_approximate_flag
from approxframe.sources.tables import read_table

SEED = 42
_V = number_sql("value")


def _readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "readings")


def _sampled_sql(rate: float, key: str = "reading_id", seed: int = SEED) -> str:
    return f"{uniform_sql(key, seed)} < {rate!r}"


# ---------------------------------------------------------------- Bernoulli estimates

def sampled_count(readings: DataFrame, rate: float = 0.1) -> DataFrame:
    s = sampling.bernoulli(readings.select("reading_id"), rate, key="reading_id", seed=SEED)
    return aggregate(s, {"row_count_est": est_count(WEIGHT)})


def sampled_total(readings: DataFrame, rate: float = 0.1) -> DataFrame:
    s = sampling.bernoulli(readings.select("reading_id", "value"), rate, key="reading_id", seed=SEED)
    return aggregate(s, {"value_sum_est": est_sum(leading_number("value"), WEIGHT)})


def sampled_mean(readings: DataFrame, rate: float = 0.1) -> DataFrame:
    s = sampling.bernoulli(readings.select("reading_id", "value"), rate, key="reading_id", seed=SEED)
    return aggregate(s, {"value_avg_est": est_avg(leading_number("value"), WEIGHT)})


def sampled_extremes(readings: DataFrame, rate: float = 0.1) -> DataFrame:
    s = sampling.bernoulli(readings.select("reading_id", "value"), rate, key="reading_id", seed=SEED)
    x = leading_number("value")
    return aggregate(s, {"value_min_est": est_min(x), "value_max_est": est_max(x)})


def sampled_category_estimates(readings: DataFrame, rate: float = 0.2) -> DataFrame:
    """Per category: estimated count, total and mean; unsampled categories are absent."""
    s = sampling.bernoulli(readings.select("reading_id", "category", "value"), rate,
                           key="reading_id", seed=SEED)
    x = leading_number("value")
    return aggregate(s, {"row_count_est": est_count(WEIGHT), "value_sum_est": est_sum(x, WEIGHT),
                         "value_avg_est": est_avg(x, WEIGHT)}, by="category")


def sampled_count_job(spark, base_dir):
    return sampled_count(_readings(spark, base_dir))


def sampled_total_job(spark, base_dir):
    return sampled_total(_readings(spark, base_dir))


def sampled_mean_job(spark, base_dir):
    return sampled_mean(_readings(spark, base_dir))


def sampled_extremes_job(spark, base_dir):
    return sampled_extremes(_readings(spark, base_dir))


def sampled_category_estimates_job(spark, base_dir):
    return sampled_category_estimates(_readings(spark, base_dir))


SAMPLED_COUNT_SQL = f"SELECT coalesce(sum(10.0), 0.0) AS row_count_est FROM readings WHERE {_sampled_sql(0.1)}"
SAMPLED_TOTAL_SQL = f"SELECT coalesce(sum({_V} * 10.0), 0.0) AS value_sum_est FROM readings WHERE {_sampled_sql(0.1)}"
SAMPLED_MEAN_SQL = f"SELECT coalesce(avg({_V}), 0.0) AS value_avg_est FROM readings WHERE {_sampled_sql(0.1)}"
SAMPLED_EXTREMES_SQL = f"""
SELECT coalesce(min({_V}), 0.0) AS value_min_est, coalesce(max({_V}), 0.0) AS value_max_est
FROM readings WHERE {_sampled_sql(0.1)}"""
SAMPLED_CATEGORY_ESTIMATES_SQL = f"""
SELECT category, sum(5.0) AS row_count_est, coalesce(sum({_V} * 5.0), 0.0) AS value_sum_est,
       coalesce(avg({_V}), 0.0) AS value_avg_est
FROM readings WHERE {_sampled_sql(0.2)} GROUP BY category"""


# ---------------------------------------------------------------- approximate flag

def exact_and_full_sample(readings: DataFrame) -> DataFrame:
    """The same count and total exactly and from a 100% sample; only the latter is flagged approximate."""
    base = readings.select("reading_id", "value")
    x = leading_number("value")
    exact = with_approximate_flag(
        aggregate(base, {"row_count_est": est_count(None), "value_sum_est": est_sum(x, None)}), False)
    full = sampling.bernoulli(base, 1.0, key="reading_id", seed=SEED)
    approx = with_approximate_flag(
        aggregate(full, {"row_count_est": est_count(WEIGHT), "value_sum_est": est_sum(x, WEIGHT)}), True)
    return (exact.select(F.lit("exact").alias("method"), "*")
            .unionByName(approx.select(F.lit("sample_100pct").alias("method"), "*")))


def exact_and_full_sample_job(spark, base_dir):
    return exact_and_full_sample(_readings(spark, base_dir))


EXACT_AND_FULL_SAMPLE_SQL = f"""
SELECT 'exact' AS method, count(*)::DOUBLE AS row_count_est, coalesce(sum({_V}), 0.0) AS value_sum_est,
       false AS is_approximate FROM readings
UNION ALL
SELECT 'sample_100pct', count(*)::DOUBLE, coalesce(sum({_V}), 0.0), true FROM readings"""


# ---------------------------------------------------------------- exact beside estimate

def _exact_and_sampled_aggs(x: Column, in_sample: Column, weight: float, tag: str) -> dict[str, Column]:
    """Conditional aggregates of one Bernoulli sample inside a full scan."""
    has = x.isNotNull() & in_sample
    return {
        f"_n_{tag}": F.count(F.when(in_sample, F.lit(1))),
        f"_c_{tag}": F.sum(F.when(in_sample, F.lit(weight))),
        f"_s_{tag}": F.sum(F.when(has, x * F.lit(weight))),
        f"_w_{tag}": F.sum(F.when(has, F.lit(weight))),
        f"_min_{tag}": F.min(F.when(in_sample, x)),
        f"_max_{tag}": F.max(F.when(in_sample, x)),
    }


def _estimates(tag: str) -> dict[str, Column]:
    """Estimates from the conditional aggregates; null when nothing was sampled."""
    sampled = F.col(f"_n_{tag}") > 0
    return {
        "count": F.when(sampled, F.col(f"_c_{tag}")),
        "sum": F.when(sampled, F.coalesce(F.col(f"_s_{tag}"), F.lit(0.0))),
        "avg": F.when(sampled, F.coalesce(F.try_divide(F.col(f"_s_{tag}"), F.col(f"_w_{tag}")), F.lit(0.0))),
        "min": F.when(sampled, F.coalesce(F.col(f"_min_{tag}"), F.lit(0.0))),
        "max": F.when(sampled, F.coalesce(F.col(f"_max_{tag}"), F.lit(0.0))),
    }


def exact_beside_estimate(readings: DataFrame, rate: float = 0.2) -> DataFrame:
    """Per category: exact count, sum and mean beside 20%-sample estimates and relative errors."""
    x = leading_number("value")
    df = readings.select("category", x.alias("_x"), uniform_hex("reading_id", SEED).alias("_h"))
    xs = F.col("_x")
    aggs = {"count_exact": exact_count(), "sum_exact": est_sum(xs, None), "avg_exact": est_avg(xs, None)}
    aggs.update(_exact_and_sampled_aggs(xs, below(F.col("_h"), rate), 1.0 / rate, "s"))
    g = aggregate(df, aggs, by="category")
    est = _estimates("s")
    return g.select(
        "category",
        "count_exact", est["count"].alias("count_est"),
        relative_error(est["count"], F.col("count_exact")).alias("count_err"),
        "sum_exact", est["sum"].alias("sum_est"), relative_error(est["sum"], F.col("sum_exact")).alias("sum_err"),
        "avg_exact", est["avg"].alias("avg_est"), relative_error(est["avg"], F.col("avg_exact")).alias("avg_err"))


def exact_beside_estimate_job(spark, base_dir):
    return exact_beside_estimate(_readings(spark, base_dir))


EXACT_BESIDE_ESTIMATE_SQL = f"""
WITH r AS (SELECT category, {_V} AS x, {uniform_sql('reading_id')} < 0.2 AS s FROM readings),
g AS (
  SELECT category, count(*) AS count_exact, coalesce(sum(x), 0.0) AS sum_exact, coalesce(avg(x), 0.0) AS avg_exact,
         count(*) FILTER (WHERE s) AS n, sum(5.0) FILTER (WHERE s) AS c,
         sum(x * 5.0) FILTER (WHERE s) AS sx, avg(x) FILTER (WHERE s) AS ax
  FROM r GROUP BY category)
SELECT category, count_exact,
       CASE WHEN n > 0 THEN c END AS count_est,
       CASE WHEN n > 0 AND count_exact <> 0 THEN abs(c - count_exact) / abs(count_exact) END AS count_err,
       sum_exact, CASE WHEN n > 0 THEN coalesce(sx, 0.0) END AS sum_est,
       CASE WHEN n > 0 AND sum_exact <> 0 THEN abs(coalesce(sx, 0.0) - sum_exact) / abs(sum_exact) END AS sum_err,
       avg_exact, CASE WHEN n > 0 THEN coalesce(ax, 0.0) END AS avg_est,
       CASE WHEN n > 0 AND avg_exact <> 0 THEN abs(coalesce(ax, 0.0) - avg_exact) / abs(avg_exact) END AS avg_err
FROM g"""


# ---------------------------------------------------------------- the benchmark workload

# Measure labels as the original query engine names its result columns.
COUNT_LABEL, SUM_LABEL, AVG_LABEL, MIN_LABEL, MAX_LABEL = (
    "COUNT(*)", "SUM(VALUE)", "AVG(VALUE)", "MIN(VALUE)", "MAX(VALUE)")


def _entry(query: str, measure: str, exact: Column, estimate: Column) -> Column:
    return F.struct(F.lit(query).alias("query"), F.lit(measure).alias("measure"),
                    exact.cast("double").alias("exact"), estimate.cast("double").alias("estimate"))


def benchmark_workload(readings: DataFrame, global_rate: float = 0.1, grouped_rate: float = 0.2) -> DataFrame:
    """Five benchmark queries, each answered exactly and from a Bernoulli sample.

    q1 COUNT(*), q2 SUM(value), q3 AVG(value), q4 MIN and MAX(value) over the
    whole table on a 10% sample; q5 COUNT, SUM, AVG by category on a 20%
    sample. All ten answers come from one scan: per-category partial results
    for the exact and both sampled variants, then a tiny roll-up for q1-q4.
    """
    x = leading_number("value")
    df = readings.select("category", x.alias("_x"), uniform_hex("reading_id", SEED).alias("_h"))
    xs = F.col("_x")
    aggs = {"_n": exact_count(), "_sx": F.sum(xs), "_nx": F.count(xs), "_mn": F.min(xs), "_mx": F.max(xs)}
    aggs.update(_exact_and_sampled_aggs(xs, below(F.col("_h"), global_rate), 1.0 / global_rate, "g"))
    aggs.update(_exact_and_sampled_aggs(xs, below(F.col("_h"), grouped_rate), 1.0 / grouped_rate, "c"))
    per_cat = aggregate(df, aggs, by="category")

    # q5: per category
    est_c = _estimates("c")
    exact_sum = F.coalesce(F.col("_sx"), F.lit(0.0))
    exact_avg = F.coalesce(F.try_divide(F.col("_sx"), F.col("_nx")), F.lit(0.0))
    q5 = per_cat.select(
        F.lit("q5").alias("query"), "category",
        F.explode(F.array(
            F.struct(F.lit(COUNT_LABEL).alias("measure"), F.col("_n").cast("double").alias("exact"),
                     est_c["count"].alias("estimate")),
            F.struct(F.lit(SUM_LABEL).alias("measure"), exact_sum.alias("exact"), est_c["sum"].alias("estimate")),
            F.struct(F.lit(AVG_LABEL).alias("measure"), exact_avg.alias("exact"), est_c["avg"].alias("estimate")),
        )).alias("_m")).select("query", "_m.measure", "category", "_m.exact", "_m.estimate")

    # q1-q4: roll the per-category partials up to one row (one row per category in, one out)
    roll = per_cat.agg(
        F.sum("_n").alias("_n"), F.sum("_sx").alias("_sx"), F.sum("_nx").alias("_nx"),
        F.min("_mn").alias("_mn"), F.max("_mx").alias("_mx"),
        F.sum("_n_g").alias("_n_g"), F.sum("_c_g").alias("_c_g"), F.sum("_s_g").alias("_s_g"),
        F.sum("_w_g").alias("_w_g"), F.min("_min_g").alias("_min_g"), F.max("_max_g").alias("_max_g"))
    g_est = {
        "count": F.coalesce(F.col("_c_g"), F.lit(0.0)),
        "sum": F.coalesce(F.col("_s_g"), F.lit(0.0)),
        "avg": F.coalesce(F.try_divide(F.col("_s_g"), F.col("_w_g")), F.lit(0.0)),
        "min": F.coalesce(F.col("_min_g"), F.lit(0.0)),
        "max": F.coalesce(F.col("_max_g"), F.lit(0.0)),
    }
    glob = roll.select(F.explode(F.array(
        _entry("q1", COUNT_LABEL, F.col("_n").cast("double"), g_est["count"]),
        _entry("q2", SUM_LABEL, F.coalesce(F.col("_sx"), F.lit(0.0)), g_est["sum"]),
        _entry("q3", AVG_LABEL, F.coalesce(F.try_divide(F.col("_sx"), F.col("_nx")), F.lit(0.0)), g_est["avg"]),
        _entry("q4", MIN_LABEL, F.coalesce(F.col("_mn"), F.lit(0.0)), g_est["min"]),
        _entry("q4", MAX_LABEL, F.coalesce(F.col("_mx"), F.lit(0.0)), g_est["max"]),
    )).alias("_m")).select("_m.query", "_m.measure", F.lit(None).cast("string").alias("category"),
                            "_m.exact", "_m.estimate")
    out = glob.unionByName(q5)
    return out.withColumn("rel_error", relative_error(F.col("estimate"), F.col("exact")))


def benchmark_workload_job(spark, base_dir):
    return benchmark_workload(_readings(spark, base_dir))


BENCHMARK_WORKLOAD_SQL = f"""
WITH r AS (SELECT category, {_V} AS x, {_sampled_sql(0.1)} AS s1, {_sampled_sql(0.2)} AS s2 FROM readings),
g AS (SELECT count(*) AS n, coalesce(sum(x), 0.0) AS sx, coalesce(avg(x), 0.0) AS ax,
             coalesce(min(x), 0.0) AS mn, coalesce(max(x), 0.0) AS mx,
             coalesce(sum(10.0) FILTER (WHERE s1), 0.0) AS ec, coalesce(sum(x * 10.0) FILTER (WHERE s1), 0.0) AS es,
             coalesce(avg(x) FILTER (WHERE s1), 0.0) AS ea, coalesce(min(x) FILTER (WHERE s1), 0.0) AS emn,
             coalesce(max(x) FILTER (WHERE s1), 0.0) AS emx FROM r),
c AS (SELECT category, count(*) AS n, coalesce(sum(x), 0.0) AS sx, coalesce(avg(x), 0.0) AS ax,
             count(*) FILTER (WHERE s2) AS k, sum(5.0) FILTER (WHERE s2) AS ec,
             coalesce(sum(x * 5.0) FILTER (WHERE s2), 0.0) AS es, coalesce(avg(x) FILTER (WHERE s2), 0.0) AS ea
      FROM r GROUP BY category),
a AS (
  SELECT 'q1' AS query, '{COUNT_LABEL}' AS measure, NULL::VARCHAR AS category, n::DOUBLE AS exact,
         ec::DOUBLE AS estimate FROM g
  UNION ALL SELECT 'q2', '{SUM_LABEL}', NULL, sx, es FROM g
  UNION ALL SELECT 'q3', '{AVG_LABEL}', NULL, ax, ea FROM g
  UNION ALL SELECT 'q4', '{MIN_LABEL}', NULL, mn, emn FROM g
  UNION ALL SELECT 'q4', '{MAX_LABEL}', NULL, mx, emx FROM g
  UNION ALL SELECT 'q5', '{COUNT_LABEL}', category, n::DOUBLE, CASE WHEN k > 0 THEN ec END FROM c
  UNION ALL SELECT 'q5', '{SUM_LABEL}', category, sx, CASE WHEN k > 0 THEN es END FROM c
  UNION ALL SELECT 'q5', '{AVG_LABEL}', category, ax, CASE WHEN k > 0 THEN ea END FROM c)
SELECT *, CASE WHEN exact <> 0 THEN abs(estimate - exact) / abs(exact) END AS rel_error FROM a"""


# ---------------------------------------------------------------- other samplers

def systematic_totals(readings: DataFrame, step: int = 7) -> DataFrame:
    """Count and total from an every-k-th sample in reading_id order."""
    s = sampling.systematic(readings.select("reading_id", "value"), step, "reading_id")
    x = leading_number("value")
    return aggregate(s, {"row_count_est": est_count(WEIGHT), "value_sum_est": est_sum(x, WEIGHT),
                         "value_avg_est": est_avg(x, WEIGHT)})


def reservoir_totals(readings: DataFrame, size: int = 10_000) -> DataFrame:
    """Count, total and mean from a uniform sample of exactly min(size, N) rows."""
    s = sampling.reservoir(readings.select("reading_id", "value"), size, key="reading_id", seed=SEED)
    x = leading_number("value")
    return aggregate(s, {"row_count_est": est_count(WEIGHT), "value_sum_est": est_sum(x, WEIGHT),
                         "value_avg_est": est_avg(x, WEIGHT)})


def stratified_category_estimates(readings: DataFrame, rate: float = 0.1) -> DataFrame:
    """Per category from a stratified sample of ceil(rate * N_h) rows: every category is estimated."""
    s = sampling.stratified(readings.select("reading_id", "category", "value"), "category",
                            key="reading_id", rate=rate, seed=SEED)
    x = leading_number("value")
    return aggregate(s, {"row_count_est": est_count(WEIGHT), "value_sum_est": est_sum(x, WEIGHT),
                         "value_avg_est": est_avg(x, WEIGHT)}, by="category")


def systematic_totals_job(spark, base_dir):
    return systematic_totals(_readings(spark, base_dir))


def reservoir_totals_job(spark, base_dir):
    return reservoir_totals(_readings(spark, base_dir))


def stratified_category_estimates_job(spark, base_dir):
    return stratified_category_estimates(_readings(spark, base_dir))


SYSTEMATIC_TOTALS_SQL = f"""
WITH r AS (SELECT {_V} AS x, row_number() OVER (ORDER BY reading_id) AS pos FROM readings)
SELECT (7 * (SELECT count(*) // 7 FROM readings))::DOUBLE AS row_count_est,
       coalesce(sum(x * 7.0) FILTER (WHERE pos % 7 = 0), 0.0) AS value_sum_est,
       coalesce(avg(x) FILTER (WHERE pos % 7 = 0), 0.0) AS value_avg_est
FROM r"""
RESERVOIR_TOTALS_SQL = f"""
WITH r AS (SELECT {_V} AS x,
                  row_number() OVER (ORDER BY {uniform_sql('reading_id')}, reading_id) AS rn,
                  count(*) OVER () AS n FROM readings),
k AS (SELECT x, n::DOUBLE / least(10000, n) AS w FROM r WHERE rn <= 10000)
SELECT coalesce(sum(w), 0.0) AS row_count_est, coalesce(sum(x * w), 0.0) AS value_sum_est,
       coalesce(avg(x), 0.0) AS value_avg_est FROM k"""
STRATIFIED_CATEGORY_ESTIMATES_SQL = f"""
WITH r AS (SELECT category, {_V} AS x,
                  row_number() OVER (PARTITION BY category ORDER BY {uniform_sql('reading_id')}, reading_id) AS rn,
                  count(*) OVER (PARTITION BY category) AS n FROM readings),
k AS (SELECT category, x, n::DOUBLE / ceil(n * 0.1::DECIMAL(20,1)) AS w FROM r
      WHERE rn <= ceil(n * 0.1::DECIMAL(20,1)))
SELECT category, sum(w) AS row_count_est, coalesce(sum(x * w), 0.0) AS value_sum_est,
       coalesce(sum(x * w) / sum(w) FILTER (WHERE x IS NOT NULL), 0.0) AS value_avg_est
FROM k GROUP BY category"""


# ---------------------------------------------------------------- accuracy over seeds

def accuracy_over_seeds(readings: DataFrame, rates=(0.01, 0.1), seeds=range(1, 21)) -> DataFrame:
    """Relative errors of Bernoulli estimates of count, sum and mean for every (rate, seed).

    One scan: each row is expanded once per seed (its u under that seed), and
    all (rate, seed) samples are conditional aggregates of that expansion,
    partially aggregated before a shuffle of at most len(seeds) groups. Every
    seed group sees every row, so it also carries the exact answers and no
    join is needed.
    """
    rates = [sampling.check_rate(r) for r in rates]
    seeds = [int(s) for s in seeds]
    x = leading_number("value")
    base = readings.select("reading_id", x.alias("_x"))
    per_seed = base.select("_x", F.explode(F.array(*[F.lit(s) for s in seeds])).alias("seed"), "reading_id")
    per_seed = per_seed.withColumn("_h", uniform_hex("reading_id", F.col("seed")))
    aggs = [exact_count().alias("n"), F.sum("_x").alias("sx_all"), F.count("_x").alias("cx_all")]
    for i, r in enumerate(rates):
        kept = below(F.col("_h"), r)
        has = kept & F.col("_x").isNotNull()
        aggs += [F.count(F.when(kept, F.lit(1))).alias(f"k{i}"),
                 F.sum(F.when(has, F.col("_x"))).alias(f"s{i}"),
                 F.count(F.when(has, F.lit(1))).alias(f"c{i}")]
    g = per_seed.groupBy("seed").agg(*aggs)
    rows = g.select("seed", "n", "sx_all", "cx_all", F.explode(F.array(*[
        F.struct(F.lit(r).alias("rate"), F.col(f"k{i}").alias("kept"), F.col(f"s{i}").alias("sx"),
                 F.col(f"c{i}").alias("cx")) for i, r in enumerate(rates)])).alias("_m"))
    rows = rows.select(F.col("_m.rate").alias("rate"), F.col("seed").cast("int").alias("seed"),
                       F.col("_m.kept").alias("kept"), "_m.sx", "_m.cx", "n", "sx_all", "cx_all")
    exact_sum = F.coalesce(F.col("sx_all"), F.lit(0.0))
    exact_avg = F.coalesce(F.try_divide(F.col("sx_all"), F.col("cx_all")), F.lit(0.0))
    count_est = F.col("kept") / F.col("rate")
    sum_est = F.coalesce(F.col("sx"), F.lit(0.0)) / F.col("rate")
    avg_est = F.coalesce(F.try_divide(F.col("sx"), F.col("cx")), F.lit(0.0))
    return rows.select(
        "rate", "seed", "kept",
        relative_error(count_est, F.col("n").cast("double")).alias("count_err"),
        relative_error(sum_est, exact_sum).alias("sum_err"),
        relative_error(avg_est, exact_avg).alias("avg_err"))


def accuracy_over_seeds_job(spark, base_dir):
    return accuracy_over_seeds(_readings(spark, base_dir))


ACCURACY_OVER_SEEDS_SQL = f"""
WITH b AS (SELECT reading_id, {_V} AS x FROM readings),
e AS (SELECT count(*) AS n, coalesce(sum(x), 0.0) AS sx, coalesce(avg(x), 0.0) AS ax FROM b),
u AS (SELECT t.seed::INTEGER AS seed, b.x,
             ('0x' || substr(md5(t.seed::VARCHAR || ':0:' || b.reading_id::VARCHAR), 1, 13))::BIGINT
               / 4503599627370496.0 AS u
      FROM b JOIN range(1, 21) t(seed) ON TRUE),
g AS (SELECT r.rate, u.seed, count(*) FILTER (WHERE u.u < r.rate) AS kept,
             sum(u.x) FILTER (WHERE u.u < r.rate) AS sx, avg(u.x) FILTER (WHERE u.u < r.rate) AS ax
      FROM u JOIN (VALUES (0.01::DOUBLE), (0.1::DOUBLE)) r(rate) ON TRUE GROUP BY r.rate, u.seed)
SELECT g.rate, g.seed, g.kept,
       CASE WHEN e.n <> 0 THEN abs(g.kept / g.rate - e.n) / e.n END AS count_err,
       CASE WHEN e.sx <> 0 THEN abs(coalesce(g.sx, 0.0) / g.rate - e.sx) / abs(e.sx) END AS sum_err,
       CASE WHEN e.ax <> 0 THEN abs(coalesce(g.ax, 0.0) - e.ax) / abs(e.ax) END AS avg_err
FROM g JOIN e ON TRUE"""


# ---------------------------------------------------------------- orders

def order_priority_estimates(orders: DataFrame, rate: float = 0.2) -> DataFrame:
    """Per order priority: order count, total price and mean price from a 20% keyed sample."""
    s = sampling.bernoulli(orders.select("o_orderkey", "o_orderpriority", "o_totalprice"), rate,
                           key="o_orderkey", seed=SEED)
    p = F.col("o_totalprice").cast("double")
    return aggregate(s, {"order_count_est": est_count(WEIGHT), "price_sum_est": est_sum(p, WEIGHT),
                         "price_avg_est": est_avg(p, WEIGHT)}, by="o_orderpriority")


def order_priority_estimates_job(spark, base_dir):
    return order_priority_estimates(read_table(spark, base_dir, "orders"))


ORDER_PRIORITY_ESTIMATES_SQL = f"""
SELECT o_orderpriority, sum(5.0) AS order_count_est, coalesce(sum(o_totalprice * 5.0), 0.0) AS price_sum_est,
       coalesce(avg(o_totalprice), 0.0) AS price_avg_est
FROM orders WHERE {uniform_sql('o_orderkey')} < 0.2 GROUP BY o_orderpriority"""


# ---------------------------------------------------------------- Bernoulli against stratified

def stratified_against_bernoulli(readings: DataFrame, rate: float = 0.1) -> DataFrame:
    """Per category: relative errors of count, sum and mean estimated from a Bernoulli
    sample and from a stratified sample of the same rate, side by side.

    A Bernoulli sample misses or badly estimates small categories; a
    stratified one keeps ceil(rate * N_h) rows of every category. The exact
    answers and the Bernoulli estimates come from one scan with conditional
    aggregates; the stratified estimates are a second, grouped aggregate. The
    two results hold one row per category and are joined null-safely on it.
    """
    x = leading_number("value")
    df = readings.select("category", x.alias("_x"), uniform_hex("reading_id", SEED).alias("_h"))
    xs = F.col("_x")
    aggs = {"rows": exact_count(), "sum_exact": est_sum(xs, None), "avg_exact": est_avg(xs, None)}
    aggs.update(_exact_and_sampled_aggs(xs, below(F.col("_h"), rate), 1.0 / rate, "b"))
    bern = aggregate(df, aggs, by="category")
    b = _estimates("b")
    bern = bern.select("category", "rows", "sum_exact", "avg_exact", F.col("_n_b").alias("bernoulli_kept"),
                       b["count"].alias("_bc"), b["sum"].alias("_bs"), b["avg"].alias("_ba"))
    strat = sampling.stratified(readings.select("reading_id", "category", "value"), "category",
                                key="reading_id", rate=rate, seed=SEED)
    strat = aggregate(strat, {"stratified_kept": exact_count(), "_sc": est_count(WEIGHT),
                              "_ss": est_sum(x, WEIGHT), "_sa": est_avg(x, WEIGHT)}, by="category")
    joined = bern.join(strat.withColumnRenamed("category", "_cat"),
                       bern["category"].eqNullSafe(F.col("_cat")), "left")
    rows = F.col("rows").cast("double")
    return joined.select(
        "category", "rows", "bernoulli_kept", "stratified_kept",
        relative_error(F.col("_bc"), rows).alias("bernoulli_count_err"),
        relative_error(F.col("_sc"), rows).alias("stratified_count_err"),
        relative_error(F.col("_bs"), F.col("sum_exact")).alias("bernoulli_sum_err"),
        relative_error(F.col("_ss"), F.col("sum_exact")).alias("stratified_sum_err"),
        relative_error(F.col("_ba"), F.col("avg_exact")).alias("bernoulli_avg_err"),
        relative_error(F.col("_sa"), F.col("avg_exact")).alias("stratified_avg_err"))


def stratified_against_bernoulli_job(spark, base_dir):
    return stratified_against_bernoulli(_readings(spark, base_dir))


STRATIFIED_AGAINST_BERNOULLI_SQL = f"""
WITH r AS (SELECT category, {_V} AS x, {uniform_sql('reading_id')} < 0.1 AS s,
                  row_number() OVER (PARTITION BY category ORDER BY {uniform_sql('reading_id')}, reading_id) AS rn,
                  count(*) OVER (PARTITION BY category) AS n FROM readings),
g AS (
  SELECT category, count(*) AS rows, coalesce(sum(x), 0.0) AS sum_exact, coalesce(avg(x), 0.0) AS avg_exact,
         count(*) FILTER (WHERE s) AS bernoulli_kept,
         CASE WHEN count(*) FILTER (WHERE s) > 0 THEN sum(10.0) FILTER (WHERE s) END AS bc,
         CASE WHEN count(*) FILTER (WHERE s) > 0 THEN coalesce(sum(x * 10.0) FILTER (WHERE s), 0.0) END AS bs,
         CASE WHEN count(*) FILTER (WHERE s) > 0 THEN coalesce(avg(x) FILTER (WHERE s), 0.0) END AS ba,
         count(*) FILTER (WHERE rn <= ceil(n * 0.1::DECIMAL(20,1))) AS stratified_kept,
         sum(n::DOUBLE / ceil(n * 0.1::DECIMAL(20,1))) FILTER (WHERE rn <= ceil(n * 0.1::DECIMAL(20,1))) AS sc,
         coalesce(sum(x * n::DOUBLE / ceil(n * 0.1::DECIMAL(20,1)))
                  FILTER (WHERE rn <= ceil(n * 0.1::DECIMAL(20,1))), 0.0) AS ss,
         coalesce(avg(x) FILTER (WHERE rn <= ceil(n * 0.1::DECIMAL(20,1))), 0.0) AS sa
  FROM r GROUP BY category)
SELECT category, rows, bernoulli_kept, stratified_kept,
       abs(bc - rows) / rows AS bernoulli_count_err, abs(sc - rows) / rows AS stratified_count_err,
       CASE WHEN sum_exact <> 0 THEN abs(bs - sum_exact) / abs(sum_exact) END AS bernoulli_sum_err,
       CASE WHEN sum_exact <> 0 THEN abs(ss - sum_exact) / abs(sum_exact) END AS stratified_sum_err,
       CASE WHEN avg_exact <> 0 THEN abs(ba - avg_exact) / abs(avg_exact) END AS bernoulli_avg_err,
       CASE WHEN avg_exact <> 0 THEN abs(sa - avg_exact) / abs(avg_exact) END AS stratified_avg_err
FROM g"""
