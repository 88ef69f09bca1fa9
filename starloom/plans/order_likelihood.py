"""How likely each customer is to order soon, to choose whom a campaign should address.

A customer's score is the number of their orders, older ones counting less.
How fast orders lose weight is tried on the periods just before the day of the
scores: each way of scoring ranks the customers as of the start of a period,
and the orders of that period show how well.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.plans.maintenance import latest_versions
from starloom.session import ensure_checkpoint_dir, stable_path
from starloom.sources import read_table
from starloom.sources.sinks import write_table

SCORE_DAY = "2023-01-01"
#: Days in which a scored customer may order.
PERIOD = 90
#: Periods before the day of the scores on which the ways of scoring are tried.
HELD_BACK = 4
#: Days after which an order counts half.
HALF_LIVES = (90, 365, 1095, 3650)
#: The plain score is the day of the last order.
PLAIN = "last_order"


def scores(orders: DataFrame, day: dt.date) -> DataFrame:
    """Every customer with an order before ``day``: one score per way of scoring, and whether they ordered in the period from it on.

    Orders from ``day`` on change no score.  Weights are whole numbers of
    billionths, so that sums do not depend on the order of adding.
    """
    start = F.lit(day)
    past = F.when(F.col("order_date") < start, F.datediff(start, "order_date"))
    weights = [F.coalesce(F.sum((F.pow(F.lit(0.5), past / half) * 1_000_000_000).cast("bigint")), F.lit(0)) / 1e9 for half in HALF_LIVES]
    return (orders.where(F.col("order_date") < F.date_add(start, PERIOD)).groupBy("customer_id")
            .agg((-F.min(past)).cast("double").alias(PLAIN), *[w.alias(f"half_{half}") for w, half in zip(weights, HALF_LIVES)],
                 F.max(past.isNull()).alias("ordered"))
            .where(F.col(PLAIN).isNotNull()))


def pair_shares(judged: DataFrame) -> dict[str, float]:
    """How well each trial's scores tell who ordered, from rows of (trial, score, ordered).

    Of all pairs of a customer who ordered and one who did not, the share in
    which the first has the higher score; equal scores count half.  Trials
    without such a pair are left out.

    Scores are counted in sorted ranges, and what lies below a range is added
    from one row per range and trial.
    """
    counts = judged.groupBy("trial", "score").agg(F.count_if("ordered").alias("yes"), F.count_if(~F.col("ordered")).alias("no"))
    # written down, so that a lost executor cannot deal the rows out anew
    ranges = counts.repartitionByRange("trial", "score").withColumn("range", F.spark_partition_id()).checkpoint()
    lower = Window.partitionBy("trial").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    below = (ranges.groupBy("trial", "range").agg(F.sum("no").alias("no"))
             .select("trial", "range", F.coalesce(F.sum("no").over(lower), F.lit(0)).alias("below")))
    up_to = F.sum("no").over(Window.partitionBy("trial", "range").orderBy("score").rowsBetween(Window.unboundedPreceding, 0))
    won = F.col("yes").cast("double") * (F.col("below") + F.col("up_to") - F.col("no") / 2)
    rows = (ranges.withColumn("up_to", up_to).join(F.broadcast(below), ["trial", "range"])
            .groupBy("trial").agg(F.sum(won).alias("won"), F.sum("yes").alias("yes"), F.sum("no").alias("no")).collect())
    return {r.trial: r.won / (r.yes * r.no) for r in rows if r.yes and r.no}


def _trials(scored: DataFrame, name: str) -> DataFrame:
    ways = [c for c in scored.columns if c not in ("customer_id", "ordered")]
    each = F.array(*[F.struct(F.lit(f"{way} {name}").alias("trial"), F.col(way).alias("score")) for way in ways])
    return scored.select("ordered", F.inline(each))


def best_way(orders: DataFrame, day: dt.date) -> str:
    """The way of scoring that did best on the periods before ``day``; the plain one if they show nothing."""
    starts = [day - dt.timedelta(PERIOD * n) for n in range(1, HELD_BACK + 1)]
    shares = pair_shares(reduce(DataFrame.unionByName, [_trials(scores(orders, start), str(start)) for start in starts]))
    total = {way: sum(share for trial, share in shares.items() if trial.split()[0] == way)
             for way in (PLAIN, *[f"half_{half}" for half in HALF_LIVES])}
    return max(total, key=total.get)


def _prepared(spark: SparkSession, root: str, day: str) -> tuple[DataFrame, dt.date]:
    ensure_checkpoint_dir(spark)
    path = stable_path(spark, "current_order_dates", root)
    write_table(latest_versions(read_table(spark, root, "order_headers")).select("customer_id", "order_date"), path, replace=True)
    return spark.read.parquet(path), dt.date.fromisoformat(day)


def customers_likely_to_order(spark: SparkSession, root: str, day: str = SCORE_DAY) -> DataFrame:
    """A score for every customer who ordered before ``day``, higher for those more likely to order soon, written."""
    orders, start = _prepared(spark, root, day)
    path = stable_path(spark, "order_likelihood", f"{root}|{day}")
    write_table(scores(orders, start).select("customer_id", F.col(best_way(orders, start)).alias("score")), path, replace=True)
    return spark.read.parquet(path)


def order_likelihood_accuracy(spark: SparkSession, root: str, day: str = SCORE_DAY) -> DataFrame:
    """How often the scores rank a customer who then ordered above one who did not, next to the day of the last order."""
    orders, start = _prepared(spark, root, day)
    way, shares = best_way(orders, start), pair_shares(_trials(scores(orders, start), day))
    share = lambda name: F.lit(shares.get(f"{name} {day}")).cast("double")
    return spark.range(1).select(F.lit(way).alias("way"), share(way).alias("share_of_pairs"), share(PLAIN).alias("plain_share"))
