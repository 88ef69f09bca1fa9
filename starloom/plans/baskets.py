"""Which products customers buy together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from starloom.operators.joins import spread
from starloom.session import ensure_checkpoint_dir
from starloom.sources import read_table

#: Products of one order that are paired with as many others in one go.
BLOCK = 500


def order_sizes(baskets: DataFrame) -> Row:
    """How many orders there are, how many products the largest has, and how many rows ``baskets`` has."""
    products = F.count("*").alias("products")
    return (baskets.groupBy("order_id").agg(products)
            .agg(F.count("order_id").alias("orders"), F.coalesce(F.max("products"), F.lit(0)).alias("largest"),
                 F.coalesce(F.sum("products"), F.lit(0)).alias("rows")).first())


def _pairs(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Every two products that meet in ``keys``, the smaller one first."""
    others = right.select(*keys, F.col("product_id").alias("other_product_id"))
    return left.join(others, list(keys)).where("product_id < other_product_id").select("product_id", "other_product_id")


def _pairs_of_orders(baskets: DataFrame) -> DataFrame:
    """The pairs of orders of a bounded number of products, each order gathered in one row."""
    orders = baskets.where("order_id IS NOT NULL").groupBy("order_id").agg(F.collect_list("product_id").alias("products"))
    return (orders.select("products", F.explode("products").alias("product_id"))
            .select("product_id", F.explode("products").alias("other_product_id")).where("product_id < other_product_id"))


def _pairs_in_blocks(baskets: DataFrame, large: DataFrame, rows: int) -> DataFrame:
    """The pairs of the orders in ``large``, whose products are dealt out to their number of blocks."""
    dealt = (baskets.join(large, "order_id").withColumn("own", F.pmod(F.xxhash64("product_id"), "blocks"))
             .withColumn("met", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))))
    left = dealt.select("order_id", F.col("own").alias("x"), F.col("met").alias("y"), "product_id")
    right = dealt.select("order_id", F.col("met").alias("x"), F.col("own").alias("y"), "product_id")
    return _pairs(spread(left, rows, "order_id", "x", "y"), right, "order_id", "x", "y")


def orders_together(baskets: DataFrame, block: int = BLOCK, sizes: Row | None = None) -> DataFrame:
    """(product_id, other_product_id, orders_together) for every ordered pair of products in a common order.

    ``baskets`` has distinct (order_id, product_id) rows, ``sizes`` is their
    :func:`order_sizes` if known.  Products are moved to their order once and
    paired there.  Those of an order of more than ``block`` are dealt out to
    blocks of about that size, and every two blocks meet in a group of their
    own, so an order of very many products is paired by many tasks.  Pairs are
    counted before they are shuffled, by tasks that get a bounded number of
    products each.
    """
    sizes = order_sizes(baskets) if sizes is None else sizes
    by_order = spread(baskets, sizes.rows, "order_id")
    if sizes.largest <= block:
        found = _pairs_of_orders(by_order)
    else:
        large = (baskets.groupBy("order_id").agg(F.ceil(F.count("*") / block).alias("blocks"))
                 .where("blocks > 1").checkpoint())
        small = by_order.join(large, "order_id", "left_anti")
        found = _pairs_of_orders(small).unionByName(_pairs_in_blocks(baskets, large, sizes.rows))
    pairs = found.groupBy("product_id", "other_product_id").agg(F.count("*").alias("orders_together"))
    return pairs.unionByName(pairs.select(F.col("other_product_id").alias("product_id"),
                                          F.col("product_id").alias("other_product_id"), "orders_together"))


def bought_together(lines: DataFrame, products: DataFrame, most: int = 10) -> DataFrame:
    """The ``most`` products that share the most orders with each product, the first at position 1.

    Ties go to the smaller product.  ``share`` is the part of the product's
    orders that hold the other one too, ``lift`` how many times that exceeds
    the other product's part of all orders.
    """
    known = lines.select("order_id", "product_id").join(products.select("product_id"), "product_id", "left_semi")
    baskets = spread(known, lines.count(), "order_id", "product_id").distinct().checkpoint()
    sizes = order_sizes(baskets)
    counts = baskets.groupBy("product_id").agg(F.count("*").alias("orders"))
    best = Window.partitionBy("product_id").orderBy(F.desc("orders_together"), "other_product_id")
    top = orders_together(baskets, sizes=sizes).withColumn("position", F.row_number().over(best)).where(F.col("position") <= most)
    others = counts.select(F.col("product_id").alias("other_product_id"), F.col("orders").alias("other_orders"))
    share = F.col("orders_together") / F.col("orders")
    return (top.join(counts, "product_id").join(others, "other_product_id")
            .select("product_id", "position", "other_product_id", "orders_together", share.alias("share"),
                    (share / (F.col("other_orders") / F.lit(sizes.orders))).alias("lift")))


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """For every product, the ten others most often found in the same order."""
    ensure_checkpoint_dir(spark)
    return bought_together(read_table(spark, root, "order_lines"), read_table(spark, root, "products"))
