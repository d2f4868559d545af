"""What customers do in the shop: the way to a purchase, and products bought by the same people."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionlake.operators.cleaning import PURCHASE

VISIT = ["session_id", "user_id", "category_id"]


def category_funnel(clean: DataFrame) -> DataFrame:
    """Per category, the visits that viewed, then put into the cart, then bought.

    A visit is a session's and user's rows in a category. Each step must come at
    or after the first time of the one before. Visits are told apart by their
    first view, last cart and last purchase, which aggregate before the shuffle;
    only visits that also bought something look at their single carts again, as
    the first cart after the view decides.
    """

    def time_of(event_type: str) -> Column:
        return F.when(F.col("event_type") == event_type, F.col("event_time"))

    visits = clean.groupBy(*VISIT).agg(
        F.min("category_code").alias("category_code"),
        F.min(time_of("view")).alias("first_view"),
        F.max(time_of("cart")).alias("last_cart"),
        F.max(time_of(PURCHASE)).alias("last_purchase"),
    )
    carts = clean.where("event_type = 'cart'").select(*VISIT, F.col("event_time").alias("carted_at")).distinct()
    ending = visits.where("last_purchase >= first_view").select(*VISIT, "first_view", "last_purchase")
    in_order = carts.join(ending, VISIT).where("carted_at between first_view and last_purchase")
    bought = in_order.groupBy("category_id").agg(F.count_distinct("session_id", "user_id").alias("bought"))
    reached = visits.groupBy("category_id").agg(
        F.min("category_code").alias("category_code"),
        F.count("first_view").alias("viewed"),
        F.count_if(F.coalesce(F.col("last_cart") >= F.col("first_view"), F.lit(False))).alias("carted"),
    )
    counted = reached.where("viewed > 0").join(bought, "category_id", "left")
    return counted.withColumn("bought", F.coalesce("bought", F.lit(0)))


PRODUCTS_AT_ONCE = 200


def bought_together(clean: DataFrame, k: int = 10, products_at_once: int = PRODUCTS_AT_ONCE) -> DataFrame:
    """For each product, the ``k`` others that most of the same users bought.

    Ties go to the smaller product id. A user who bought many products is dealt
    out: their products are cut into parts, and each pair of parts is a group of
    its own in the join, so no task meets more than ``products_at_once`` products
    of a user on either side.
    """
    bought = clean.where((F.col("event_type") == PURCHASE) & F.col("product_id").isNotNull()).select("user_id", "product_id").distinct()
    sizes = bought.groupBy("user_id").agg(F.ceil(F.count("*") / products_at_once).cast("int").alias("parts")).where("parts > 1")
    dealt = bought.join(sizes, "user_id", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("product_id"), F.col("parts")).cast("int"))
    others = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    left = dealt.select("user_id", F.col("part").alias("left_part"), others.alias("right_part"), F.col("product_id").alias("a"))
    right = dealt.select("user_id", others.alias("left_part"), F.col("part").alias("right_part"), F.col("product_id").alias("b"))
    pairs = left.join(right, ["user_id", "left_part", "right_part"]).where("a < b").groupBy("a", "b").agg(F.count("*").alias("users"))
    named = ["product_id", "other_product_id", "users"]
    both = pairs.toDF(*named).union(pairs.select("b", "a", "users"))
    order = Window.partitionBy("product_id").orderBy(F.desc("users"), "other_product_id")
    return both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
