"""Product recommendations that combine market basket association rules with popularity."""

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    desc,
    explode,
    inline,
    isnull,
    least,
    lit,
    sequence,
    struct,
    zeroifnull,
)

from salesmart.analytics.baskets import Baskets, find_frequent_pairs
from salesmart.operators.joins import salted_join
from salesmart.operators.ordering import first_n_per_key, add_surrogate_keys
from salesmart.session import fixed_partition_count
from salesmart.sources.scratch import materialize

# Added to the antecedent's order count to down-weight rules based on few orders.
_SHRINKAGE_ORDERS = 10
# Weight of overall popularity in the score, relative to customer affinity.
_POPULARITY_WEIGHT = 0.5
_RANKS_PER_ROW = 1024
# Aggregating and ranking this many candidates uses about 200 MB per task.
CANDIDATES_PER_TASK = 500_000


def mine_association_rules(
    baskets: Baskets, min_orders: int, min_confidence: float
) -> DataFrame:
    """Return weighted ``bought -> product_id`` rules meeting the minimum support and confidence."""
    directions = [
        struct(
            col(f"product_{antecedent}").alias("bought"),
            col(f"orders_{antecedent}").alias("base"),
            col(f"product_{consequent}").alias("product_id"),
        )
        for antecedent, consequent in ("ab", "ba")
    ]
    pair_orders = col("orders_both")
    antecedent_orders = col("base")
    return (
        find_frequent_pairs(baskets, min_orders)
        .select(inline(array(*directions)), pair_orders)
        .filter(pair_orders >= antecedent_orders * min_confidence)
        .select(
            "bought",
            "product_id",
            (pair_orders / (antecedent_orders + _SHRINKAGE_ORDERS)).alias("weight"),
        )
    )


def _estimate_scoring_partitions(
    customers: DataFrame, products: DataFrame, rules: DataFrame, n: int
) -> int:
    """Estimate the partitions needed for rule-based, popular and already purchased candidates."""
    rule_buyers = rules.join(
        products.select(col("product_id").alias("bought"), "buyers"), "bought"
    )
    row_counts = (
        rule_buyers.select("buyers")
        .union(customers.select(2 * col("owned") + n))
        .toDF("rows")
    )
    (num_candidates,) = row_counts.agg(zeroifnull(F.sum("rows"))).first()
    return max(
        fixed_partition_count(rules.sparkSession),
        math.ceil(num_candidates / CANDIDATES_PER_TASK),
    )


def _select_popular_candidates(
    customers: DataFrame, products: DataFrame, n: int, tasks: int
) -> DataFrame:
    """Select the ``owned + n`` most popular products per customer, enough for ``n`` new ones.

    A less popular product cannot score higher without a rule, so the ranking stays exact. Ranks for
    a customer who has bought much of the catalogue are generated across many tasks to avoid skew.
    The partition count is explicit because Spark would base it on the small input rather than on
    the exploded output.
    """
    start_rank = col("first")
    max_rank = col("owned") + n
    ranks = sequence(start_rank, least(start_rank + _RANKS_PER_ROW - 1, max_rank))
    customer_ranks = (
        customers.withColumn(
            "first", explode(sequence(lit(1), max_rank, lit(_RANKS_PER_ROW)))
        )
        .repartition(tasks, "customer_id", start_rank)
        .select("customer_id", explode(ranks).alias("rank"))
    )
    return salted_join(
        customer_ranks, products.select("rank", "product_id", "sold"), "rank"
    ).drop("rank")


def product_recommendations(
    lines: DataFrame,
    cutoff: date,
    n: int = 5,
    min_orders: int = 3,
    min_confidence: float = 0.05,
) -> DataFrame:
    """Recommend the top ``n`` products not yet purchased by each customer known at ``cutoff``."""
    key_cols = ["customer_id", "product_id"]
    history = lines.dropna(subset=key_cols).filter(col("order_date") < cutoff)
    purchases = materialize(
        history.groupBy(*key_cols).agg(count_distinct("row_id").alias("lines"))
    )
    customer_aggs = [count("*").alias("owned"), F.sum("lines").alias("activity")]
    customers = materialize(purchases.groupBy("customer_id").agg(*customer_aggs))
    product_stats = purchases.groupBy("product_id").agg(
        count("*").alias("buyers"), F.sum("lines").alias("sold")
    )
    products = materialize(
        add_surrogate_keys(product_stats, "rank", [desc("sold"), "product_id"])
    )
    rules = materialize(
        mine_association_rules(Baskets.of(history), min_orders, min_confidence)
    )
    num_partitions = _estimate_scoring_partitions(customers, products, rules, n)

    purchase_share = col("lines") / col("activity")
    rule_candidates = (
        purchases.join(customers, "customer_id")
        .withColumnRenamed("product_id", "bought")
        .join(rules.join(products, "product_id"), "bought")
        .select(*key_cols, "sold", (purchase_share * col("weight")).alias("affinity"))
    )
    popular_candidates = _select_popular_candidates(
        customers, products, n, num_partitions
    )
    popularity = col("sold") / products.agg(F.sum("sold")).scalar()
    score = zeroifnull("affinity") + _POPULARITY_WEIGHT * popularity
    # Repartition before aggregating so that no task has to hold all the candidates it generates.
    # Carry ``sold`` on each candidate, as joining it later would be skewed by best sellers.
    scored = (
        rule_candidates.unionByName(popular_candidates, allowMissingColumns=True)
        .unionByName(
            purchases.select(*key_cols, lit(True).alias("has")),
            allowMissingColumns=True,
        )
        .repartition(num_partitions, *key_cols)
        .groupBy(*key_cols)
        .agg(F.sum("affinity"), F.max("sold"), bool_or("has"))
        .toDF(*key_cols, "affinity", "sold", "has")
        .filter(isnull("has"))
        .select(*key_cols, score.cast("float").alias("score"))
    )
    top_n = first_n_per_key(scored, ["customer_id"], [desc("score"), "product_id"], n)
    return top_n.select("customer_id", "position", "product_id")
