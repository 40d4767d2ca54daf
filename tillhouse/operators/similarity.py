"""Cosine similarity between products, each represented as a vector of quantities purchased per customer.

A customer with m products generates m * (m - 1) / 2 pairs, and a showroom account buys nearly the whole
catalog. Similarities are therefore stored in factored form, as quantities and norms, and pairs are scored
on demand. No customer is excluded from any score.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import sum_or_zero
from tillhouse.operators.joins import lookup_join
from tillhouse.runtime import materialize

# Baskets with more products than this are large. Generating all their pairs uses a self-join in tiles of this size.
TILE_SIZE = 128

PAIR = ["product_id", "other_product_id"]


def customer_product_matrix(fact_order_items: DataFrame) -> DataFrame:
    """Return the sparse matrix of quantities purchased per customer and product. Missing entries mean 0."""
    return fact_order_items.groupBy("customer_id", "product_id").agg(
        sum_or_zero("quantity").alias("quantity")
    )


def pivot_matrix(matrix: DataFrame, product_ids: Sequence[int]) -> DataFrame:
    """Pivot the matrix to one row per customer and one column per product, for a short list of products."""
    return (
        matrix.groupBy("customer_id")
        .pivot("product_id", list(product_ids))
        .sum("quantity")
        .fillna(0)
    )


def item_similarity(matrix: DataFrame) -> DataFrame:
    """Return every product pair with a non-zero score, lower id first, and its shared customer count."""
    similarities = ProductSimilarities.of(matrix)
    pairs = join_pair_products(
        aggregate_pairs(similarities.entries).filter("dot != 0"), similarities.products
    )
    return pairs.select(*PAIR, "shared_customers", cosine_similarity(F.col("dot")))


@dataclass(frozen=True)
class ProductSimilarities:
    """All product similarities in a factored form that is no larger than the sales data.

    `products` holds each sold product's squared norm, its number of buyers and whether any returned it.
    `entries` holds the non-zero quantities per customer and product.
    """

    products: DataFrame
    entries: DataFrame

    @classmethod
    def of(cls, matrix: DataFrame) -> "ProductSimilarities":
        """Build from `customer_product_matrix`. Sums use doubles, which are exact up to 2 ** 53 and avoid overflow."""
        quantity = F.col("quantity")
        sales = materialize(matrix.withColumn("quantity", quantity.cast("double")))
        products = sales.groupBy("product_id").agg(
            F.sum(quantity * quantity).alias("norm2"),
            F.count_if(quantity != 0).alias("buyers"),
            F.bool_or(quantity < 0).alias("has_returns"),
        )
        return cls(materialize(products), sales.filter(quantity != 0))

    def scores(self, candidate_pairs: DataFrame) -> DataFrame:
        """Score each distinct pair of sold products in `candidate_pairs`, lower id first."""
        return self.by_basket_size().scores(candidate_pairs)

    def by_basket_size(self) -> "Baskets":
        """Split the entries by basket size for scoring. Reuse the result to score several sets of pairs."""
        entries = self.entries.select("customer_id", "product_id", "quantity")
        large_customers = materialize(large_baskets(entries))
        small_entries = lookup_join(
            entries, large_customers, "customer_id", "left_anti"
        )
        small_entries = small_entries.repartition(
            _explicit_partition_count(entries), "customer_id"
        )
        others = small_entries.toDF("customer_id", PAIR[1], "too").hint("merge")
        small_pairs = small_entries.join(others, "customer_id").filter(
            "product_id < other_product_id"
        )
        large_entries = lookup_join(
            entries, large_customers, "customer_id", "left_semi"
        )
        return Baskets(
            self.products,
            materialize(_dot_products(small_pairs)),
            materialize(large_entries),
        )

    def weighted(self, entries: DataFrame) -> DataFrame:
        """Add the product columns and `weight` (quantity divided by the product's norm) to a subset of the entries."""
        return lookup_join(entries, self.products, "product_id").withColumn(
            "weight", F.col("quantity") / F.sqrt("norm2")
        )


@dataclass(frozen=True)
class Baskets:
    """Precomputed dot products for small baskets (fewer than `TILE_SIZE` / 2 per entry) and entries for large ones.

    Scanning a product's buyers for each of its pairs would be quadratic in its sales. With this split, only
    the few buyers with large baskets are scanned.
    """

    products: DataFrame
    small_dots: DataFrame
    large_entries: DataFrame

    def scores(self, candidate_pairs: DataFrame) -> DataFrame:
        """Score each distinct pair of sold products in `candidate_pairs`, lower id first."""
        pairs = materialize(
            canonicalize_pairs(candidate_pairs)
            .distinct()
            .join(self.small_dots, PAIR, "left")
        )
        dots = pairs.join(
            self._large_dots(pairs.select(PAIR)).toDF(*PAIR, "large_dot"), PAIR, "left"
        )
        dots = dots.select(
            *PAIR, (F.zeroifnull("dot") + F.zeroifnull("large_dot")).alias("dot")
        )
        return join_pair_products(dots, self.products).select(
            *PAIR, cosine_similarity(F.col("dot"))
        )

    def _large_dots(self, pairs: DataFrame) -> DataFrame:
        """Compute dot products over large baskets, joining the rarer product first to limit fan-out on best sellers."""
        entries = self.large_entries
        pairs = join_pair_products(
            pairs, entries.groupBy("product_id").agg(F.count("*").alias("buyers"))
        )
        first_is_rarer = F.col("buyers") <= F.col("other_buyers")
        rare_id, frequent_id = (
            F.when(first_is_rarer, F.col(a)).otherwise(F.col(b))
            for a, b in (PAIR, PAIR[::-1])
        )
        pairs = pairs.select(
            *PAIR, rare_id.alias("rarer"), frequent_id.alias("commoner")
        )
        rare_entries = lookup_join(
            pairs, entries.toDF("customer_id", "rarer", "quantity"), "rarer"
        )
        matched = lookup_join(
            rare_entries,
            entries.toDF("customer_id", "commoner", "too"),
            ["customer_id", "commoner"],
        )
        return materialize(_dot_products(matched))


def aggregate_pairs(entries: DataFrame) -> DataFrame:
    """Compute each pair's dot product and shared customer count. Large baskets are tiled to spread them over tasks."""
    # Materialize so the size is known when the joins are planned; a small result then avoids shuffling the entries.
    large_customers = materialize(large_baskets(entries))
    small_pairs = _basket_pairs(
        lookup_join(entries, large_customers, "customer_id", "left_anti")
    )
    large_pairs = _tile_pairs(lookup_join(entries, large_customers, "customer_id"))
    return (
        canonicalize_pairs(
            small_pairs.unionByName(large_pairs), "quantity", "other_quantity"
        )
        .groupBy(*PAIR)
        .agg(
            F.count("*").alias("shared_customers"),
            F.sum(F.col("quantity") * F.col("other_quantity")).alias("dot"),
        )
    )


def join_pair_products(pairs: DataFrame, products: DataFrame) -> DataFrame:
    """Add the columns of `products` for both sides of each pair, prefixing the second side with `other_`."""
    others = products.toDF(*[f"other_{name}" for name in products.columns])
    return lookup_join(
        lookup_join(pairs, products, "product_id"), others, "other_product_id"
    )


def cosine_similarity(dot: Column) -> Column:
    """Return the cosine similarity of a pair from `join_pair_products`.

    A single division of two integer values comes first, so mathematically equal scores are identical doubles
    as long as the product of the squared norms is below 2 ** 53.
    """
    squared = F.try_divide(dot * dot, F.col("norm2") * F.col("other_norm2"))
    return (
        F.when(dot == 0, 0.0)
        .otherwise(F.signum(dot) * F.sqrt(squared))
        .alias("similarity_score")
    )


def canonicalize_pairs(pairs: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Drop self-pairs and put the lower product id first, keeping `passthrough_cols`."""
    non_self_pairs = pairs.filter("product_id != other_product_id")
    return non_self_pairs.select(
        F.least(*PAIR).alias(PAIR[0]),
        F.greatest(*PAIR).alias(PAIR[1]),
        *passthrough_cols,
    )


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Return each pair in both directions."""
    swapped = F.struct(F.col(PAIR[1]).alias(PAIR[0]), F.col(PAIR[0]).alias(PAIR[1]))
    return pairs.select(
        F.inline(F.array(F.struct(*PAIR), swapped)), *pairs.drop(*PAIR).columns
    )


def large_baskets(entries: DataFrame) -> DataFrame:
    """Return the customers with more than `TILE_SIZE` products, with the product count as `size`."""
    return (
        entries.groupBy("customer_id")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > TILE_SIZE)
    )


def _basket_pairs(entries: DataFrame) -> DataFrame:
    """Self-join the entries to list each product pair once per customer. Both sides reuse the same shuffle."""
    baskets = entries.select("customer_id", "product_id", "quantity")
    baskets = baskets.repartition(_explicit_partition_count(entries), "customer_id")
    others = baskets.toDF("customer_id", "other_product_id", "other_quantity").hint(
        "merge"
    )
    pairs = baskets.join(others, "customer_id").filter("product_id < other_product_id")
    return pairs.select(*PAIR, "quantity", "other_quantity")


def _tile_pairs(entries: DataFrame) -> DataFrame:
    """Compute `_basket_pairs` in tiles for large baskets. Needs the basket `size`; either id may come first."""
    num_tiles = F.ceil(F.col("size") / TILE_SIZE)
    tiled = entries.withColumns(
        {
            "tile": F.pmod(F.xxhash64("product_id"), num_tiles),
            "last_tile": num_tiles - 1,
        }
    )
    left = tiled.withColumn("other_tile", F.explode(F.sequence("tile", "last_tile")))
    right = tiled.select(
        "customer_id",
        F.col("tile").alias("other_tile"),
        F.col("product_id").alias("other_product_id"),
        F.col("quantity").alias("other_quantity"),
    ).withColumn("tile", F.explode(F.sequence(F.lit(0), "other_tile")))
    join_keys = ["customer_id", "tile", "other_tile"]
    return (
        left.repartition(_explicit_partition_count(entries), *join_keys)
        .join(right.hint("merge"), join_keys)
        .filter("tile < other_tile OR product_id < other_product_id")
        .select(*PAIR, "quantity", "other_quantity")
    )


def _dot_products(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(*PAIR).agg(
        F.sum(F.col("quantity") * F.col("too")).alias("dot")
    )


def _explicit_partition_count(df: DataFrame) -> int:
    """Return the configured shuffle partition count.

    Passing it explicitly stops AQE from coalescing partitions whose input is small but whose output is large.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
