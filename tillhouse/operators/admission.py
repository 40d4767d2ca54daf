"""Allocate stock to checkout requests in arrival order.

Lines for products with enough stock to cover total demand always pass. For the rest, a running sum does not
work: a rejected request leaves its stock available to later ones, and a multi-line request creates dependencies
between products. These lines are therefore range-partitioned into chunks of bounded size, which also splits
hot products, and the chunks are evaluated in parallel, each from an estimate of its opening stock.

Each evaluated chunk reports, per product, the units allocated and the opening stock bounds within which its
decisions stay valid. Propagating these summaries refines the estimates, and only stale chunks, whose new
estimate is out of bounds, are re-evaluated. Once none are stale, the result is identical to processing requests
sequentially. Each iteration finalizes at least one more chunk, and in practice a few iterations finalize all.

Finalized chunks are persisted and never re-evaluated. Lookahead is limited by a budget that is replenished as
chunks are finalized, so even if every request depends on the previous one, total work is linear in the log size.
"""

import logging
import math
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.labels import is_blank
from tillhouse.functions.numbers import sum_or_zero
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordering import RANGE, KeyRanges
from tillhouse.operators.requests import MALFORMED, request_lines
from tillhouse.runtime import materialize, materialize_with_metrics, scratch_folder

CONFIRMED = "confirmed"
UNKNOWN_PRODUCT = "unknown_product"
INSUFFICIENT_STOCK = "insufficient_stock"
BLANK_CONTACT = "blank_contact"

# Chunk size grows from the minimum to the maximum once there are enough chunks to keep a cluster busy.
MIN_LINES_PER_CHUNK = 2_000
MAX_LINES_PER_CHUNK = 200_000
_TARGET_CHUNK_COUNT = 32

# Lookahead budget, in chunk evaluations: the initial amount per chunk, and the amount added per finalized chunk.
_LOOKS_AT_FIRST = 6
_LOOKS_WHEN_SETTLED = 4

# Sentinel for unknown products and null stock: lower than any quantity, including negative ones.
_NO_STOCK = -(2**62)

log = logging.getLogger(__name__)


def admit_orders(
    requests: DataFrame,
    products: DataFrame,
    require_contact: bool = False,
    lines_per_stretch: int | None = None,
) -> DataFrame:
    """Add `outcome` and `failed_line` to parsed checkout requests, which must have distinct `seq`.

    Lines are validated in list order and the first failure determines the outcome. Each is checked independently
    against the stock before its request, so listing a product twice can oversell it. Rejected requests consume
    no stock. With `require_contact`, a blank name or email is rejected before any line is validated.
    """
    missing_contact = F.lit(require_contact) & (
        is_blank(F.col("customer_name")) | is_blank(F.col("customer_email"))
    )
    validation_error = F.when(~F.col("well_formed"), MALFORMED).when(
        missing_contact, BLANK_CONTACT
    )
    requests = materialize(requests.drop("body"))
    requested_lines = request_lines(requests.filter(validation_error.isNull())).drop(
        "unit_price"
    )
    lines, metrics = materialize_with_metrics(
        _oversubscribed_lines(requested_lines, products)
    )
    default_chunk_size = min(
        max(metrics["rows"] // _TARGET_CHUNK_COUNT, MIN_LINES_PER_CHUNK),
        MAX_LINES_PER_CHUNK,
    )
    chunks = KeyRanges(
        lines,
        ["seq"],
        metrics["rows"],
        math.ceil(metrics["rows"] / (lines_per_stretch or default_chunk_size)),
    )
    failures = _allocate_until_converged(chunks.assign(lines), chunks.count).filter(
        F.col("margin") < 0
    )
    reason = F.when(F.col("known"), INSUFFICIENT_STOCK).otherwise(UNKNOWN_PRODUCT)
    rejections = failures.select(
        "seq", reason.alias("outcome"), F.col("line_no").alias("failed_line")
    )
    outcome = F.coalesce(validation_error, "outcome", F.lit(CONFIRMED))
    return requests.join(rejections, "seq", "left").withColumn("outcome", outcome)


def _oversubscribed_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return lines for products whose stock cannot cover demand, with that stock as the initial `opening` estimate."""
    demand = lines.groupBy("product_id").agg(
        F.sum(F.greatest("quantity", F.lit(0))).alias("demand")
    )
    catalog = products.select(
        F.col("id").alias("product_id"), "stock", F.lit(True).alias("known")
    )
    oversubscribed = demand.join(catalog, "product_id", "left").filter(
        "stock IS NULL OR stock < demand"
    )
    stock = F.coalesce(F.col("stock").cast("bigint"), F.lit(_NO_STOCK))
    return lookup_join(lines, oversubscribed.drop("demand"), "product_id").withColumns(
        {"stock": stock, "opening": stock}
    )


def _allocate_until_converged(lines: DataFrame, num_chunks: int) -> DataFrame:
    """Re-evaluate chunks until each one's opening stock is consistent with the preceding chunks."""
    spark, chunk_id = lines.sparkSession, F.col(RANGE)
    allocations = _allocate_stock(lines, num_chunks)
    if num_chunks == 1:
        return allocations
    finalized_path = scratch_folder(spark, "settled")
    finalized = allocations.limit(0)
    start = 0
    end = num_chunks
    budget = _LOOKS_AT_FIRST * num_chunks
    while True:
        allocations = materialize(allocations)
        opening_stocks, metrics = materialize_with_metrics(
            _propagate_stock(
                _with_remaining_stock(finalized, _summarize_chunks(allocations))
            ),
            stale=F.collect_set(F.when(F.col("stale"), chunk_id)),
        )
        log.info(
            "%d of stretches %d to %d need another look",
            len(metrics["stale"]),
            start + 1,
            end,
        )
        next_start = min(metrics["stale"], default=end)
        if next_start == num_chunks:
            return finalized.unionByName(allocations)
        allocations.filter(chunk_id < next_start).write.mode("append").parquet(
            finalized_path
        )
        finalized = spark.read.schema(allocations.schema).parquet(finalized_path)

        budget += _LOOKS_WHEN_SETTLED * (next_start - start) - (end - start)
        next_end = min(next_start + max(budget // 2, 2), num_chunks)
        active = allocations.filter(chunk_id.between(next_start, next_end - 1))
        is_stale = chunk_id.isin(metrics["stale"])
        stale_lines = (
            active.filter(is_stale)
            .drop("opening")
            .join(opening_stocks, ["product_id", RANGE])
            .select(lines.columns)
        )
        new_lines = lines.filter(
            chunk_id.between(end, next_end - 1) & F.lit(end < next_end)
        )
        allocations = active.filter(~is_stale).unionByName(
            _allocate_stock(stale_lines.union(new_lines), num_chunks)
        )
        start, end = next_start, next_end


def _with_remaining_stock(finalized: DataFrame, summaries: DataFrame) -> DataFrame:
    """Subtract the units confirmed in finalized chunks from each summary's `stock`."""
    consumed = (
        finalized.filter("confirmed")
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("gone"))
    )
    return summaries.join(consumed, "product_id", "left").withColumn(
        "stock", F.col("stock") - F.zeroifnull("gone")
    )


def _allocate_stock(lines: DataFrame, num_chunks: int) -> DataFrame:
    """Allocate each chunk's `opening` stock to its requests in order, using one task per chunk.

    Adds `confirmed` and `margin` (stock minus quantity, null for lines after a request's first failure).
    """

    def allocate_chunk(chunk: pa.Table) -> pa.Table:
        chunk = chunk.sort_by([("seq", "ascending"), ("line_no", "ascending")])
        seqs, product_ids, quantities, opening_stocks = (
            chunk[name].to_numpy().tolist()
            for name in ("seq", "product_id", "quantity", "opening")
        )
        stock = dict(zip(product_ids, opening_stocks))
        margins = [None] * len(seqs)
        confirmed = [False] * len(seqs)
        for _, group in groupby(range(len(seqs)), seqs.__getitem__):
            indices = list(group)
            for i in indices:
                margins[i] = stock[product_ids[i]] - quantities[i]
                if margins[i] < 0:
                    break
            else:
                for i in indices:
                    stock[product_ids[i]] -= quantities[i]
                    confirmed[i] = True
        chunk = chunk.append_column("margin", pa.array(margins, pa.int64()))
        return chunk.append_column("confirmed", pa.array(confirmed, pa.bool_()))

    schema = lines.schema.toNullable().add("margin", "long").add("confirmed", "boolean")
    return (
        lines.repartitionById(num_chunks, F.col(RANGE))
        .groupBy(RANGE)
        .applyInArrow(allocate_chunk, schema)
    )


def _summarize_chunks(allocations: DataFrame) -> DataFrame:
    """Aggregate units allocated, units rejected and valid opening stock bounds per product and chunk."""
    margin = F.col("margin")
    quantity = F.col("quantity")
    required_opening = F.col("opening") - margin
    return allocations.groupBy("product_id", RANGE, "stock", "opening").agg(
        sum_or_zero(F.when(F.col("confirmed"), quantity)).alias("taken"),
        sum_or_zero(F.when((margin < 0) & (quantity > 0), quantity)).alias("refused"),
        (F.bool_or(margin >= 0) & F.bool_or(margin < 0))
        .eqNullSafe(True)
        .alias("ran_out"),
        F.max(F.when(margin >= 0, required_opening).otherwise(_NO_STOCK)).alias(
            "lowest"
        ),
        F.min(F.when(margin < 0, required_opening - 1).otherwise(-_NO_STOCK)).alias(
            "highest"
        ),
    )


def _propagate_stock(summaries: DataFrame) -> DataFrame:
    """Propagate each product's stock through its chunks, marking those with out-of-bounds opening stock as stale.

    A stale chunk is assumed to sell as much as possible and, if the product ran out in it, to keep its previous
    closing stock. These assumptions only affect the next estimate.
    """
    input_columns = (
        "product_id",
        "stock",
        "opening",
        "taken",
        "refused",
        "ran_out",
        "lowest",
        "highest",
    )
    output_columns = ["product_id", RANGE, "opening", "stale"]

    def propagate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_product_id = stock = None
        for batch in batches:
            opening_stocks, stale = [], []
            rows = zip(
                *(
                    batch[name].to_numpy(zero_copy_only=False).tolist()
                    for name in input_columns
                )
            )
            for (
                product_id,
                initial_stock,
                estimate,
                allocated,
                rejected,
                ran_out,
                lower_bound,
                upper_bound,
            ) in rows:
                if product_id != current_product_id:
                    current_product_id = product_id
                    stock = initial_stock
                opening_stocks.append(stock)
                stale.append(not lower_bound <= stock <= upper_bound)
                if stale[-1]:
                    stock = max(
                        stock - allocated - rejected,
                        estimate - allocated if ran_out else min(stock, 0),
                    )
                else:
                    stock -= allocated
            keys = batch.select(output_columns[:2]).columns
            yield pa.record_batch(
                [
                    *keys,
                    pa.array(opening_stocks, pa.int64()),
                    pa.array(stale, pa.bool_()),
                ],
                output_columns,
            )

    sorted_summaries = summaries.repartition("product_id").sortWithinPartitions(
        "product_id", RANGE
    )
    return sorted_summaries.mapInArrow(
        propagate_partition,
        f"product_id bigint, {RANGE} int, opening bigint, stale boolean",
    )
