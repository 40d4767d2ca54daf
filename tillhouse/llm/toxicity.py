"""Linear toxicity classifier on character n-grams scaled by naive Bayes log-count ratios (Wang and Manning, 2012).

Each feature is an n-gram's length-normalized frequency times the log ratio of its frequency in toxic versus
clean texts. Using frequency rather than presence prevents a single word from flagging a long clean text.
Spark counts n-grams over all distinct labelled texts, then logistic regression fits a weight for each
discriminative n-gram. Duplicates add no evidence, so each group of them has about the weight of one text.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    split_batches_by_size,
    combine_hashes,
    flatten_lists,
    hash_words,
)
from tillhouse.llm.frames import (
    Workspace,
    broadcast_if_small,
    deduplicate_by_key,
    repartition_if_needed,
    prepare_texts,
)
from tillhouse.llm.tokenizing import to_python_strings
from tillhouse.operators.joins import lookup_join

NGRAM_LENGTHS = (3, 4, 5)
HASH_BITS = 22

# Frequencies are per 1,000 characters. Pad the text length by this much to avoid extreme values for short texts.
_PADDING_CHARACTERS = 600

# An n-gram is discriminative if its absolute log-count ratio and G statistic (p < 0.001) reach these thresholds.
_MIN_LOG_RATIO = 1.0
_MIN_CHI_SQUARED = 10.83

# Near-duplicates are detected with bottom-k MinHash sketches of word shingles.
_SHINGLE_WORDS = 5
_SKETCH_SIZE = 32
_SKETCH_BATCH_BYTES = 1 << 21

# Example weights are quantized to multiples of this, so their floating-point sum does not depend on order.
_WEIGHT_STEP = 2.0**-20

# Fit on the driver for up to _LOCAL_VALUES sparse values; above that, process blocks on the executors.
_LOCAL_VALUES = 5_000_000
_BLOCK_VALUES = 1_000_000

_NEWTON_STEPS = 50
_GRADIENT_STEPS = 40


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: discriminative n-gram buckets, their weights times log-count ratios, and the intercept."""

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Return doc_id, score (toxicity probability) and predicted (1 if score >= 0.5, else 0) per document.

        A null or empty text is scored on the intercept alone. Rows with a null doc_id are dropped and the
        rest are deduplicated by doc_id.
        """

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            bucket_weights = np.zeros(1 << HASH_BITS, np.float32)
            bucket_weights[self.buckets] = self.weights
            for batch in batches:
                weighted_sums = [
                    bucket_weights[_hash_ngrams(text)].sum(dtype=float)
                    * _length_norm_factor(text)
                    for text in to_python_strings(batch["text"])
                ]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "score": _sigmoid(np.array(weighted_sums) + self.intercept),
                    }
                )

        scored = repartition_if_needed(prepare_texts(docs)).mapInArrow(
            score_batches, "doc_id bigint, score double"
        )
        return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 20_000,
    penalty: float = 3.0,
) -> ToxicityModel:
    """Train on the documents labelled 0 or 1 in `labels` (doc_id, toxic); other labels are ignored.

    Within each class, exact duplicates are removed and near-duplicates share the weight of one text. Log-count
    ratios are computed over all distinct texts, and every discriminative n-gram is kept. Weights are fitted on
    a deterministic random sample of at most `max_examples` texts, with an L2 `penalty`. A document with
    conflicting labels is treated as toxic. If either class is missing, the model predicts the smoothed
    fraction of toxic texts, which is 1/3 when there are no labels.
    """
    valid_labels = labels.where(F.col("toxic").cast("int").isin(0, 1))
    valid_labels = deduplicate_by_key(
        valid_labels.select(F.col("doc_id").cast("bigint"), F.col("toxic").cast("int")),
        "doc_id",
    )
    texts = prepare_texts(docs)
    with Workspace(docs.sparkSession) as workspace:
        valid_labels = workspace.store(valid_labels.join(texts, "doc_id", "left_semi"))
        distinct_docs = _deduplicate_texts(
            repartition_if_needed(texts).join(
                broadcast_if_small(valid_labels), "doc_id"
            ),
            workspace,
        )
        buckets, log_ratios = _select_discriminative_ngrams(
            repartition_if_needed(texts).join(
                broadcast_if_small(distinct_docs), "doc_id"
            ),
            workspace,
        )
        sample = _sample_texts(distinct_docs, max_examples, workspace)
        class_totals = dict(
            sample.groupBy("toxic").agg(F.sum(_example_weight())).collect()
        )
        if not len(buckets) or len(class_totals) < 2:
            return ToxicityModel(
                buckets,
                0 * log_ratios,
                float(
                    np.log(
                        (class_totals.get(1, 0) + 0.5) / (class_totals.get(0, 0) + 1)
                    )
                ),
            )
        examples = workspace.store(
            _build_features(
                repartition_if_needed(texts).join(broadcast_if_small(sample), "doc_id"),
                buckets,
                log_ratios,
            )
        )
        with _block_aggregator(examples) as aggregate:
            weights, intercept = _fit_logistic_regression(
                aggregate, len(buckets), penalty
            )
    return ToxicityModel(buckets, weights * log_ratios, intercept)


def _deduplicate_texts(labelled_docs: DataFrame, workspace: Workspace) -> DataFrame:
    """Return (doc_id, toxic, copies), keeping the lowest doc_id for each distinct text and label.

    `copies` estimates the size of the document's near-duplicate group: two thirds of the shingles in its sketch
    appear in the sketches of at least that many distinct texts of the same class.
    """

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "text", _SKETCH_BATCH_BYTES):
            word_hashes, offsets = hash_words(batch["text"])
            sketches = [
                _build_sketch(word_hashes[start:end])
                for start, end in zip(offsets, offsets[1:])
            ]
            yield batch.drop_columns("text").append_column(
                "sketch", pa.array(sketches, pa.list_(pa.int64()))
            )

    hashed_docs = labelled_docs.select(
        "doc_id", "toxic", F.unhex(F.sha2("text", 256)).alias("digest"), "text"
    )
    sketched_docs = hashed_docs.mapInArrow(
        sketch_batches, "doc_id bigint, toxic int, digest binary, sketch array<bigint>"
    )
    distinct_docs = sketched_docs.groupBy("digest", "toxic").agg(
        F.min("doc_id").alias("doc_id"), F.first("sketch").alias("sketch")
    )
    distinct_docs = workspace.store_hashes(distinct_docs.drop("digest"))
    postings = distinct_docs.select(
        "doc_id",
        "toxic",
        F.size("sketch").alias("size"),
        F.explode("sketch").alias("shingle"),
    )
    postings = postings.select(
        "doc_id", "size", F.xxhash64("shingle", "toxic").alias("key")
    )
    shared_shingles = postings.groupBy("key").count().where("count > 1")
    group_size = F.try_element_at(
        F.sort_array(F.collect_list("count"), False),
        F.ceil(2 * F.max("size") / 3).cast("int"),
    )
    duplicate_counts = (
        lookup_join(postings, shared_shingles, "key")
        .groupBy("doc_id")
        .agg(group_size.alias("copies"))
    )
    return workspace.store(
        distinct_docs.drop("sketch")
        .join(duplicate_counts, "doc_id", "left")
        .fillna({"copies": 1})
    )


def _build_sketch(word_hashes: np.ndarray) -> np.ndarray:
    """Return the bottom-k sketch of a text's shingle hashes, which is empty if the text is shorter than a shingle."""
    shingles = word_hashes
    for offset in range(1, _SHINGLE_WORDS):
        shingles = combine_hashes(shingles[:-1], word_hashes[offset:])
    return np.unique(shingles)[:_SKETCH_SIZE].astype(np.int64)


def _example_weight() -> Column:
    return (F.ceil(1 / _WEIGHT_STEP / F.col("copies")) * _WEIGHT_STEP).alias("weight")


def _sample_texts(
    distinct_docs: DataFrame, max_examples: int, workspace: Workspace
) -> DataFrame:
    """Sample at most `max_examples` texts.

    A near-duplicate group is as likely to be sampled as a single text, so it cannot dominate the sample.
    """
    rank = (F.xxhash64("doc_id") / 2.0**64 + 0.5) * F.col("copies")
    sample = workspace.store(distinct_docs.orderBy(rank, "doc_id").limit(max_examples))
    if distinct_docs.count() <= max_examples:
        return sample
    # A large group contributes about max_rank texts to the sample, so split its weight among that many.
    max_rank = max(sample.agg(F.max(rank)).first()[0] or 1.0, 1.0)
    return sample.withColumn("copies", F.least("copies", F.lit(max_rank)))


def _hash_ngrams(text: str) -> np.ndarray:
    """Return the hash bucket of each n-gram after lowercasing the text and padding both ends with a space."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4").astype(
        np.uint64
    )
    hashes = np.zeros(len(code_points) + 1, np.uint64)
    ngram_hashes = []
    for length in range(1, max(NGRAM_LENGTHS) + 1):
        hashes = (hashes[:-1] + code_points[length - 1 :]) * GOLDEN_RATIO_64
        if length in NGRAM_LENGTHS:
            ngram_hashes.append(hashes)
    return (np.concatenate(ngram_hashes) >> np.uint64(64 - HASH_BITS)).view(np.int64)


def _length_norm_factor(text: str) -> float:
    return 1000 / (len(text) + _PADDING_CHARACTERS)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _select_discriminative_ngrams(
    labelled_docs: DataFrame, workspace: Workspace
) -> tuple[np.ndarray, np.ndarray]:
    """Return all buckets whose counts differ significantly between classes, and their log-count ratios."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        clean_counts, toxic_counts = counts_by_label = np.zeros((2, 1 << HASH_BITS))
        for batch in batches:
            labels = batch["toxic"].to_pylist()
            weights = batch["weight"].to_pylist()
            for text, label, weight in zip(
                to_python_strings(batch["text"]), labels, weights
            ):
                np.add.at(counts_by_label[label], _hash_ngrams(text), weight)
        nonzero_buckets = np.flatnonzero(counts_by_label.any(axis=0))
        yield pa.record_batch(
            {
                "bucket": nonzero_buckets,
                "clean": clean_counts[nonzero_buckets],
                "toxic": toxic_counts[nonzero_buckets],
            }
        )

    classes = ("clean", "toxic")
    sum_exprs = [F.sum(name).alias(name) for name in classes]
    weighted_docs = labelled_docs.select("text", "toxic", _example_weight())
    counts = (
        weighted_docs.mapInArrow(
            count_ngrams, "bucket bigint, clean double, toxic double"
        )
        .groupBy("bucket")
        .agg(*sum_exprs)
    )
    counts = workspace.store(counts)
    totals = counts.agg(*sum_exprs).first()
    if not all(totals):
        return np.zeros(0, np.int64), np.zeros(0)
    class_fractions = {name: totals[name] / sum(totals) for name in classes}
    # Smooth with two pseudocounts, split in proportion to class size, so an unseen n-gram has a log ratio of 0.
    log_ratio = F.log(
        (F.col("toxic") / class_fractions["toxic"] + 2)
        / (F.col("clean") / class_fractions["clean"] + 2)
    )
    bucket_total = F.col("clean") + F.col("toxic")
    epsilon = F.lit(_WEIGHT_STEP)
    g_statistic = 2 * sum(
        F.col(name)
        * F.log(F.greatest(name, epsilon) / (bucket_total * class_fractions[name]))
        for name in classes
    )
    discriminative_ngrams = counts.where(
        (F.abs(log_ratio) >= _MIN_LOG_RATIO) & (g_statistic >= _MIN_CHI_SQUARED)
    )
    ratio_table = (
        discriminative_ngrams.select("bucket", log_ratio.alias("ratio"))
        .toArrow()
        .sort_by("bucket")
    )
    return np.asarray(ratio_table["bucket"]), np.asarray(ratio_table["ratio"])


def _build_features(
    labelled_docs: DataFrame, buckets: np.ndarray, log_ratios: np.ndarray
) -> DataFrame:
    """Convert each text to a sparse row of indices into `buckets` and their scaled n-gram frequencies."""

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket_to_feature_id = np.zeros(1 << HASH_BITS, np.int32)
        bucket_to_feature_id[buckets] = np.arange(1, len(buckets) + 1)
        for batch in batches:
            columns, values = [], []
            for text in to_python_strings(batch["text"]):
                feature_ids = bucket_to_feature_id[_hash_ngrams(text)]
                indices, counts = np.unique(
                    feature_ids[feature_ids > 0] - 1, return_counts=True
                )
                columns.append(indices)
                values.append(
                    (counts * log_ratios[indices] * _length_norm_factor(text)).astype(
                        np.float32
                    )
                )
            sparse = pa.array(columns, pa.list_(pa.int32())), pa.array(
                values, pa.list_(pa.float32())
            )
            yield batch.drop_columns("text").append_column(
                "columns", sparse[0]
            ).append_column("values", sparse[1])

    schema = "doc_id bigint, toxic int, weight double, columns array<int>, values array<float>"
    return labelled_docs.select(
        "doc_id", "toxic", _example_weight(), "text"
    ).mapInArrow(featurize, schema)


class _SparseBlock:
    """A block of sparse rows that computes its contribution to the logistic loss and its derivatives."""

    def __init__(self, examples: pa.Table):
        (columns, offsets), (self.values, _) = flatten_lists(
            examples["columns"]
        ), flatten_lists(examples["values"])
        self.columns = columns.astype(np.intp)
        lengths = np.diff(offsets)
        self.rows = np.repeat(np.arange(len(examples)), lengths)
        self.filled = np.flatnonzero(lengths)
        self.starts = offsets[self.filled]
        self.products = np.zeros(len(columns))
        self.model = self.chance = None
        self.toxic = np.asarray(examples["toxic"])
        self.weights = np.asarray(examples["weight"])

    def loss(self, params: np.ndarray) -> float:
        return (
            self.weights * np.logaddexp(0, (1 - 2 * self.toxic) * self._margins(params))
        ).sum()

    def gradient(self, params: np.ndarray) -> np.ndarray:
        return self._back(self._chance(params) - self.toxic, len(params) - 2)

    def curvature(self, params: np.ndarray, direction: np.ndarray) -> np.ndarray:
        """Return the Hessian-vector product with `direction`, evaluated at `params`."""
        probabilities = self._chance(params)
        return self._back(
            probabilities * (1 - probabilities) * self._margins(direction),
            len(params) - 2,
        )

    def _chance(self, params: np.ndarray) -> np.ndarray:
        if not np.array_equal(params, self.model):
            self.model, self.chance = params.copy(), _sigmoid(self._margins(params))
        return self.chance

    def _times(self, factors: np.ndarray, indices: np.ndarray) -> np.ndarray:
        """Compute values * factors[indices] in a reused buffer. The default `take` mode would allocate another."""
        return np.multiply(
            factors.take(indices, out=self.products, mode="clip"),
            self.values,
            out=self.products,
        )

    def _margins(self, params: np.ndarray) -> np.ndarray:
        margins = np.full(len(self.toxic), params[-1])
        margins[self.filled] += np.add.reduceat(
            self._times(params[:-2] + params[-2], self.columns), self.starts
        )
        return margins

    def _back(self, margin_gradients: np.ndarray, num_features: int) -> np.ndarray:
        weighted_gradients = margin_gradients * self.weights
        feature_gradients = np.bincount(
            self.columns, self._times(weighted_gradients, self.rows), num_features
        )
        return np.append(
            feature_gradients, [feature_gradients.sum(), weighted_gradients.sum()]
        )


@contextmanager
def _block_aggregator(examples: DataFrame) -> Iterator[Callable]:
    """Yield a function `(method, *args)` that sums the results of a `_SparseBlock` method over all `examples`."""
    num_values = examples.agg(F.sum(F.size("columns") + 1)).first()[0]
    if num_values <= _LOCAL_VALUES:
        local_block = _SparseBlock(examples.toArrow().sort_by("doc_id"))
        yield lambda method, *args: method(local_block, *args)
        return
    schema = to_arrow_schema(examples.schema)
    partitions = (
        examples.repartition(num_values // _BLOCK_VALUES + 1, "doc_id")
        .sortWithinPartitions("doc_id")
        .rdd.glom()
    )
    blocks = partitions.filter(len).map(
        lambda rows: _SparseBlock(
            pa.Table.from_pylist([row.asDict() for row in rows], schema)
        )
    )
    blocks.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield lambda method, *args: blocks.map(
            lambda block: method(block, *args)
        ).treeReduce(np.add)
    finally:
        blocks.unpersist()


def _fit_logistic_regression(
    aggregate: Callable, num_features: int, penalty: float
) -> tuple[np.ndarray, float]:
    """Fit logistic regression with Newton's method on the examples that `aggregate` sums over.

    Each weight is a shared coefficient plus a per-feature term. Regularization therefore shrinks the model
    towards naive Bayes rather than towards zero, which helps n-grams that are rare in the sample.
    """
    penalties = np.append(np.full(num_features, penalty), [penalty, 0.01])

    def compute_loss(params: np.ndarray) -> float:
        return aggregate(_SparseBlock.loss, params) + (penalties * params**2).sum() / 2

    params = np.zeros(num_features + 2)
    for _ in range(_NEWTON_STEPS):
        gradient = aggregate(_SparseBlock.gradient, params) + penalties * params
        step = _solve_conjugate_gradient(
            lambda direction: aggregate(_SparseBlock.curvature, params, direction)
            + penalties * direction,
            gradient,
        )
        if gradient @ step < 1e-3:
            break
        current_loss = compute_loss(params)
        while compute_loss(params - step) > current_loss:
            step /= 2
        params -= step
    return params[:-2] + params[-2], float(params[-1])


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Approximately solve matvec(x) = rhs with the conjugate gradient method."""
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = rhs
    for _ in range(_GRADIENT_STEPS):
        residual_norm_sq = residual @ residual
        if residual_norm_sq <= 1e-6 * (rhs @ rhs):
            break
        product = matvec(direction)
        step_size = residual_norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + residual @ residual / residual_norm_sq * direction
    return solution
