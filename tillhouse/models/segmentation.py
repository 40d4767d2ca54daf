"""Customer segmentation using k-means on standardized recency, frequency and spend."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.numbers import mean
from tillhouse.models.features import SEED, filter_complete_rfm, z_score_expressions
from tillhouse.models.fitting import FitResult, build_sql_transformer
from tillhouse.models.k_means import fit_centroids, nearest_centroid_sql
from tillhouse.operators.rfm import MEASURES
from tillhouse.runtime import materialize_with_metrics

# One label per cluster, from the highest mean spend to the lowest.
SEGMENT_LABELS = ("High Value", "Mid Tier", "Occasional", "Dormant")
NUM_INITS = 10

_SCALED_COLUMNS = [f"{measure}_z" for measure in MEASURES]


def fit_segments(
    rfm: DataFrame, starts: int = NUM_INITS, seed: int = SEED
) -> FitResult:
    """Cluster customers, keeping the lowest-cost of `starts` initializations. The model includes scaling and labels.

    Clusters are numbered and labelled by descending mean spend, so equivalent clusterings get the same labels.
    """
    customers, metrics = _prepare_clustering_input(rfm)
    if not metrics["differ"]:
        model = PipelineModel(
            [
                build_sql_transformer(
                    "0 AS cluster", f"'{SEGMENT_LABELS[0]}' AS segment_label"
                )
            ]
        )
        return FitResult(model, score_segments(model, customers))

    scaler = build_sql_transformer(*z_score_expressions(customers))
    points = scaler.transform(customers).select(_SCALED_COLUMNS)
    (centroids,) = fit_centroids(
        points, metrics["rows"], [len(SEGMENT_LABELS)], starts, seed
    ).values()
    stages = [
        scaler,
        build_sql_transformer(
            f"{nearest_centroid_sql(centroids, _SCALED_COLUMNS)} AS prediction"
        ),
    ]
    by_cluster = PipelineModel(stages).transform(customers).groupBy("prediction")
    profiles = by_cluster.agg(
        -mean("monetary"), mean("recency"), mean("frequency")
    ).collect()
    ids_by_spend = ", ".join(
        str(row.prediction) for row in sorted(profiles, key=lambda row: row[1:])
    )
    labels = ", ".join(f"'{label}'" for label in SEGMENT_LABELS)
    rank_sql = (
        f"CAST(array_position(array({ids_by_spend}, prediction), prediction) AS INT)"
    )
    label_stage = build_sql_transformer(
        f"{rank_sql} - 1 AS cluster", f"elt({rank_sql}, {labels}) AS segment_label"
    )
    model = PipelineModel([*stages, label_stage])
    return FitResult(model, score_segments(model, customers))


def score_segments(model: PipelineModel, rfm: DataFrame) -> DataFrame:
    """Assign customers to segments using a fitted model."""
    assigned = model.transform(filter_complete_rfm(rfm))
    return assigned.select("customer_id", *MEASURES, "cluster", "segment_label")


def segment_count_elbow(
    rfm: DataFrame, max_k: int = 6, starts: int = NUM_INITS, seed: int = SEED
) -> DataFrame:
    """Return the cluster sizes, scaled means and total inertia for each k from 1 to `max_k`.

    Intended for the elbow method: once inertia levels off, additional segments explain little variance.
    """
    customers, metrics = _prepare_clustering_input(rfm)
    points = customers.selectExpr(*z_score_expressions(customers))
    centroids_by_k = (
        fit_centroids(points, metrics["rows"], range(2, max_k + 1), starts, seed)
        if metrics["differ"]
        else {}
    )
    nearest_exprs = [
        (
            nearest_centroid_sql(centroids_by_k[k], _SCALED_COLUMNS)
            if k in centroids_by_k
            else "0"
        )
        for k in range(1, max_k + 1)
    ]
    assignments = F.posexplode(F.array(*map(F.expr, nearest_exprs))).alias(
        "index", "cluster"
    )
    clusters = (
        points.select(*_SCALED_COLUMNS, assignments)
        .groupBy((F.col("index") + 1).alias("k"), "cluster")
        .agg(
            F.count("*").alias("customers"),
            *[F.avg(name).alias(name) for name in _SCALED_COLUMNS],
            (F.count("*") * sum(F.var_pop(name) for name in _SCALED_COLUMNS)).alias(
                "inertia"
            ),
        )
    )
    k_window = Window.partitionBy("k")
    return clusters.withColumns(
        {
            "cluster": F.row_number().over(k_window.orderBy("cluster")) - 1,
            "inertia": F.sum("inertia").over(k_window),
        }
    )


def _prepare_clustering_input(rfm: DataFrame) -> tuple[DataFrame, dict]:
    """Materialize the customers with complete RFM measures and return them with `rows` and `differ` metrics.

    `differ` is true if there are at least two distinct points; otherwise k-means can be skipped.
    """
    point = F.struct(*MEASURES)
    return materialize_with_metrics(
        filter_complete_rfm(rfm), differ=F.min(point) != F.max(point)
    )
