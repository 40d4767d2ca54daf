"""Model evaluation metrics, computed on held-out customers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import safe_divide

# Display names for churn labels 0 and 1.
CLASS_NAMES = ("Active", "Churned")

_COUNT_COLUMNS = ("support", "predicted", "correct")
_SCORES = ("precision_score", "recall_score", "f1_score")


def classification_report(predictions: DataFrame) -> DataFrame:
    """Return per-class precision, recall and F1, plus accuracy and macro and weighted averages (0 if undefined)."""
    is_held_out = F.col("held_out")
    actual = F.col("churned")
    prediction = F.col("churn_prediction")
    class_counts = [
        F.struct(
            F.lit(name).alias("label"),
            F.count_if(is_held_out & (actual == value)).alias("support"),
            F.count_if(is_held_out & (prediction == value)).alias("predicted"),
            F.count_if(is_held_out & (actual == value) & (prediction == value)).alias(
                "correct"
            ),
        )
        for value, name in enumerate(CLASS_NAMES)
    ]
    support, predicted, correct = map(F.col, _COUNT_COLUMNS)
    scores = [
        _ratio_or_zero(correct, predicted),
        _ratio_or_zero(correct, support),
        _ratio_or_zero(2 * correct, support + predicted),
    ]
    class_metrics = predictions.agg(F.array(*class_counts).alias("classes")).select(
        F.inline("classes")
    )
    class_metrics = class_metrics.withColumns(dict(zip(_SCORES, scores)))

    def build_summary_row(label: str, score_exprs: list[Column]) -> DataFrame:
        count_exprs = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
        return class_metrics.agg(F.lit(label), *count_exprs, *score_exprs)

    return (
        class_metrics.union(
            build_summary_row(
                "accuracy",
                [_ratio_or_zero(F.sum(correct), F.sum(support))] * len(_SCORES),
            )
        )
        .union(build_summary_row("macro avg", [F.avg(name) for name in _SCORES]))
        .union(
            build_summary_row(
                "weighted avg",
                [
                    _ratio_or_zero(F.sum(F.col(name) * support), F.sum(support))
                    for name in _SCORES
                ],
            )
        )
    )


def regression_metrics(predictions: DataFrame) -> DataFrame:
    """Return MAE, MSE and R squared on the held-out set. R squared is null if all actual values are equal."""
    is_held_out = F.col("held_out")
    actual = F.when(is_held_out, F.col("ltv").cast("double"))
    error = actual - F.col("predicted_ltv")
    return predictions.agg(
        F.count_if(~is_held_out).alias("n_train"),
        F.count_if(is_held_out).alias("n_test"),
        F.avg(F.abs(error)).alias("mae"),
        F.avg(error * error).alias("mse"),
        F.var_pop(actual).alias("ltv_variance"),
    ).withColumn("r2", 1 - F.try_divide("mse", "ltv_variance"))


def _ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return F.zeroifnull(safe_divide(numerator, denominator))
