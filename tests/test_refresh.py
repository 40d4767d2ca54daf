"""End-to-end tests that share one full-size run of the warehouse, training and dashboard pipeline."""

import math
from types import SimpleNamespace

import numpy as np
import pytest

from tests.support import assert_rows_equal, run_sql
from tillhouse.models.segmentation import SEGMENT_LABELS
from tillhouse.operators.recommendations import product_recommendations
from tillhouse.plans import dashboard, refresh, scoring, training
from tillhouse.plans.warehouse import build_warehouse
from tillhouse.queries import models, recommendations_sql, reports_sql, warehouse_sql
from tillhouse.queries.shop import Shop
from tillhouse.reports.insights import customer_risk_value
from tillhouse.sources import tables as T
from tillhouse.sources.store import MissingTableError, Store


@pytest.fixture(scope="module")
def refreshed(spark, sample_shop, tmp_path_factory):
    """Run a full refresh that fails during training, then resume it."""
    warehouse_path, models_path = (
        str(tmp_path_factory.mktemp(name)) for name in ("warehouse", "models")
    )

    def fail(*_):
        raise OSError("cluster lost")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError):
        patch.setattr(refresh, "retrain", fail)
        refresh.full_refresh(spark, sample_shop, warehouse_path, models_path)
    stages = refresh.full_refresh(spark, sample_shop, warehouse_path, models_path)
    return SimpleNamespace(
        stages=stages,
        warehouse=Store(spark, warehouse_path),
        models=Store(spark, models_path),
    )


@pytest.fixture(scope="module")
def buyers(refreshed):
    read = refreshed.warehouse.read
    joined_df = (
        read(T.MART_RFM)
        .join(
            read(T.ML_SEGMENTS).select("customer_id", "cluster", "segment_label"),
            "customer_id",
            "full",
        )
        .join(
            read(T.ML_CHURN).join(read(T.ML_LTV), ["customer_id", "held_out"], "full"),
            "customer_id",
            "full",
        )
    )
    buyers_pdf = joined_df.toPandas().astype({"monetary": float, "ltv": float})
    assert buyers_pdf.dropna().customer_id.equals(
        buyers_pdf[buyers_pdf.recency.notna()].customer_id
    )
    return buyers_pdf.dropna().astype({"held_out": bool})


def test_restart_resumes_after_last_completed_stage(refreshed):
    assert refreshed.stages == ["models", "reports"]
    assert refreshed.warehouse.version == 3


def test_restart_with_different_source_reruns_completed_stages(
    spark, odd_shop, empty_shop, tmp_path
):
    locations = str(tmp_path / "warehouse"), str(tmp_path / "models")
    executed_stages = [
        refresh.full_refresh(spark, source, *locations, "warehouse")
        for source in (odd_shop, odd_shop, empty_shop)
    ]
    assert executed_stages == [["warehouse"], [], ["warehouse"]]
    assert Store(spark, locations[0]).read(T.FACT_ORDERS).isEmpty()


@pytest.mark.parametrize("table", T.WAREHOUSE_TABLES, ids=lambda table: table.name)
def test_stored_warehouse_tables_match_reference_sql(refreshed, sample_shop, table):
    expected_columns, expected_rows = run_sql(
        sample_shop, getattr(warehouse_sql, table.name.upper())
    )
    assert refreshed.warehouse.read(table).columns == expected_columns
    assert_rows_equal(refreshed.warehouse.read(table), expected_rows)


def test_writes_all_dashboard_reports(refreshed, sample_shop):
    reports = dashboard.dashboard_reports([])
    assert {report.tab for report in reports} == {
        "overview",
        "products",
        "customers",
        "funnel",
        "ml",
    }
    assert not any(
        refreshed.warehouse.read(report.table).isEmpty() for report in reports
    )
    reference_queries = {
        "report_overview_countries": reports_sql.TOP_COUNTRIES,
        "report_funnel_events_per_month": reports_sql.EVENTS_PER_MONTH,
        "report_products_performance": reports_sql.PRODUCT_PERFORMANCE_TABLE,
        "report_products_pairings": recommendations_sql.RECOMMENDATION_MAP,
    }
    for name, sql in reference_queries.items():
        assert_rows_equal(
            refreshed.warehouse.read(T.get_table(name)), run_sql(sample_shop, sql)[1]
        )


def test_customers_tab_includes_scatter_plot_and_formatted_segment_table(
    refreshed, buyers
):
    read = refreshed.warehouse.read
    scatter_df = read(T.MART_RFM).select(
        "customer_id", "recency", "monetary", "frequency", "rfm_score"
    )
    assert_rows_equal(
        read(T.get_table("report_customers_recency_against_spend")),
        scatter_df.collect(),
    )
    formatted_spend = [
        (label, f"{spend:,.0f}")
        for label, spend in buyers.groupby("segment_label").monetary.mean().items()
    ]
    assert_rows_equal(
        read(T.get_table("report_customers_segment_table")).select(
            "segment_label", "avg_spend_text"
        ),
        formatted_spend,
    )


def test_segments_are_converged_clusters_labeled_by_spend(buyers):
    mean_spend = (
        buyers.groupby("segment_label").monetary.mean().sort_values(ascending=False)
    )
    assert tuple(mean_spend.index) == SEGMENT_LABELS
    features = buyers[["recency", "frequency", "monetary"]]
    scaled = (features - features.mean()) / features.std(ddof=0)
    distances = (
        (scaled.to_numpy()[:, None] - scaled.groupby(buyers.cluster).mean().to_numpy())
        ** 2
    ).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == buyers.cluster) >= 0.99


def test_churn_model_learns_recency_threshold(refreshed, buyers):
    holdout = buyers[buyers.held_out]
    assert len(holdout) == math.ceil(len(buyers) / 5)
    assert (buyers.churn_prediction == (buyers.churn_probability > 0.5)).all()
    accuracy = (holdout.churn_prediction == (holdout.recency > 365)).mean()
    report = (
        refreshed.models.read(training.CHURN_HOLDOUT_REPORT)
        .where("label = 'accuracy'")
        .first()
    )
    assert report.f1_score == pytest.approx(accuracy) and accuracy >= 0.98
    importances = (
        refreshed.models.read(training.CHURN_FEATURE_IMPORTANCE)
        .orderBy("rank")
        .collect()
    )
    assert [row.feature for row in importances[:2]] == ["recency", "r_score"]
    assert sum(row.importance for row in importances) == pytest.approx(1, abs=0.003)


def test_ltv_model_outperforms_spend_quintile_mean_baseline(refreshed, buyers):
    errors = buyers.ltv - buyers.predicted_ltv
    baseline_errors = buyers.ltv - buyers.m_score.map(
        buyers[~buyers.held_out].groupby("m_score").ltv.mean()
    )
    assert (errors[~buyers.held_out] ** 2).sum() < (
        baseline_errors[~buyers.held_out] ** 2
    ).sum()
    mae = refreshed.models.read(training.LTV_HOLDOUT_METRICS).first().mae
    assert mae == pytest.approx(errors[buyers.held_out].abs().mean())
    assert mae < baseline_errors[buyers.held_out].abs().mean()


def test_reloaded_models_reproduce_scores(spark, refreshed, sample_shop):
    stored_scores = customer_risk_value(
        *map(refreshed.warehouse.read, (T.ML_SEGMENTS, T.ML_CHURN, T.ML_LTV))
    ).collect()
    orders_df = Shop(spark, sample_shop).fact_orders
    assert_rows_equal(
        scoring.score_buyers(spark, refreshed.models.location, orders_df), stored_scores
    )
    similarities = scoring.load_similarities(spark, refreshed.models.location)
    assert_rows_equal(
        product_recommendations(similarities),
        refreshed.warehouse.read(T.ML_RECOMMENDATIONS).collect(),
    )


def test_retraining_from_source_orders_reproduces_scores(spark, refreshed, sample_shop):
    stored_scores = refreshed.warehouse.read(
        T.get_table("report_ml_customer_risk_value")
    ).collect()
    assert_rows_equal(models.customer_risk_value(spark, sample_shop), stored_scores)


def test_refresh_summary_matches_tables(spark, refreshed, sample_shop, buyers):
    (revenue, order_count, *_), (units, *_) = (
        run_sql(sample_shop, sql)[1][0]
        for sql in (reports_sql.OVERVIEW_KPIS, reports_sql.PRODUCT_KPIS)
    )
    event_count, sold_product_count = (
        refreshed.warehouse.read(table).count()
        for table in (T.FACT_EVENTS, T.MART_PRODUCT_PERF)
    )
    high_risk_count = int((buyers.churn_probability > 0.7).sum())
    expected = (
        revenue,
        order_count,
        units,
        event_count,
        len(buyers),
        3 * sold_product_count,
        high_risk_count,
        buyers.predicted_ltv.mean(),
    )
    assert_rows_equal(
        refresh.refresh_summary(spark, refreshed.warehouse.location), [expected]
    )


def test_refresh_of_empty_source_returns_zero_totals(spark, empty_shop):
    assert_rows_equal(
        models.full_refresh(spark, empty_shop), [(0.0, 0, 0, 0, 0, 0, 0, None)]
    )
    assert models.rescore_from_saved_models(spark, empty_shop).isEmpty()
    assert models.segment_count_elbow(spark, empty_shop).isEmpty()


def test_training_raises_if_warehouse_is_missing(spark, tmp_path):
    with pytest.raises(MissingTableError):
        training.train_all_models(spark, tmp_path / "warehouse", tmp_path / "models")


def test_warehouse_build_replaces_tables_only_on_success(
    spark, odd_shop, small_shop, tmp_path, monkeypatch
):
    def get_row_counts():
        return {
            table.name: Store(spark, tmp_path).read(table).count()
            for table in T.WAREHOUSE_TABLES
        }

    def fail(*_):
        raise OSError("cluster lost")

    build_warehouse(spark, odd_shop, tmp_path)
    original_counts = get_row_counts()
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr("tillhouse.operators.marts.mart_funnel", fail)
        build_warehouse(spark, small_shop, tmp_path)
    assert get_row_counts() == original_counts
    assert_rows_equal(
        build_warehouse(spark, small_shop, tmp_path),
        run_sql(small_shop, warehouse_sql.BUILD_WAREHOUSE)[1],
    )


def test_dashboard_skips_reports_with_missing_input_tables(spark, odd_shop, tmp_path):
    headlines = dashboard.refresh_dashboard(spark, tmp_path).collect()
    assert len(headlines) == 11 and {row.metric_value for row in headlines} == {None}
    assert Store(spark, tmp_path).names() == [
        dashboard.HEADLINE_TEXTS.name,
        dashboard.HEADLINES.name,
    ]

    build_warehouse(spark, odd_shop, tmp_path)
    headlines = {
        row[:2]: row[2]
        for row in dashboard.refresh_dashboard(spark, tmp_path, [2022]).collect()
    }
    assert (
        headlines["overview", "total_revenue"] == 100
        and headlines["ml", "high_risk_customers"] is None
    )
    tabs = {
        report.tab
        for report in dashboard.dashboard_reports([])
        if report.table in Store(spark, tmp_path)
    }
    assert tabs == {"overview", "products", "customers", "funnel"}
