"""Test that every query expressible in SQL matches DuckDB and has a scalable physical plan."""

from concurrent.futures import ThreadPoolExecutor, wait

import pytest

from scorelake.plans import (
    advisories,
    advisories_sql,
    audit,
    audit_sql,
    exploration,
    exploration_sql,
    features,
    features_sql,
    feedback,
    feedback_sql,
    gold,
    gold_sql,
    holdout,
    holdout_sql,
    imagery,
    imagery_sql,
    monitoring,
    monitoring_sql,
    preparation,
    preparation_sql,
    publishing,
    publishing_sql,
    requests,
    requests_sql,
    score_analysis,
    score_analysis_sql,
    silver,
    silver_sql,
    weather,
    weather_sql,
)
from scorelake.streaming import (
    dashboards,
    dashboards_sql,
    intake,
    intake_sql,
    lake,
    lake_sql,
)
from tests.support import assert_matches_sql, get_physical_plan, stored_plans

UNSCALABLE_PLAN_PATTERNS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
    " percentile(",
)

SQL_BY_QUERY = {
    imagery.image_band_composite: imagery_sql.IMAGE_BAND_COMPOSITE,
    silver.silver_refine: silver_sql.SILVER_REFINE,
    silver.join_key_audit: silver_sql.JOIN_KEY_AUDIT,
    weather.climate_rain_means: weather_sql.CLIMATE_RAIN_MEANS,
    weather.site_precipitation_blend: weather_sql.SITE_PRECIPITATION_BLEND,
    gold.gold_credit_scoring: gold_sql.GOLD_CREDIT_SCORING,
    gold.rescore_samples: gold_sql.RESCORE_SAMPLES,
    publishing.warehouse_refresh: publishing_sql.WAREHOUSE_REFRESH,
    exploration.loan_status_distribution: exploration_sql.LOAN_STATUS_DISTRIBUTION,
    exploration.describe_numeric_columns: exploration_sql.DESCRIBE_NUMERIC_COLUMNS,
    exploration.missing_value_report: exploration_sql.MISSING_VALUE_REPORT,
    exploration.column_profile: exploration_sql.COLUMN_PROFILE,
    exploration.portfolio_kpi_banner: exploration_sql.PORTFOLIO_KPI_BANNER,
    exploration.samples_by_position: exploration_sql.SAMPLES_BY_POSITION,
    exploration.scenario_vs_average: exploration_sql.SCENARIO_VS_AVERAGE,
    score_analysis.credit_score_summary: score_analysis_sql.CREDIT_SCORE_SUMMARY,
    score_analysis.credit_score_histogram: score_analysis_sql.CREDIT_SCORE_HISTOGRAM,
    score_analysis.credit_score_density: score_analysis_sql.CREDIT_SCORE_DENSITY,
    score_analysis.score_box_by_status: score_analysis_sql.SCORE_BOX_BY_STATUS,
    score_analysis.score_by_ph_band: score_analysis_sql.SCORE_BY_PH_BAND,
    score_analysis.score_correlation_matrix: score_analysis_sql.SCORE_CORRELATION_MATRIX,
    score_analysis.feature_pair_grid: score_analysis_sql.FEATURE_PAIR_GRID,
    features.engineered_features: features_sql.ENGINEERED_FEATURES,
    features.feature_schema_export: features_sql.FEATURE_SCHEMA_EXPORT,
    preparation.fill_numeric_means: preparation_sql.FILL_NUMERIC_MEANS,
    preparation.clean_training_rows: preparation_sql.CLEAN_TRAINING_ROWS,
    preparation.label_codes_and_weights: preparation_sql.LABEL_CODES_AND_WEIGHTS,
    preparation.standardize_features: preparation_sql.STANDARDIZE_FEATURES,
    requests.request_validation: requests_sql.REQUEST_VALIDATION,
    holdout.soft_vote: holdout_sql.SOFT_VOTE,
    holdout.model_metrics: holdout_sql.MODEL_METRICS,
    holdout.confusion_matrix: holdout_sql.CONFUSION_MATRIX,
    holdout.class_report: holdout_sql.CLASS_REPORT,
    holdout.prediction_check: holdout_sql.PREDICTION_CHECK,
    holdout.precision_recall_curve: holdout_sql.PRECISION_RECALL_CURVE,
    holdout.average_precision: holdout_sql.AVERAGE_PRECISION,
    holdout.risk_threshold_sweep: holdout_sql.RISK_THRESHOLD_SWEEP,
    holdout.vote_vs_members: holdout_sql.VOTE_VS_MEMBERS,
    advisories.mitigation_advisories: advisories_sql.MITIGATION_ADVISORIES,
    advisories.advisory_narrative: advisories_sql.ADVISORY_NARRATIVE,
    advisories.risk_factor_breakdown: advisories_sql.RISK_FACTOR_BREAKDOWN,
    audit.audit_log_export: audit_sql.AUDIT_LOG_EXPORT,
    audit.audit_health_kpis: audit_sql.AUDIT_HEALTH_KPIS,
    audit.audit_recent_entries: audit_sql.AUDIT_RECENT_ENTRIES,
    audit.feedback_recent_entries: audit_sql.FEEDBACK_RECENT_ENTRIES,
    audit.feedback_grade_badge: audit_sql.FEEDBACK_GRADE_BADGE,
    monitoring.prediction_log_append: monitoring_sql.PREDICTION_LOG_APPEND,
    monitoring.review_queue: monitoring_sql.REVIEW_QUEUE,
    monitoring.decision_mix: monitoring_sql.DECISION_MIX,
    monitoring.verdict_spellings: monitoring_sql.VERDICT_SPELLINGS,
    monitoring.reliability_trend: monitoring_sql.RELIABILITY_TREND,
    monitoring.confidence_dispersion: monitoring_sql.CONFIDENCE_DISPERSION,
    monitoring.confidence_outliers: monitoring_sql.CONFIDENCE_OUTLIERS,
    monitoring.inference_run_records: monitoring_sql.INFERENCE_RUN_RECORDS,
    weather.climate_daily_table: weather_sql.CLIMATE_DAILY_TABLE,
    feedback.input_drift_report: feedback_sql.INPUT_DRIFT_REPORT,
    feedback.logged_verdict_feedback: feedback_sql.LOGGED_VERDICT_FEEDBACK,
    lake.silver_refine_stream: lake_sql.SILVER_REFINE_STREAM,
    intake.request_advisories_stream: intake_sql.REQUEST_ADVISORIES_STREAM,
    dashboards.hourly_kpis_stream: dashboards_sql.HOURLY_KPIS_STREAM,
    dashboards.latest_assessment_upsert: dashboards_sql.LATEST_ASSESSMENT_UPSERT,
    dashboards.reliability_trend_stream: dashboards_sql.RELIABILITY_TREND_STREAM,
    dashboards.audit_verdicts_stream: dashboards_sql.AUDIT_VERDICTS_STREAM,
}


@pytest.fixture(scope="module")
def working_plans():
    with stored_plans() as plans:
        yield plans


@pytest.fixture(scope="module")
def checks(request, spark, working_plans):
    """Yield a future per selected case, run concurrently because one alone leaves most cores idle."""

    def check_query(query, data_dir):
        result_df = query(spark, data_dir)
        assert_matches_sql(result_df, data_dir, SQL_BY_QUERY[query])
        assert not [
            operator
            for operator in UNSCALABLE_PLAN_PATTERNS
            if operator in get_physical_plan(result_df)
        ]

    items = [item for item in request.session.items if item.parent is request.node]
    cases = [item.callspec.params for item in items if hasattr(item, "callspec")]
    data_dirs = {
        case["tables"]: request.getfixturevalue(case["tables"]) for case in cases
    }
    pool = ThreadPoolExecutor(6)
    yield {
        (case["query"], case["tables"]): pool.submit(
            check_query, case["query"], data_dirs[case["tables"]]
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(checks, query, tables):
    checks[query, tables].result()


def test_write_and_checkpoint_plans_avoid_unscalable_operators(
    spark, small_dir, checks, working_plans
):
    wait(checks.values())
    silver.silver_refine(spark, small_dir)
    assert any("Join" in plan and "pixel_mean" in plan for plan in working_plans)
    assert not [
        operator
        for operator in UNSCALABLE_PLAN_PATTERNS
        for plan in working_plans
        if operator in plan
    ]
