"""DuckDB SQL expressions shared by the reference queries."""

DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
FEATURES = ("final_precipitation", "ph_level", "nitrogen_content", "organic_matter")
FEATURE_LIST = ", ".join(FEATURES)


def trim_whitespace(expr: str) -> str:
    return f"trim({expr}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"


def decimal(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '{DECIMAL_PATTERN}') THEN try_cast({expr} AS DOUBLE) END"


def contains_keywords(expr: str, pattern: str) -> str:
    return f"coalesce(regexp_matches(upper({expr}), '{pattern}'), false)"


def select_nan_as_null(table: str, *columns: str) -> str:
    """Build a subquery that replaces NaN with null in the given columns.

    NaN is detected by casting to a string: Parquet statistics omit NaN, so DuckDB would infer
    from them that ``isnan`` is always false.
    """
    replace_exprs = expand_template(
        columns, "if(contains(@::VARCHAR, 'nan'), NULL, @) AS @"
    )
    return f"(SELECT * REPLACE ({replace_exprs}) FROM {table})"


def expand_template(
    names: tuple[str, ...], template: str, separator: str = ", "
) -> str:
    """Render the template once per name, substituting it for ``@``, and join the results."""
    return separator.join(template.replace("@", name) for name in names)


def build_box_plot_query(relation: str, window_spec: str) -> str:
    """Build a subquery that adds group quartiles and a 1.5 IQR inlier flag to each non-null ``x``."""
    return f"""(
    SELECT *, x BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
    FROM (
        SELECT *, quantile_cont(x, 0.25) OVER box AS q1, quantile_cont(x, 0.5) OVER box AS median,
               quantile_cont(x, 0.75) OVER box AS q3
        FROM {relation} WHERE x IS NOT NULL WINDOW box AS ({window_spec})))"""


BOX_PLOT_AGGREGATES = """min(q1) AS q1, min(median) AS median, min(q3) AS q3,
    min(x) FILTER (inside) AS whisker_low, max(x) FILTER (inside) AS whisker_high,
    count(*) FILTER (NOT inside) AS n_outliers"""

SOIL_COLUMNS = tuple(
    f"soil_{name}_5_15cm_mean" for name in ("phh2o", "nitrogen", "ocd", "clay", "sand")
)
MONTHLY_RAIN_COLUMNS = tuple(
    f"climate_{year}_{month}_pr" for year in (2023, 2024) for month in range(1, 13)
)
MEASUREMENT_COLUMNS = (
    *SOIL_COLUMNS,
    *MONTHLY_RAIN_COLUMNS,
    *(f"climate_2024_{month}_tmax" for month in range(1, 13)),
)

FIELDS = select_nan_as_null("field_info", *MEASUREMENT_COLUMNS)
HARVESTS = select_nan_as_null("field_yields", "yield")
SAMPLES = select_nan_as_null("labelled_fields", *FEATURES, "avg_yield")
LOG_ENTRIES = select_nan_as_null("prediction_log", *FEATURES)

CREDIT_SCORE = """round_even(100 * (
    avg_yield / nullif(max(avg_yield) OVER (), 0) * 40
    + final_precipitation / nullif(max(final_precipitation) OVER (), 0) * 30
    + ph_level / nullif(max(ph_level) OVER (), 0) * 30), 0) / 100"""

LOAN_STATUS_EXPR = """CASE WHEN credit_score > 80 THEN 'PREMIUM_ELIGIBLE'
    WHEN credit_score > 50 THEN 'STANDARD_ELIGIBLE' ELSE 'HIGH_RISK' END"""

CONFIDENCE_PCT_EXPR = f"""CASE WHEN suffix({trim_whitespace("confidence")}, '%')
    THEN {decimal(trim_whitespace("confidence") + "[:-2]")}
    ELSE {decimal(trim_whitespace("confidence"))} * 100 END"""
