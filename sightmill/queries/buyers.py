"""Exploratory analysis of the treadmill buyers in ``fitness_buyers``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sightmill.profiling import (
    bootstrap,
    density,
    features,
    frequencies,
    histograms,
    moments,
    overview,
    quantiles,
)
from sightmill.profiling.recommender import PREDICTION, fit_recommender
from sightmill.sources.dataset import read_table

NUMERIC_FEATURES = ("age", "education", "weekly_usage", "fitness", "income", "miles")
CATEGORICAL_FEATURES = ("gender", "marital_status")

# Hold out one buyer in five from training to evaluate the recommender.
HOLD_OUT_EVERY = 5


def _unpivot_sql(columns: Sequence[str], sql_type: str) -> str:
    """Build SQL that unpivots ``columns`` to one row per buyer and non-null ``cell``, keeping all source columns."""
    selects = (
        f"SELECT *, '{name}' AS column_name, {index} AS place, {name}::{sql_type} AS cell FROM fitness_buyers "
        f"WHERE {name} IS NOT NULL"
        for index, name in enumerate(columns)
    )
    return f"({' UNION ALL '.join(selects)})"


_MEASURES_SQL = _unpivot_sql(NUMERIC_FEATURES, "DOUBLE")


def _mode_sql(column: str, condition: str = "true") -> str:
    return f"""(
    SELECT m.{column} FROM fitness_buyers m WHERE m.{column} IS NOT NULL AND {condition}
    GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"""


def _read_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fitness_buyers")


def _rename_buyer_columns(df: DataFrame, **renames: str) -> DataFrame:
    return df.withColumnsRenamed({"row_count": "buyers", **renames})


def head_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last five buyers by ``row_no``."""
    return overview.head_tail(_read_buyers(spark, data_dir), "row_no")


HEAD_TAIL_SQL = """
SELECT side, (row_number() OVER (PARTITION BY side ORDER BY row_no))::INT AS place_no, * EXCLUDE (side)
FROM ((SELECT 'head' AS side, * FROM fitness_buyers ORDER BY row_no LIMIT 5)
    UNION ALL (SELECT 'tail', * FROM fitness_buyers ORDER BY row_no DESC LIMIT 5))"""


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct values of each column with their counts and relative frequencies."""
    return frequencies.value_counts(_read_buyers(spark, data_dir).drop("row_no"))


VALUE_COUNTS_SQL = f"""
SELECT column_name, cell AS value_text, count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share, 100 * share AS pct
FROM {_unpivot_sql(["product", *CATEGORICAL_FEATURES, *NUMERIC_FEATURES], "VARCHAR")} GROUP BY column_name, cell"""


def ranked_group_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the combinations of product with each of age, marital status and education by buyer count."""
    columns = ["age", "marital_status", "education"]
    return _rename_buyer_columns(
        frequencies.ranked_group_counts(
            _read_buyers(spark, data_dir), "product", columns
        )
    )


RANKED_GROUP_COUNTS_SQL = f"""
SELECT column_name, product, cell AS value_text, count(*) AS buyers,
    (row_number() OVER (PARTITION BY column_name ORDER BY buyers DESC, product, cell))::INT AS rank_no
FROM {_unpivot_sql(["age", "marital_status", "education"], "VARCHAR")}
WHERE product IS NOT NULL GROUP BY column_name, product, cell"""


def cross_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate product against gender and against marital status, including zero counts."""
    return _rename_buyer_columns(
        frequencies.cross_counts(
            _read_buyers(spark, data_dir), "product", CATEGORICAL_FEATURES
        )
    )


CROSS_COUNTS_SQL = f"""
WITH taken AS (FROM {_unpivot_sql(CATEGORICAL_FEATURES, "VARCHAR")} WHERE product IS NOT NULL)
SELECT column_name, product, cell AS value_text, count(row_no) AS buyers
FROM (SELECT DISTINCT column_name, product FROM taken)
    JOIN (SELECT DISTINCT column_name, cell FROM taken) USING (column_name)
    LEFT JOIN taken USING (column_name, product, cell)
GROUP BY ALL"""


def buyer_profile_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of buyers and the feature means and modes for each product."""
    mode_columns = ["age", "education", *CATEGORICAL_FEATURES]
    return _rename_buyer_columns(
        moments.group_profile(
            _read_buyers(spark, data_dir), ["product"], NUMERIC_FEATURES, mode_columns
        )
    )


_FEATURE_MODES_SQL = ", ".join(
    f"{_mode_sql(name, 'm.product = b.product')} AS top_{name}"
    for name in ("age", "education", *CATEGORICAL_FEATURES)
)

BUYER_PROFILE_BY_PRODUCT_SQL = f"""
SELECT product, count(*) AS buyers, count(*) / (SELECT count(product) FROM fitness_buyers) AS share,
    {", ".join(f"avg({name}) AS mean_{name}" for name in NUMERIC_FEATURES)}, {_FEATURE_MODES_SQL}
FROM fitness_buyers b WHERE product IS NOT NULL GROUP BY product"""


def column_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bias-corrected skewness of each numeric feature."""
    return moments.column_skew(_read_buyers(spark, data_dir), NUMERIC_FEATURES)


COLUMN_SKEW_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count({name}) AS value_count,
        CASE WHEN value_count < 3 THEN NULL WHEN min({name}) = max({name}) THEN 0
             ELSE skewness({name}) END AS skew_value
    FROM fitness_buyers""" for name in NUMERIC_FEATURES)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for each numeric feature, overall and by product, gender and marital status."""
    return quantiles.box_stats(
        _read_buyers(spark, data_dir),
        NUMERIC_FEATURES,
        ["product", *CATEGORICAL_FEATURES],
    )


BOX_STATS_SQL = f"""
WITH cells AS (
    SELECT unnest(['all', 'product', 'gender', 'marital_status']) AS group_column,
        unnest(['all', product, gender, marital_status]) AS group_value, column_name AS measure_name, cell
    FROM {_MEASURES_SQL}),
boxes AS (
    SELECT group_column, group_value, measure_name, count(*) AS value_count, avg(cell) AS mean_value,
        quantile_cont(cell, 0.25) AS q1, median(cell) AS median_value, quantile_cont(cell, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence
    FROM cells GROUP BY group_column, group_value, measure_name)
SELECT boxes.*, least(min(cell) FILTER (cell >= low_fence), min(q1)) AS low_whisker,
    greatest(max(cell) FILTER (cell <= high_fence), min(q3)) AS high_whisker,
    count(*) FILTER (cell < low_fence OR cell > high_fence) AS outlier_count
FROM boxes JOIN cells USING (group_column, group_value, measure_name) GROUP BY ALL"""


def histogram_auto_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of each numeric feature, choosing the number of bins from the data."""
    return histograms.auto_histogram(_read_buyers(spark, data_dir), NUMERIC_FEATURES)


def histogram_sql(relation: str, bin_count_expr: str) -> str:
    """Build histogram SQL for each ``column_name`` in an unpivoted relation; ``bin_count_expr`` is an aggregate."""
    return f"""
    WITH axes AS (
        SELECT column_name, if(min(cell) = max(cell), 0.5, 0) AS pad, min(cell) - pad AS lo,
            max(cell) + pad AS hi, ({bin_count_expr})::INT AS k
        FROM {relation} GROUP BY column_name),
    bins AS (
        SELECT column_name, bin_no, bin_no = k - 1 AS is_last, lo + bin_no * ((hi - lo) / k) AS bin_low,
            if(is_last, hi, lo + (bin_no + 1) * ((hi - lo) / k)) AS bin_high
        FROM (SELECT *, unnest(range(k))::INT AS bin_no FROM axes))
    SELECT b.column_name, bin_no, bin_low, bin_high,
        count(*) FILTER (cell >= bin_low AND (cell < bin_high OR is_last)) AS value_count
    FROM bins b JOIN {relation} c USING (column_name) GROUP BY ALL"""


HISTOGRAM_AUTO_BINS_SQL = histogram_sql(
    _MEASURES_SQL,
    """if(min(cell) = max(cell), 1, ceil((max(cell) - min(cell)) / least(
        (max(cell) - min(cell)) / (log2(count(*)) + 1),
        2 * nullif(quantile_cont(cell, 0.75) - quantile_cont(cell, 0.25), 0) / pow(count(*), 1 / 3))))""",
)


def measure_densities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the density of each numeric feature, for the diagonal of the pair grid."""
    return density.binned_density(_read_buyers(spark, data_dir), NUMERIC_FEATURES)


def pair_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram with 30 x 30 bins for each pair of numeric features."""
    return _rename_buyer_columns(
        histograms.pair_grid(_read_buyers(spark, data_dir), NUMERIC_FEATURES)
    )


def grid_bin_sql(value: str, lo: str, hi: str) -> str:
    """Build SQL for the bin index of ``value``: the last of 30 bins whose lower edge does not exceed it."""
    return f"if({lo} = {hi}, 0, len([i FOR i IN range(1, 30) IF {lo} + i * (({hi} - {lo}) / 30) <= {value}]))::INT"


PAIR_GRID_SQL = f"""
WITH binned AS (
    SELECT row_no, column_name, place, {grid_bin_sql("cell", "lo", "hi")} AS bin
    FROM (SELECT *, min(cell) OVER own AS lo, max(cell) OVER own AS hi FROM {_MEASURES_SQL}
        WINDOW own AS (PARTITION BY column_name)))
SELECT a.column_name AS column_a, b.column_name AS column_b, a.bin AS bin_a, b.bin AS bin_b, count(*) AS buyers
FROM binned a JOIN binned b USING (row_no) WHERE a.place < b.place GROUP BY ALL"""


def faceted_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean income with a 95% confidence interval by product, x-axis value and facet for six bar charts."""
    x_columns = ["education", "weekly_usage", "fitness"]
    means_df = moments.faceted_means(
        _read_buyers(spark, data_dir),
        "income",
        "product",
        x_columns,
        ["marital_status", "gender"],
    )
    return _rename_buyer_columns(means_df, mean_value="mean_income")


FACETED_MEANS_SQL = f"""
SELECT x.column_name AS x_column, f.column_name AS facet_column, x.cell AS x_value, x.product,
    f.cell AS facet_value, count(*) AS buyers, avg(x.income) AS mean_income,
    mean_income - 1.96 * stddev_samp(x.income) / sqrt(buyers) AS ci_low,
    mean_income + 1.96 * stddev_samp(x.income) / sqrt(buyers) AS ci_high
FROM {_unpivot_sql(["education", "weekly_usage", "fitness"], "INT")} x
    JOIN {_unpivot_sql(CATEGORICAL_FEATURES, "VARCHAR")} f USING (row_no)
WHERE x.income IS NOT NULL AND x.product IS NOT NULL GROUP BY 1, 2, 3, 4, 5"""


def bootstrap_mean_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean age by usage, product and gender, with 95% bootstrap confidence intervals."""
    group_columns = ["weekly_usage", "product", "gender"]
    intervals_df = bootstrap.bootstrap_mean_intervals(
        _read_buyers(spark, data_dir), "age", group_columns
    )
    return _rename_buyer_columns(intervals_df, mean_value="mean_age")


def impute_central(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values with the median for features with outliers, and the mean or mode otherwise."""
    buyers_df = _read_buyers(spark, data_dir)
    fill_values = features.compute_fill_values(
        buyers_df,
        mean=["education", "weekly_usage"],
        median=["age", "income", "miles"],
        mode=["product", *CATEGORICAL_FEATURES, "fitness"],
    )
    return features.fill_missing(buyers_df, fill_values)


_FILL_VALUES_SQL = {
    **{
        name: f"(SELECT avg({name}) FROM fitness_buyers)"
        for name in ("education", "weekly_usage")
    },
    **{
        name: f"(SELECT median({name}::DOUBLE) FROM fitness_buyers)"
        for name in ("age", "income", "miles")
    },
    **{name: _mode_sql(name) for name in ("product", *CATEGORICAL_FEATURES, "fitness")},
}

IMPUTE_CENTRAL_SQL = f"""
SELECT * REPLACE ({", ".join(f"coalesce({name}, {fill}) AS {name}" for name, fill in _FILL_VALUES_SQL.items())})
FROM fitness_buyers"""


def prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute age and marital status and one-hot encode both categorical features for modelling."""
    buyers_df = _read_buyers(spark, data_dir)
    return features.prepare_features(
        buyers_df, CATEGORICAL_FEATURES, ["age"], {"marital_status": "Partnered"}
    ).as_lists()


PREPARE_FEATURES_SQL = f"""
WITH filled AS (
    SELECT * REPLACE (coalesce(age, {_FILL_VALUES_SQL["age"]}) AS age),
        ['gender_' || gender, 'marital_status_' || coalesce(marital_status, 'Partnered')] AS own
    FROM fitness_buyers),
levels AS (
    SELECT list_sort(list_distinct(list(own[1])))[2:] || list_sort(list_distinct(list(own[2])))[2:] AS labels
    FROM filled)
SELECT row_no, product, age, education, weekly_usage, fitness, income, miles,
    [list_contains(own, label) FOR label IN labels] AS indicators,
    [label FOR label IN labels IF list_contains(own, label)] AS true_indicators
FROM (SELECT *, (FROM levels) AS labels FROM filled)"""


def recommend_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend a product for every buyer, using a model trained without the holdout set."""
    buyers_df = _read_buyers(spark, data_dir).withColumn(
        "is_held_out", col("row_no") % HOLD_OUT_EVERY == 0
    )
    recommender = fit_recommender(
        buyers_df.where(~col("is_held_out")),
        "product",
        NUMERIC_FEATURES,
        CATEGORICAL_FEATURES,
    )
    return recommender.recommend(buyers_df).select(
        "row_no", "is_held_out", "product", PREDICTION
    )
