"""Test exact statistics against NumPy and pandas, and estimates against their documented error bounds."""

import math
from collections import Counter
from datetime import date
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, lit, when

from sightmill.operators.ordering import with_running_totals
from sightmill.plans.price_study import CHARTS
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
from sightmill.profiling.recommender import Recommender, fit_recommender
from sightmill.queries import buyers, cleaning, gemstones, reports
from sightmill.schemas import STAGING_SCHEMA
from sightmill.session import settings
from tests.support import (
    NO_COALESCE_SETTINGS,
    assert_matches_sql,
    assert_same_rows,
    table,
    collect_tuples,
)


def read_pandas_table(data_dir, name):
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


@pytest.fixture(scope="module")
def numbers():
    """Return numeric data with edge-case column names, ties, a heavy tail, missing values and a large offset."""
    rng = np.random.default_rng(7)
    return pd.DataFrame(
        {
            "zip code": rng.integers(0, 12, 999).astype(float),
            "v1.5": rng.lognormal(0, 2, 999),
            "count": np.where(rng.random(999) < 0.3, np.nan, 1e6 + rng.random(999)),
        }
    )


def test_running_totals_accumulate_across_partitions(spark):
    rows = [(None if n % 3 else "a", n, n % 7) for n in range(500)]
    grouped_weights = pd.DataFrame(rows, columns=["group", "n", "weight"]).groupby(
        "group", dropna=False
    )["weight"]
    with settings(spark, NO_COALESCE_SETTINGS):
        weighted_df = table(
            spark, {"group": "string", "n": "int", "weight": "int"}, rows[::-1]
        )
        totals_df = with_running_totals(weighted_df, ["group"], ["n"], "weight").select(
            "n", "place", "running", "total"
        )
        expected_columns = (
            grouped_weights.cumcount() + 1,
            grouped_weights.cumsum(),
            grouped_weights.transform("sum"),
        )
        assert_same_rows(totals_df, zip(range(500), *expected_columns))


def test_describe_numeric_matches_pandas_across_partitions(spark, numbers):
    with settings(spark, NO_COALESCE_SETTINGS):
        summary_pdf = (
            quantiles.describe_numeric(spark.createDataFrame(numbers))
            .toPandas()
            .set_index("column_name")
        )
    assert np.allclose(
        summary_pdf.loc[numbers.columns], numbers.describe().T, rtol=1e-8
    )


def test_box_plot_stats_match_sql_across_partitions(spark, sample_dir):
    with settings(spark, NO_COALESCE_SETTINGS):
        assert_matches_sql(
            buyers.box_stats(spark, sample_dir), buyers.BOX_STATS_SQL, sample_dir
        )


def test_skewness_and_correlation_match_pandas(spark, numbers):
    measures_df = spark.createDataFrame(numbers.assign(constant=0.1))
    skewness_by_column = dict(
        collect_tuples(moments.column_skew(measures_df).drop("value_count"))
    )
    assert skewness_by_column == pytest.approx(
        {**numbers.skew(), "constant": 0.0}, abs=1e-6
    )
    expected = numbers.corr().stack()
    for a, b, _, correlation in collect_tuples(moments.correlation_matrix(measures_df)):
        assert correlation == pytest.approx(expected.get((a, b)), abs=1e-8)


def test_histograms_match_numpy_including_values_on_bin_edges(spark, numbers):
    numbers = numbers.assign(tenths=np.arange(999) % 31 / 10, constant=4.0)
    histogram_pdf = (
        histograms.histogram(spark.createDataFrame(numbers), list(numbers))
        .toPandas()
        .sort_values("bin_no")
    )
    for name in numbers:
        counts, edges = np.histogram(numbers[name].dropna(), 30)
        bins_pdf = histogram_pdf[histogram_pdf.column_name == name]
        assert (list(bins_pdf.value_count), list(bins_pdf.bin_low)) == (
            list(counts),
            list(edges[:-1]),
        )


def test_auto_histogram_includes_empty_bins_up_to_extreme_outlier(spark):
    values = [*range(100), 500_000]
    counts, _ = np.histogram(values, "fd")
    histogram_df = histograms.auto_histogram(
        table(spark, {"x": "int"}, [(value,) for value in values])
    )
    assert_same_rows(
        histogram_df.select("bin_no", "value_count"), enumerate(counts.tolist())
    )


def test_price_histogram_keeps_all_freedman_diaconis_bins_with_extreme_outlier(spark):
    prices = np.array([*range(1000), 20_000_000])
    counts, _ = np.histogram(prices, bins="fd")
    histogram_pdf = CHARTS["price_histogram"](
        table(spark, {"price": "int"}, prices[:, None].tolist())
    ).toPandas()
    assert (
        len(counts) > 200_000
        and histogram_pdf.sort_values("bin_no")["value_count"].tolist()
        == counts.tolist()
    )


def test_profiling_supports_mixed_scalar_types(spark):
    schema = {
        "a b": "bigint",
        "x.y": "float",
        "day": "date",
        "flag": "boolean",
        "cost": "decimal(30,2)",
    }
    rows = [
        (2**60, 0.0, date(2025, 1, 1), True, Decimal(10**25)),
        (2**60 + 1, -0.0, date(2025, 1, 1), None, Decimal(10**25 + 1)),
        (2**60 + 1, math.nan, None, False, Decimal(9)),
    ]
    mixed_types_df = table(spark, schema, rows)
    counts_df = (
        overview.profile_table(mixed_types_df)
        .orderBy("column_no")
        .select("null_count", "distinct_count")
    )
    assert collect_tuples(counts_df) == [(0, 2), (1, 1), (1, 1), (1, 2), (0, 3)]
    assert collect_tuples(frequencies.modes(mixed_types_df, list(schema))) == [
        (2**60 + 1, 0.0, date(2025, 1, 1), False, Decimal(9))
    ]


def test_wide_features_match_pandas_get_dummies(spark):
    people_pdf = pd.DataFrame(
        {
            "age": [20.0, np.nan, 31.0, 40.0],
            "port": ["S", "C", None, "Q.1"],
            "deck": ["B", None] * 2,
        }
    )
    prepared_features = features.prepare_features(
        spark.createDataFrame(people_pdf), ["port", "deck"], ["age"], {"deck": "A"}
    )
    expected = pd.get_dummies(
        people_pdf.fillna({"age": 31.0, "deck": "A"}),
        columns=["port", "deck"],
        drop_first=True,
    )
    pd.testing.assert_frame_equal(prepared_features.wide().toPandas(), expected)


def test_high_cardinality_categories_are_one_hot_encoded_as_lists(spark):
    prepared_features = features.prepare_features(
        spark.range(10_002).selectExpr("id", "-id AS code"), ["code"]
    )
    encoded_df = prepared_features.as_lists().where("id % 5000 = 1")
    summary_df = encoded_df.selectExpr(
        "id", "size(indicators)", "array_position(indicators, true)", "true_indicators"
    )
    expected = [
        (1, 10_001, 10_000, ["code_-1"]),
        (5001, 10_001, 5000, ["code_-5001"]),
        (10_001, 10_001, 0, []),
    ]
    assert_same_rows(summary_df, expected)
    with pytest.raises(ValueError, match="use one_hot_lists"):
        prepared_features.wide()


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    staged_pdf = read_pandas_table(data_dir, "staged_detections")
    estimates = collect_tuples(cleaning.approx_distinct_counts(spark, data_dir))
    assert sorted(name for name, _, _ in estimates) == sorted(STAGING_SCHEMA)
    for name, count, estimate in estimates:
        assert count == staged_pdf[name].count()
        assert estimate == pytest.approx(staged_pdf[name].nunique(), rel=0.05)


def test_approx_distinct_counts_are_accurate_at_high_cardinality(spark):
    assert overview.approx_distinct_counts(
        spark.range(500_000)
    ).first().approx_distinct == pytest.approx(500_000, 0.02)


def assert_rank_error_is_small(row, values):
    assert (row.value_count, row.min_value, row.max_value) == (
        len(values),
        values.min(),
        values.max(),
    )
    for name, fraction in quantiles.QUARTILES.items():
        assert (values < row[name]).sum() <= (fraction + 0.001) * len(values) + 1
        assert (values <= row[name]).sum() >= (fraction - 0.001) * len(values) - 1


def test_approx_quartiles_are_within_rank_error_bound(spark, data_dir):
    measures = ["confidence", "area_pixels", "bbox_area_ratio"]
    unpivoted_pdf = (
        read_pandas_table(data_dir, "warehouse_objects")
        .melt("class_name", measures)
        .dropna()
    )
    groups = dict(list(unpivoted_pdf.groupby(["class_name", "variable"])["value"]))
    estimates = reports.approx_quartiles(spark, data_dir).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        assert_rank_error_is_small(row, groups[row.class_name, row.measure_name])


def test_approx_quartiles_are_accurate_after_merging_many_sketches(spark):
    estimate = quantiles.approx_quartiles(
        spark.range(0, 400_000, 1, 40), ["id"]
    ).first()
    assert_rank_error_is_small(estimate, np.arange(400_000))


def assert_density_is_close(curve_pdf, values):
    values = values[np.isfinite(values)].to_numpy(float)
    curve_pdf = curve_pdf.sort_values("point_no")
    if len(set(values)) < 2:
        assert curve_pdf.empty
        return
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    grid = np.linspace(values.min(), values.max(), 200)
    exact_kde = (
        np.exp(-(((grid[:, None] - values) / bandwidth) ** 2) / 2).mean(axis=1)
        / bandwidth
        / math.sqrt(2 * math.pi)
    )
    assert np.allclose(curve_pdf.grid_value, grid) and np.allclose(
        curve_pdf.bandwidth, bandwidth
    )
    assert (curve_pdf.density >= 0).all() and np.abs(
        curve_pdf.density - exact_kde
    ).max() <= 0.01 * exact_kde.max()


def test_binned_density_error_is_within_one_percent_of_peak(spark, data_dir):
    gemstones_pdf = read_pandas_table(data_dir, "gemstones")
    curves_pdf = gemstones.approx_density(spark, data_dir).toPandas()
    for name in ("price", "carat"):
        assert_density_is_close(
            curves_pdf[curves_pdf.column_name == name], gemstones_pdf[name]
        )


def test_binned_density_is_accurate_for_low_cardinality_measures(spark, data_dir):
    buyers_pdf = read_pandas_table(data_dir, "fitness_buyers")
    curves_pdf = buyers.measure_densities(spark, data_dir).toPandas()
    for name in buyers.NUMERIC_FEATURES:
        assert_density_is_close(
            curves_pdf[curves_pdf.column_name == name], buyers_pdf[name]
        )


def test_binned_density_is_accurate_when_peak_is_between_grid_points(spark):
    values = pd.Series(
        [-1e6, *np.random.default_rng(8).normal(700, 300, 50_000), 1e6], name="x"
    )
    assert_density_is_close(
        density.binned_density(
            spark.createDataFrame(values.to_frame()), ["x"]
        ).toPandas(),
        values,
    )


def assert_interval_is_plausible(row, values):
    """Check the interval against the exact resampled-sum distribution (n-fold convolution of the empirical PMF)."""
    sample_size, min_value = len(values), values.min()
    support_size = sample_size * (values.max() - min_value) + 1
    pmf = np.fft.irfft(
        np.fft.rfft(np.bincount(values - min_value) / sample_size, 2 * support_size)
        ** sample_size
    )[:support_size]
    ci_low_min, ci_low_max, ci_high_min, ci_high_max = (
        min_value
        + np.searchsorted(pmf.cumsum(), [0.005, 0.06, 0.94, 0.995]) / sample_size
    )
    assert (
        ci_low_min - 1e-9 <= row.ci_low <= ci_low_max + 1e-9
        and ci_high_min - 1e-9 <= row.ci_high <= ci_high_max + 1e-9
    )


def test_bootstrap_intervals(spark, data_dir):
    group_keys = ["weekly_usage", "product", "gender"]
    groups = dict(
        list(
            read_pandas_table(data_dir, "fitness_buyers")
            .dropna(subset="age")
            .groupby(group_keys)["age"]
        )
    )
    intervals = buyers.bootstrap_mean_intervals(spark, data_dir).collect()
    assert len(intervals) == len(groups)
    for row in intervals:
        ages = groups[row[:3]].to_numpy(int)
        assert (row.buyers, row.mean_age) == (len(ages), pytest.approx(ages.mean()))
        if len(ages) == 1:
            assert (row.ci_low, row.ci_high) == (None, None)
        elif len(ages) < 30:
            assert ages.min() <= row.ci_low <= row.ci_high <= ages.max()
        else:
            assert_interval_is_plausible(row, ages)


@pytest.mark.parametrize("values_per_shard", [1, 37, 2048])
def test_resample_size_equals_group_size(spark, values_per_shard):
    value_counts_df = spark.range(300).selectExpr(
        "id < 100 AS small", "double(id) AS number", "1 + id % 2 AS tally"
    )
    sums_df = bootstrap.compute_resample_sums(
        value_counts_df, ["small"], 50, values_per_shard=values_per_shard
    )
    assert_same_rows(
        sums_df.groupBy("small", "drawn").count(), [(True, 150, 50), (False, 300, 50)]
    )


def test_sharded_bootstrap_is_accurate_and_deterministic_per_seed(spark):
    def compute_interval(num_partitions, seed):
        values_df = spark.range(0, 600, 1, num_partitions).withColumn("group", lit("a"))
        return bootstrap.bootstrap_mean_intervals(
            values_df, "id", ["group"], seed=seed, values_per_shard=50
        ).first()

    baseline = compute_interval(num_partitions=2, seed=1)
    assert_interval_is_plausible(baseline, np.arange(600))
    assert (
        baseline
        == compute_interval(num_partitions=7, seed=1)
        != compute_interval(num_partitions=2, seed=2)
    )


def test_recommender_beats_best_seller_baseline_on_holdout_set(spark, sample_dir):
    rows = [
        row
        for row in buyers.recommend_product(spark, sample_dir).collect()
        if row.product
    ]
    ((best_seller, _),) = Counter(
        row.product for row in rows if not row.is_held_out
    ).most_common(1)
    accuracy_gains = [
        (row.product == row.predicted_product) - (row.product == best_seller)
        for row in rows
        if row.is_held_out
    ]
    assert len(accuracy_gains) >= 500 and np.mean(accuracy_gains) >= 0.15


def test_holdout_labels_do_not_leak_into_recommendations(spark, odd_dir, tmp_path):
    relabeled_df = spark.read.parquet(f"{odd_dir}/fitness_buyers.parquet").withColumn(
        "product", when(col("row_no") % 5 == 0, "secret").otherwise(col("product"))
    )
    relabeled_df.write.parquet(str(tmp_path / "fitness_buyers.parquet"))
    before_df, after_df = (
        buyers.recommend_product(spark, folder).drop("product")
        for folder in (odd_dir, str(tmp_path))
    )
    assert_same_rows(before_df, after_df)
    assert {row.predicted_product for row in before_df.collect()} <= {"A", "B", "b"}


@pytest.mark.parametrize("product", [None, "only one"])
def test_recommender_handles_all_null_or_single_class_labels(spark, product):
    train_df = table(
        spark, {"product": "string", "age": "int"}, [(product, 30), (product, None)]
    )
    predictions_df = fit_recommender(train_df, "product", ["age"], []).recommend(
        train_df
    )
    assert (
        collect_tuples(predictions_df.select("predicted_product")) == [(product,)] * 2
    )


def test_saved_recommender_scores_new_customers(spark, tmp_path):
    feature_schema = {"age": "int", "gender": "string"}
    train_df = table(
        spark,
        {"product": "string", **feature_schema},
        [("slow", 70, "f"), ("fast", 20, "m")] * 5,
    )
    fit_recommender(train_df, "product", ["age"], ["gender"]).model.save(
        str(tmp_path / "model")
    )
    recommender = Recommender(PipelineModel.load(str(tmp_path / "model")))
    predictions_df = recommender.recommend(
        table(spark, feature_schema, [(70, "new"), (None, "m")])
    )
    assert collect_tuples(predictions_df) == [(70, "new", "slow"), (None, "m", "fast")]


def test_price_study_returns_data_for_every_chart(spark, sample_dir):
    charts_df = gemstones.gem_chart_tables(spark, sample_dir).checkpoint()
    assert {name for (name,) in collect_tuples(charts_df.select("chart"))} == set(
        CHARTS
    )
    carat_histogram_df = charts_df.where("chart = 'carat_histogram'").select(
        "bin_no", "bin_low", "bin_high", "value_count"
    )
    assert_matches_sql(
        carat_histogram_df, gemstones.HISTOGRAM_FIXED_BINS_SQL, sample_dir
    )
    medians_df = charts_df.where(
        "chart = 'price_by_cut' AND group_column = 'cut'"
    ).select("group_value", "median_value")
    assert_same_rows(
        medians_df,
        read_pandas_table(sample_dir, "gemstones")
        .groupby("cut")["price"]
        .median()
        .items(),
    )


def test_price_study_returns_only_fixed_rows_for_empty_input(spark, empty_dir):
    charts_df = gemstones.gem_chart_tables(spark, empty_dir)
    assert_same_rows(
        charts_df.groupBy("chart").count(),
        [("correlations", 49), ("clarity_counts", 6)],
    )
