"""Price analysis queries on the ``gemstones`` table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from sightmill.operators.relational import stack
from sightmill.plans.price_study import (
    CLARITY_LEVELS,
    STONE_MEASURES,
    build_chart_tables,
)
from sightmill.profiling import density, frequencies, histograms, moments, quantiles
from sightmill.queries.buyers import grid_bin_sql, histogram_sql
from sightmill.sources.dataset import read_table


def _unpivot_sql(columns: Sequence[str]) -> str:
    """Build SQL that unpivots to one row per gemstone and column, replacing non-finite ``cell`` values with null."""
    selects = (
        f"SELECT row_no, cut, '{name}' AS column_name, if(isfinite({name}), {name}::DOUBLE, NULL) AS cell "
        "FROM gemstones"
        for name in columns
    )
    return f"({' UNION ALL '.join(selects)})"


_MEASURE_NAMES_SQL = f"(SELECT unnest({list(STONE_MEASURES)}) AS column_name)"


def _read_gemstones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "gemstones")


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each measure."""
    return quantiles.describe_numeric(_read_gemstones(spark, data_dir), STONE_MEASURES)


DESCRIBE_NUMERIC_SQL = f"""
SELECT column_name, count(cell) AS value_count, avg(cell) AS mean_value, stddev_samp(cell) AS std_value,
    min(cell) AS min_value, quantile_cont(cell, 0.25) AS q1, median(cell) AS median_value,
    quantile_cont(cell, 0.75) AS q3, max(cell) AS max_value
FROM {_MEASURE_NAMES_SQL} LEFT JOIN {_unpivot_sql(STONE_MEASURES)} USING (column_name) GROUP BY column_name"""


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation for each pair of measures."""
    return moments.correlation_matrix(_read_gemstones(spark, data_dir), STONE_MEASURES)


CORRELATION_MATRIX_SQL = " UNION ALL ".join(
    f"""
    SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS pair_count,
        CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS correlation
    FROM gemstones WHERE isfinite({a}) AND isfinite({b})"""
    for a in STONE_MEASURES
    for b in STONE_MEASURES
)


def counts_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count gemstones per clarity grade, in grade order."""
    counts_df = frequencies.counts_by_level(
        _read_gemstones(spark, data_dir), "clarity", CLARITY_LEVELS
    )
    return counts_df.withColumnRenamed("row_count", "stones")


COUNTS_BY_LEVEL_SQL = f"""
SELECT clarity,
    (row_number() OVER (ORDER BY list_position({list(CLARITY_LEVELS)}, clarity) NULLS LAST, clarity))::INT
        AS level_no,
    count(row_no) AS stones
FROM (SELECT unnest({list(CLARITY_LEVELS)}) AS clarity) FULL JOIN gemstones USING (clarity)
WHERE clarity IS NOT NULL GROUP BY clarity"""


def box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gemstones whose price or table percentage is an IQR outlier for their cut."""
    return quantiles.box_outliers(
        _read_gemstones(spark, data_dir),
        ["price", "table_pct"],
        by=["cut"],
        keep=["row_no"],
    )


BOX_OUTLIERS_SQL = f"""
SELECT row_no, column_name AS measure_name, cut, cell AS measure_value,
    if(cell < low_fence, 'low', 'high') AS side, if(cell < low_fence, low_fence, high_fence) AS fence
FROM (
    SELECT *, quantile_cont(cell, 0.25) OVER own AS q1, quantile_cont(cell, 0.75) OVER own AS q3,
        q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence
    FROM {_unpivot_sql(["price", "table_pct"])} WHERE cut IS NOT NULL WINDOW own AS (PARTITION BY column_name, cut))
WHERE cell < low_fence OR cell > high_fence"""


def histogram_fixed_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of carat weight with 30 equal-width bins."""
    return histograms.histogram(_read_gemstones(spark, data_dir), ["carat"]).drop(
        "column_name"
    )


HISTOGRAM_FIXED_BINS_SQL = f"""
SELECT * EXCLUDE (column_name)
FROM ({histogram_sql(f"(FROM {_unpivot_sql(['carat'])} WHERE cell IS NOT NULL)", "30")})"""


def pair_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram of carat weight and price per cut on a 30 x 30 grid."""
    histogram_df = histograms.pair_density(
        _read_gemstones(spark, data_dir), "carat", "price", ["cut"]
    )
    return histogram_df.withColumnRenamed("row_count", "stones")


PAIR_DENSITY_SQL = f"""
SELECT cut, {grid_bin_sql("carat", "least_carat", "most_carat")} AS carat_bin,
    {grid_bin_sql("price", "least_price", "most_price")} AS price_bin, count(*) AS stones
FROM (
    SELECT *, min(carat) OVER () AS least_carat, max(carat) OVER () AS most_carat,
        min(price::DOUBLE) OVER () AS least_price, max(price::DOUBLE) OVER () AS most_price
    FROM gemstones WHERE cut IS NOT NULL AND price IS NOT NULL AND isfinite(carat))
GROUP BY 1, 2, 3"""


def density_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of price per colour grade, as used in a violin plot."""
    density_df = density.kernel_density(
        _read_gemstones(spark, data_dir), "price", ["color"]
    )
    return density_df.withColumnRenamed("grid_value", "grid_price")


DENSITY_BY_GROUP_SQL = """
WITH curves AS (
    SELECT color, stddev_samp(price) * pow(count(price), -0.2) AS bandwidth,
        min(price) - 2 * bandwidth AS lo, max(price) + 2 * bandwidth AS hi
    FROM gemstones GROUP BY color HAVING min(price) < max(price)),
points AS (
    SELECT *, lo + point_no * ((hi - lo) / 99) AS grid_price
    FROM (SELECT *, unnest(range(100))::INT AS point_no FROM curves))
SELECT * REPLACE (if(density < 1e-30, 0, density) AS density)
FROM (
    SELECT color, point_no, grid_price, bandwidth,
        avg(exp(-pow((grid_price - price) / bandwidth, 2) / 2) / (bandwidth * sqrt(2 * pi()))) AS density
    FROM points JOIN gemstones USING (color) GROUP BY ALL)"""


def approx_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute binned density estimates of price and carat weight, accurate to 1% of the peak density."""
    return density.binned_density(_read_gemstones(spark, data_dir), ["price", "carat"])


def gem_chart_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all chart tables of the price analysis. Columns that a chart doesn't use are null."""
    chart_dfs = build_chart_tables(_read_gemstones(spark, data_dir))
    return stack(
        [df.select(lit(name).alias("chart"), "*") for name, df in chart_dfs.items()]
    )
