"""Compute the chart data for a gemstone price analysis."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame

from sightmill.profiling.density import binned_density, kernel_density
from sightmill.profiling.frequencies import counts_by_level
from sightmill.profiling.histograms import auto_histogram, histogram, pair_density
from sightmill.profiling.moments import correlation_matrix
from sightmill.profiling.quantiles import box_stats

STONE_MEASURES = ("carat", "depth_pct", "table_pct", "price", "x_mm", "y_mm", "z_mm")

# Clarity grades, ordered from worst to best.
CLARITY_LEVELS = ("cloudy", "veiled", "speckled", "clean", "bright", "pure")

CHARTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "price_histogram": lambda stones: auto_histogram(stones, ["price"]),
    "carat_histogram": lambda stones: histogram(stones, ["carat"]),
    "histogram_curves": lambda stones: binned_density(stones, ["price", "carat"]),
    "price_by_cut": lambda stones: box_stats(stones, ["price"], ["cut"]),
    "price_by_color": lambda stones: kernel_density(stones, "price", ["color"]),
    "carat_against_price": lambda stones: pair_density(
        stones, "carat", "price", ["cut"]
    ),
    "correlations": lambda stones: correlation_matrix(stones, STONE_MEASURES),
    "clarity_counts": lambda stones: counts_by_level(stones, "clarity", CLARITY_LEVELS),
}


def build_chart_tables(stones: DataFrame) -> dict[str, DataFrame]:
    """Build a DataFrame for each chart in ``CHARTS``. Their initial scans are independent and run concurrently."""
    with_session = inheritable_thread_target(stones.sparkSession)
    with ThreadPoolExecutor(len(CHARTS)) as pool:
        futures = {
            name: pool.submit(with_session(build_chart), stones)
            for name, build_chart in CHARTS.items()
        }
        return {name: future.result() for name, future in futures.items()}
