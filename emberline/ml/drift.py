"""Feature drift between baseline and live data, measured by the population stability index (PSI)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, explode, greatest, lit, log

from emberline.functions.numeric import equal_width_bin
from emberline.operators.profiling import infer_column_roles, finite_ranges, melt

DRIFT_BINS = 10
DRIFT_THRESHOLD = 0.2
# Lower bound on bin fractions, which keeps the logarithm finite for empty bins.
_MIN_BIN_FRACTION = 0.0001


def psi_term(live_fraction: Column, baseline_fraction: Column) -> Column:
    """Return one bin's contribution to the PSI."""
    p, q = (
        greatest(fraction, lit(_MIN_BIN_FRACTION))
        for fraction in (live_fraction, baseline_fraction)
    )
    return (p - q) * log(p / q)


def compute_feature_drift(
    baseline: DataFrame,
    live: DataFrame,
    features: Sequence[str],
    threshold: float = DRIFT_THRESHOLD,
) -> DataFrame:
    """Return ``feature``, ``score`` (PSI), ``threshold`` and ``detected``. The score is null if either input is empty.

    Categorical features get one bin per value, and numeric features get equal-width bins over the baseline range.
    Missing values go in a separate bin.
    """
    numeric_cols = infer_column_roles(baseline.select(*features)).numeric
    ranges = finite_ranges(baseline, numeric_cols) if numeric_cols else {}
    combined = baseline.select(*features, lit(False).alias("_live")).union(
        live.select(*features, lit(True))
    )
    binned = combined.withColumns(
        {
            name: equal_width_bin(name, *bounds, DRIFT_BINS)
            for name, bounds in ranges.items()
        }
    )
    counts = (
        melt(binned, features, "string", "bin", ["_live"])
        .groupBy("column_name", "bin")
        .agg(count_if("_live").alias("live"), count_if(~col("_live")).alias("baseline"))
    )
    totals = counts.groupBy("column_name").agg(
        F.sum("live").alias("all_live"), F.sum("baseline").alias("all_baseline")
    )
    term = psi_term(
        col("live") / col("all_live"), col("baseline") / col("all_baseline")
    )
    # Totals and scores have one row per feature, so they are safe to broadcast.
    counts_with_totals = counts.join(
        broadcast(totals.filter("all_live > 0 AND all_baseline > 0")), "column_name"
    )
    scores = counts_with_totals.groupBy(col("column_name").alias("feature")).agg(
        F.sum(term).alias("score")
    )
    feature_names = baseline.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(features))).alias("feature")
    )
    return feature_names.join(broadcast(scores), "feature", "left").withColumns(
        {"threshold": lit(threshold), "detected": col("score") > threshold}
    )
