"""Credit scorecard: risk indicator binning, weight of evidence (WoE) and applicant drift.

Bin shares use additive smoothing with a pseudocount of 0.5, so empty bins have a finite logarithm.
Drift detection and scoring of new applicants need only the saved bins.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count_if,
    expr,
    floor,
    get,
    greatest,
    lit,
    log,
    log1p,
    signum,
    size,
    sort_array,
    struct,
    zeroifnull,
)

from dialgraph.operators.keyed import with_preceding_weight_sum
from dialgraph.schemas import OWNER
from dialgraph.sources.workspace import save_table, scratch_space

INDICATORS = (
    "call_cnt",
    "outgoing_share",
    "night_share",
    "contact_cnt",
    "mutual_cnt",
    "overdue_contact_cnt",
    "overdue_seconds",
)
BINS = 10


def fit_bins(
    subscribers: DataFrame,
    path: str,
    num_bins: int = BINS,
    indicators: Sequence[str] = INDICATORS,
) -> DataFrame:
    """Fit, save and return exact quantile bins for each indicator from ``build_risk_features``.

    Equal values share a bin, so bin numbers may have gaps. ``woe`` is the log ratio of a bin's
    share of non-overdue subscribers to its share of overdue ones. ``information_value`` measures
    how well the indicator as a whole separates the two classes.
    """
    with scratch_space(subscribers.sparkSession, "scorecard") as scratch:
        value_counts = (
            _unpivot_indicators(subscribers, indicators, "is_overdue")
            .groupBy("indicator", "value")
            .agg(F.count("*").alias("holders"), count_if("is_overdue").alias("overdue"))
        )
        value_counts, total = scratch.save_measured(value_counts, F.sum("holders"))
        subscriber_count = max(1, (total or 0) // len(indicators))
        log_bucket = floor(signum("value") * log1p(F.abs("value")) * 1024)
        ranked = with_preceding_weight_sum(
            value_counts, ["indicator"], log_bucket, "value", col("holders")
        )
        bin_index = expr(
            f"int(weight_before * {num_bins} div {subscriber_count})"
        ).alias("bin")
        binned = ranked.groupBy("indicator", bin_index).agg(
            F.min("value").alias("lower_bound"),
            F.sum("holders").alias("subscriber_cnt"),
            F.sum("overdue").alias("overdue_cnt"),
        )
        bad_share = _smoothed_share(col("overdue_cnt"))
        good_share = _smoothed_share(col("subscriber_cnt") - col("overdue_cnt"))
        woe_bins = binned.withColumn("woe", log(good_share / bad_share))
        return save_table(
            _with_divergence(woe_bins, good_share, bad_share, "information_value"), path
        )


def applicant_drift(saved_bins: DataFrame, applicants: DataFrame) -> DataFrame:
    """Add each bin's ``applicant_cnt`` and its indicator's ``drift``.

    Drift is the population stability index (PSI). A value above 0.25 usually means the applicant
    population has shifted too far for the scorecard to remain valid.
    """
    applicant_counts = (
        _assign_bins(saved_bins, applicants).groupBy("indicator", "bin").count()
    )
    bin_counts = saved_bins.join(applicant_counts, ["indicator", "bin"], "left")
    bin_counts = bin_counts.withColumn("applicant_cnt", zeroifnull("count"))
    shares = _smoothed_share(col("applicant_cnt")), _smoothed_share(
        col("subscriber_cnt")
    )
    count_columns = ("subscriber_cnt", "overdue_cnt", "applicant_cnt")
    return _with_divergence(bin_counts, *shares, "drift").select(
        "indicator",
        "bin",
        "lower_bound",
        *count_columns,
        "woe",
        "information_value",
        "drift",
    )


def applicant_points(saved_bins: DataFrame, applicants: DataFrame) -> DataFrame:
    """Sum the WoE of each applicant's bins into ``points``. Fewer points mean higher risk.

    ``weakest_indicator`` is the reason code: the indicator with the lowest WoE, ties broken by name.
    """
    weakest = F.min(struct("woe", "indicator"))["indicator"].alias("weakest_indicator")
    return (
        _assign_bins(saved_bins, applicants)
        .groupBy(OWNER)
        .agg(F.sum("woe").alias("points"), weakest)
    )


def _unpivot_indicators(
    features: DataFrame, indicators: Sequence[str], *id_columns: str
) -> DataFrame:
    double_features = features.select(
        *id_columns, *(col(name).cast("double") for name in indicators)
    )
    return double_features.unpivot(
        list(id_columns), list(indicators), "indicator", "value"
    )


def _assign_bins(saved_bins: DataFrame, applicants: DataFrame) -> DataFrame:
    """Assign each indicator value to the last bin with ``lower_bound <= value``, else the first."""
    sorted_bins = sort_array(collect_list(struct("lower_bound", "bin", "woe"))).alias(
        "ladder"
    )
    # Safe to broadcast: the lookup has one small row per indicator.
    bin_lookup = broadcast(saved_bins.groupBy("indicator").agg(sorted_bins))
    numeric_columns = [
        name
        for name, dtype in applicants.dtypes
        if dtype in ("int", "bigint", "double")
    ]
    bin_position = size(
        F.filter("ladder", lambda entry: entry["lower_bound"] <= col("value"))
    )
    return (
        _unpivot_indicators(applicants, numeric_columns, OWNER)
        .join(bin_lookup, "indicator")
        .withColumn("step", get("ladder", greatest(bin_position - 1, lit(0))))
        .select(OWNER, "indicator", "step.bin", "step.woe")
    )


def _smoothed_share(count: Column) -> Column:
    return (count + 0.5) / F.sum(count + 0.5).over(Window.partitionBy("indicator"))


def _with_divergence(
    binned: DataFrame, p: Column, q: Column, output_column: str
) -> DataFrame:
    terms = binned.withColumn(output_column, (p - q) * log(p / q))
    return terms.withColumn(
        output_column, F.sum(output_column).over(Window.partitionBy("indicator"))
    )
