"""Build the directed call graph, with call count and total duration per caller and callee."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, when

from dialgraph.functions.phone import MOBILE, MobileRule
from dialgraph.operators.calls import orient_calls, filter_person_calls


def build_edge_reports(
    merged_calls: DataFrame, rule: MobileRule = MOBILE, within: Sequence[str] = ()
) -> DataFrame:
    """Aggregate total duration and call count per edge and reporting endpoint."""
    return (
        orient_calls(filter_person_calls(merged_calls, rule), within)
        .groupBy(*within, "src", "dst", "reporter")
        .agg(F.sum("call_time").alias("calltime_sum"), count("*").alias("calltime_cnt"))
    )


def build_paired_reports(
    merged_calls: DataFrame, rule: MobileRule = MOBILE, within: Sequence[str] = ()
) -> DataFrame:
    """Pivot both endpoints' reports into one row; a missing report has 0 calls and null duration.

    An edge can only be reported by its two endpoints, so one aggregation per edge is enough.
    """
    agg_exprs = []
    for endpoint in ("src", "dst"):
        is_reporter = col("reporter") == col(endpoint)
        agg_exprs.append(
            F.sum(when(is_reporter, col("call_time"))).alias(f"{endpoint}_sum")
        )
        agg_exprs.append(count_if(is_reporter).alias(f"{endpoint}_cnt"))
    return (
        orient_calls(filter_person_calls(merged_calls, rule), within)
        .groupBy(*within, "src", "dst")
        .agg(*agg_exprs)
    )


def reconcile_reports(
    paired_reports: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Keep one report per edge, preferring more calls, then longer duration, then the caller's.

    Both reports describe the same calls, so summing them would double-count.
    """
    use_caller_report = (col("src_cnt") > col("dst_cnt")) | (
        (col("src_cnt") == col("dst_cnt")) & (col("src_sum") >= col("dst_sum"))
    )

    def select_preferred(caller_col: str, callee_col: str) -> Column:
        return when(use_caller_report, col(caller_col)).otherwise(col(callee_col))

    return paired_reports.select(
        *within,
        "src",
        "dst",
        select_preferred("src_sum", "dst_sum").alias("calltime_sum"),
        select_preferred("src_cnt", "dst_cnt").alias("calltime_cnt"),
        select_preferred("src", "dst").alias("reporter"),
    )


def build_edges(
    merged_calls: DataFrame, rule: MobileRule = MOBILE, within: Sequence[str] = ()
) -> DataFrame:
    """Build the edge table from merged calls, with one row per caller and callee."""
    return reconcile_reports(
        build_paired_reports(merged_calls, rule, within), within
    ).drop("reporter")


def find_double_reported_edges(reports: DataFrame) -> DataFrame:
    """Pivot the output of ``build_edge_reports`` and keep edges reported by both endpoints."""
    agg_exprs = [
        F.max(when(col("reporter") == col(endpoint), col(f"calltime_{measure}"))).alias(
            f"{endpoint}_{measure}"
        )
        for endpoint in ("src", "dst")
        for measure in ("sum", "cnt")
    ]
    return (
        reports.groupBy("src", "dst")
        .agg(*agg_exprs)
        .dropna(subset=["src_cnt", "dst_cnt"])
    )


def edges_from_prefix(edges: DataFrame, prefix: str) -> DataFrame:
    """Return edges whose caller number starts with ``prefix``."""
    return edges.filter(col("src").startswith(prefix))


def edges_to(edges: DataFrame, number: str | None = None) -> DataFrame:
    """Return the incoming edges of ``number``, by default the number with the highest in-degree."""
    if number is not None:
        return edges.filter(col("dst") == number)
    top_callee = edges.groupBy("dst").count().orderBy(desc("count"), "dst").limit(1)
    return edges.filter(col("dst") == top_callee.select("dst").scalar())
