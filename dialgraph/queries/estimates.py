"""Approximate queries that trade a small, bounded error for far less shuffling."""

from pyspark.sql import DataFrame, SparkSession

from dialgraph.operators import sketches
from dialgraph.operators.calls import get_latest_calls
from dialgraph.queries import inputs
from dialgraph.sources.tables import read_table
from dialgraph.sources.workspace import materialize


def approx_monthly_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct subscribers, peers and pairs per month and overall from stored sketches."""
    monthly_sketches = sketches.build_monthly_sketches(
        read_table(spark, data_dir, "call_records")
    )
    return sketches.estimate_monthly_reach(
        materialize(monthly_sketches, "monthly-summaries")
    )


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of call duration per location and direction."""
    return sketches.estimate_duration_quantiles(
        get_latest_calls(read_table(spark, data_dir, "call_records"))
    )


def approx_frequent_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter peers (service, masked and dialler numbers) that would become hubs."""
    return sketches.find_frequent_peers(read_table(spark, data_dir, "call_records"))


def approx_two_hop_overdue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many overdue borrowers are within two hops of each number."""
    links = inputs.load_contact_links(spark, data_dir)
    return sketches.two_hop_overdue(
        links, inputs.load_overdue_watchlist(spark, data_dir)
    )
