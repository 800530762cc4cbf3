"""Change history (SCD Type 2) of each subscriber's account attributes.

A *run* is a sequence of consecutive observations of one attribute with the same value. It is valid
from its first observation until the first observation of the next run.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lag,
    lead,
    lit,
    max_by,
    struct,
    to_date,
    when,
)

from dialgraph import schemas
from dialgraph.functions.text import is_blank, is_non_empty
from dialgraph.functions.times import parse_timestamp
from dialgraph.operators.dumps import BAD_JSON, BLANK, NO_OWNER, with_parsed_json
from dialgraph.schemas import OWNER

UNDATED = "undated"

_ATTRIBUTE_KEY = (OWNER, "field_name")


def parse_accounts(lines: DataFrame) -> DataFrame:
    """Parse owner, ``taken_at`` and ``account``. Invalid lines get a ``fault`` and keep their text."""
    schema = f"{OWNER} STRING, created_time STRING, task_data STRUCT<{schemas.ACCOUNT_SECTION}>"
    taken_at = parse_timestamp(col("dump.created_time"))
    reject_reason = (
        when(
            col("dump").isNull(), when(is_blank(col("line")), BLANK).otherwise(BAD_JSON)
        )
        .when(~is_non_empty(col("dump")[OWNER]), NO_OWNER)
        .when(taken_at.isNull(), UNDATED)
    )
    return with_parsed_json(lines, schema).select(
        "line_id",
        "file_name",
        f"dump.{OWNER}",
        taken_at.alias("taken_at"),
        col("dump.task_data.account_info").alias("account"),
        reject_reason.alias("fault"),
        when(reject_reason.isNotNull(), col("line")).alias("line"),
    )


def extract_observations(parsed: DataFrame) -> DataFrame:
    """Return one value per owner, attribute and dump time; the highest ``line_id`` breaks ties.

    Null counts as a value. A dump that omits an attribute produces no observation for it.
    """
    attributes = parsed.filter("fault IS NULL").select(
        "line_id",
        OWNER,
        "taken_at",
        explode("account").alias("field_name", "field_value"),
    )
    latest_value = max_by("field_value", "line_id").alias("field_value")
    return attributes.groupBy(*_ATTRIBUTE_KEY, "taken_at").agg(latest_value)


def build_attribute_history(observations: DataFrame) -> DataFrame:
    """Return one row per run with ``valid_from``, exclusive ``valid_to``, ``last_seen`` and count.

    An autodialler's dumps would skew a single task, so runs are first built per day. Only each
    day's first and last run, which may extend into another day, are then merged across days.
    """
    intervals = observations.select(
        *_ATTRIBUTE_KEY,
        to_date("taken_at").alias("day"),
        "field_value",
        col("taken_at").alias("valid_from"),
        lit(None).cast("timestamp_ntz").alias("valid_to"),
        col("taken_at").alias("last_seen"),
        lit(1).alias("observation_cnt"),
    )
    daily_runs = _merge_adjacent_intervals(intervals, *_ATTRIBUTE_KEY, "day")
    is_interior = "run > 1 AND valid_to IS NOT NULL"
    boundary_runs = _merge_adjacent_intervals(
        daily_runs.filter(f"NOT ({is_interior})"), *_ATTRIBUTE_KEY
    )
    return boundary_runs.unionByName(daily_runs.filter(is_interior).drop("day")).drop(
        "run"
    )


def accounts_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the point-in-time value and ``valid_from`` of every attribute known at ``as_of``."""
    as_of_ts = lit(as_of.isoformat()).cast("timestamp_ntz")
    not_expired = col("valid_to").isNull() | (as_of_ts < col("valid_to"))
    snapshot = history.filter((col("valid_from") <= as_of_ts) & not_expired)
    return snapshot.select(*_ATTRIBUTE_KEY, "field_value", "valid_from")


def _merge_adjacent_intervals(runs: DataFrame, *keys: str) -> DataFrame:
    """Merge each open run with the next if their values match, close the rest, and number them."""
    window = Window.partitionBy(*keys).orderBy("valid_from")
    previous = lag(struct("field_value", col("valid_to").isNull().alias("is_open")))
    continues_run = expr(
        "before.is_open AND before.field_value <=> field_value"
    ).eqNullSafe(True)
    return (
        runs.withColumn("before", previous.over(window))
        .withColumn("run", F.sum((~continues_run).cast("int")).over(window))
        .groupBy(*keys, "run", "field_value")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max("valid_to").alias("valid_to"),
            F.max("last_seen").alias("last_seen"),
            F.sum("observation_cnt").alias("observation_cnt"),
        )
        .withColumn("valid_to", coalesce("valid_to", lead("valid_from").over(window)))
    )
