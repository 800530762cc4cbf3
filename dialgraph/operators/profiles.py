"""Deduplicate profiles from multiple dumps to one per subscriber."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, struct

from dialgraph.schemas import OWNER, PROFILE_FIELDS


def get_earliest_profiles(profiles: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return the full profile from each owner's earliest dump. Undated dumps sort last."""
    earliest = min_by(struct(*PROFILE_FIELDS), struct(*_oldest_first_order()))
    return _unpack_profile(
        profiles.groupBy(*within, OWNER).agg(earliest.alias("profile")), within
    )


def get_most_complete_profiles(
    profiles: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Return each owner's most complete profile, with the owner's earliest ``created_time``.

    Null fields are not filled from other dumps, which may describe a previous holder of the number.
    """
    most_complete = most_complete_dump().withField(
        "created_time", F.min("created_time")
    )
    return _unpack_profile(
        profiles.groupBy(*within, OWNER).agg(most_complete.alias("profile")), within
    )


def most_complete_dump() -> Column:
    """Aggregate to the profile and ``dump_id`` with fewest nulls, breaking ties by earliest dump."""
    null_count = sum(col(name).isNull().cast("int") for name in PROFILE_FIELDS)
    return min_by(
        struct(*PROFILE_FIELDS, "dump_id"), struct(null_count, *_oldest_first_order())
    )


def _oldest_first_order() -> list[Column]:
    return [col("created_time").isNull(), col("created_time"), col("dump_id")]


def _unpack_profile(merged_profiles: DataFrame, within: Sequence[str]) -> DataFrame:
    fields = [f"profile.{name}" for name in PROFILE_FIELDS]
    return merged_profiles.select(
        *within, OWNER, *fields, lit(True).alias("file_people")
    )
