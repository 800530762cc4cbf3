"""Parse raw JSON lines into profiles, calls, messages and account attributes.

Raw lines have the columns ``line_id``, ``file_name`` and ``line``. A dump is a line that is exactly
one JSON object with a non-empty owner; its ``line_id`` serves as its ``dump_id``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    count,
    count_if,
    explode,
    flatten,
    forall,
    lit,
    posexplode,
    size,
    when,
    zeroifnull,
)

from dialgraph import schemas
from dialgraph.functions.strict_json import parse_object_as_struct
from dialgraph.functions.text import is_blank, is_non_empty
from dialgraph.schemas import OWNER, PEER, PROFILE_FIELDS, START

BLANK = "blank"
BAD_JSON = "bad_json"
BAD_CALLS = "bad_calls"
NO_OWNER = "no_owner"


def with_parsed_json(lines: DataFrame, schema_ddl: str) -> DataFrame:
    """Add ``dump``: the line parsed with ``schema_ddl``, or null if it is not a JSON object.

    Parsing is wrapped in a generator because Catalyst would inline it from a projection into every
    downstream filter.
    """
    return lines.withColumn(
        "dump", explode(array(parse_object_as_struct(col("line"), schema_ddl)))
    )


def parse_dumps(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse each line once into its profile, ``calls`` and reject reason (``fault``), if any.

    Call sections are all-or-nothing: a single missing list or non-integer duration sets ``calls``
    to null, but the profile is kept. Only lines with a ``fault`` retain their raw text.
    ``keep`` lists extra columns to pass through, here and in ``extract_calls``.
    """
    months = col("dump.task_data.call_info")
    records = flatten(months["call_record"])
    has_valid_durations = forall(
        records["call_time"], lambda duration: duration.try_cast("bigint").isNotNull()
    )
    reject_reason = (
        when(
            col("dump").isNull(), when(is_blank(col("line")), BLANK).otherwise(BAD_JSON)
        )
        .when(col("calls").isNull(), BAD_CALLS)
        .when(~is_non_empty(col("dump")[OWNER]), NO_OWNER)
    )
    return (
        with_parsed_json(
            lines, f"{schemas.PROFILE}, task_data STRUCT<{schemas.CALL_SECTION}>"
        )
        .withColumn(
            "calls",
            explode(array(when((size(months) > 0) & has_valid_durations, records))),
        )
        .withColumn("fault", reject_reason)
        .select(
            "line_id",
            "file_name",
            *(f"dump.{name}" for name in (OWNER, *PROFILE_FIELDS)),
            "calls",
            zeroifnull(array_size("calls")).alias("record_cnt"),
            "fault",
            when(col("fault").isNotNull(), col("line")).alias("line"),
            *keep,
        )
    )


def filter_has_owner(parsed: DataFrame) -> DataFrame:
    """Keep parsed lines that have an owner (dumps), even if their calls failed to parse."""
    return parsed.filter(is_non_empty(col(OWNER))).withColumnRenamed(
        "line_id", "dump_id"
    )


def filter_has_calls(parsed: DataFrame) -> DataFrame:
    """Keep parsed lines that contain at least one call."""
    return parsed.filter(col("record_cnt") > 0)


def extract_profiles(parsed: DataFrame) -> DataFrame:
    """Return one unmerged profile per dump, with its call record count."""
    return filter_has_owner(parsed).select(
        "file_name", "dump_id", OWNER, *PROFILE_FIELDS, "record_cnt"
    )


def extract_calls(parsed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Explode each dump into one row per call, indexed from 0 in source order."""
    records = filter_has_owner(parsed).select(
        "*", posexplode("calls").alias("pos", "call")
    )
    return records.select(
        "file_name",
        "dump_id",
        col("pos").cast("bigint").alias("call_pos"),
        OWNER,
        "created_time",
        f"call.{PEER}",
        f"call.{START}",
        "call.call_address",
        col("call.call_time").try_cast("bigint").alias("call_time"),
        "call.call_type_name",
        *keep,
    )


def extract_rejects(parsed: DataFrame) -> DataFrame:
    """Return non-blank rejected lines verbatim, with their owner and reject reason."""
    return parsed.filter(col("fault") != BLANK).select(
        "line_id", "file_name", OWNER, col("fault").alias("reason"), "line"
    )


def ingest_report(parsed: DataFrame) -> DataFrame:
    """Count non-blank, blank and malformed lines, invalid call sections and dumps per file."""
    reject_reason = col("fault")
    return parsed.groupBy("file_name").agg(
        count_if(~reject_reason.eqNullSafe(BLANK)).alias("line_cnt"),
        count_if(reject_reason == BLANK).alias("blank_cnt"),
        count_if(reject_reason == BAD_JSON).alias("load_error"),
        count_if(reject_reason == BAD_CALLS).alias("error_cnt"),
        count_if(is_non_empty(col(OWNER))).alias("dump_cnt"),
    )


def compute_dump_volume(parsed: DataFrame) -> DataFrame:
    """Count call records (before deduplication) and dumps per owner."""
    return (
        filter_has_owner(parsed)
        .groupBy(OWNER)
        .agg(F.sum("record_cnt").alias("record_cnt"), count("*").alias("dump_cnt"))
    )


def read_profiles(lines: DataFrame) -> DataFrame:
    """Read one profile per dump directly from raw lines, without parsing any section."""
    return _parse_dump_fields(lines, schemas.PROFILE).withColumn(
        "file_people", lit(True)
    )


def read_messages(lines: DataFrame) -> DataFrame:
    """Explode each dump into one row per message, with all fields in the ``msg_fields`` map.

    A dump yields no messages if any of its monthly lists is missing.
    """
    records = flatten("task_data.sms_info.sms_record")
    return (
        _parse_section(lines, schemas.MESSAGE_SECTION)
        .select("line_id", OWNER, posexplode(records).alias("pos", "msg_fields"))
        .select(
            "line_id",
            col("pos").cast("bigint").alias("msg_pos"),
            OWNER,
            col("msg_fields")["msg_other_num"].alias("msg_other_num"),
            "msg_fields",
        )
    )


def read_account_attributes(lines: DataFrame) -> DataFrame:
    """Explode each dump into one row per account attribute, regardless of attribute name."""
    return _parse_section(lines, schemas.ACCOUNT_SECTION).select(
        "line_id",
        OWNER,
        explode("task_data.account_info").alias("field_name", "field_value"),
    )


def read_accounts(lines: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return one row per dump that has an account section, with a column for each of ``fields``."""
    account = col("task_data.account_info")
    return (
        _parse_section(lines, schemas.ACCOUNT_SECTION)
        .filter(account.isNotNull())
        .select("line_id", OWNER, *(account[field].alias(field) for field in fields))
    )


def _parse_dump_fields(lines: DataFrame, schema_ddl: str) -> DataFrame:
    return (
        with_parsed_json(lines, schema_ddl)
        .select("line_id", "dump.*")
        .filter(is_non_empty(col(OWNER)))
    )


def _parse_section(lines: DataFrame, section_ddl: str) -> DataFrame:
    return _parse_dump_fields(lines, f"{OWNER} STRING, task_data STRUCT<{section_ddl}>")
