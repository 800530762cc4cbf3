"""Column names and schemas shared across the library.

A *dump* is one snapshot of a carrier account. Its *owner* is ``user_mobile`` and the other party
to a call is the *peer*. Phone numbers and carrier timestamps are strings; durations are in seconds.
"""

OWNER = "user_mobile"
PEER = "call_other_number"
START = "call_start_time"

# Deduplication key: rows that match on these columns describe the same call.
CALL_KEY = (OWNER, PEER, START)

PROFILE_FIELDS = (
    "real_name",
    "identity_code",
    "channel_src",
    "channel_attr",
    "created_time",
    "channel_type",
    "channel_code",
)

PROFILE = ", ".join(f"{name} STRING" for name in (OWNER, *PROFILE_FIELDS))

LINES = "line_id BIGINT, file_name STRING, line STRING"

REJECTS = (
    "line_id BIGINT, file_name STRING, user_mobile STRING, reason STRING, line STRING"
)

DUMP_PROFILES = f"dump_id BIGINT, {PROFILE}"

CALLS = (
    "dump_id BIGINT, call_pos BIGINT, user_mobile STRING, created_time STRING, "
    "call_other_number STRING, call_start_time STRING, call_address STRING, "
    "call_time BIGINT, call_type_name STRING"
)

MESSAGES = (
    "dump_id BIGINT, msg_pos BIGINT, user_mobile STRING, "
    "msg_other_num STRING, msg_start_time STRING, msg_type STRING"
)

EDGES = "src STRING, dst STRING, calltime_sum BIGINT, calltime_cnt BIGINT"

VERTEX_TOTALS = (
    "calltime_sum",
    "call_cnt",
    "callingtime_sum",
    "calling_cnt",
    "calledtime_sum",
    "called_cnt",
)

VERTEX_FIELDS = (OWNER, *VERTEX_TOTALS, *PROFILE_FIELDS, "file_people")

VERTICES = ", ".join(
    [
        f"{OWNER} STRING",
        *(f"{name} BIGINT" for name in VERTEX_TOTALS),
        *(f"{name} STRING" for name in PROFILE_FIELDS),
        "file_people BOOLEAN",
    ]
)

EXPOSURE = "user_mobile STRING, over_num BIGINT, over_calltime_mean DOUBLE, over_callcnt_mean DOUBLE"

LISTINGS = "entry_id BIGINT, user_mobile STRING, listed_at TIMESTAMP_NTZ"

REVIEWS = "review_id BIGINT, user_mobile STRING, verdict STRING"

WATCHLIST_FILES = "file_id BIGINT, body STRING"

# Schemas of the sections under a dump's ``task_data``. Durations are strings because carriers send
# them both quoted and unquoted; messages and accounts are maps because their keys vary.
CALL_SECTION = (
    "call_info: ARRAY<STRUCT<call_record: ARRAY<STRUCT<"
    "call_other_number: STRING, call_start_time: STRING, call_address: STRING, "
    "call_time: STRING, call_type_name: STRING>>>>"
)
MESSAGE_SECTION = "sms_info: ARRAY<STRUCT<sms_record: ARRAY<MAP<STRING, STRING>>>>"
ACCOUNT_SECTION = "account_info: MAP<STRING, STRING>"
