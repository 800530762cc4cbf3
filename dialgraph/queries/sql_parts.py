"""Shared common table expressions (CTEs) used to build the queries' DuckDB SQL.

Each CTE constant or function provides one or more ``name AS (...)`` items for a ``WITH`` clause.
"""

PROFILE_COLUMNS = "real_name, identity_code, channel_src, channel_attr, created_time, channel_type, channel_code"

# ``parsed``: all raw lines; ``doc`` is null unless the line is one JSON object, and ``records`` is
# null unless its call section parses. ``dumps``: lines with an owner. ``raw_calls``: their calls.
DUMPS = """
docs AS MATERIALIZED (
  SELECT *, CASE WHEN json_valid(line) AND regexp_matches(line, '^[ \\t]*\\{')
                 THEN try_cast(line AS JSON) END AS doc
  FROM dump_lines
), sections AS (
  SELECT *, json_extract(doc, '$.task_data.call_info[*]') AS months,
         json_extract(doc, '$.task_data.call_info[*].call_record[*]') AS found
  FROM docs
), parsed AS MATERIALIZED (
  SELECT line_id, file_name, line, doc,
         regexp_full_match(line, '[\\t-\\r\\x{85}\\p{Z}]*') AS blank,
         doc ->> 'user_mobile' AS user_mobile, doc ->> 'real_name' AS real_name,
         doc ->> 'identity_code' AS identity_code, doc ->> 'channel_src' AS channel_src,
         doc ->> 'channel_attr' AS channel_attr, doc ->> 'created_time' AS created_time,
         doc ->> 'channel_type' AS channel_type, doc ->> 'channel_code' AS channel_code,
         CASE WHEN len(months) > 0
               AND len(months) = len([m FOR m IN months IF json_type(m, '$.call_record') = 'ARRAY'])
               AND len(found) = len([r FOR r IN found
                                     IF regexp_full_match(r ->> 'call_time', ' *[+-]?[0-9]+ *')])
              THEN found END AS records
  FROM sections
), dumps AS (
  SELECT line_id AS dump_id, * FROM parsed WHERE user_mobile <> ''
), raw_calls AS (
  SELECT file_name, dump_id, call_pos, user_mobile, created_time,
         r ->> 'call_other_number' AS call_other_number, r ->> 'call_start_time' AS call_start_time,
         r ->> 'call_address' AS call_address, CAST(r ->> 'call_time' AS BIGINT) AS call_time,
         r ->> 'call_type_name' AS call_type_name
  FROM (SELECT file_name, dump_id, user_mobile, created_time,
               unnest(records) AS r, unnest(range(len(records))) AS call_pos
        FROM dumps)
)"""

IS_PERSON_CALL = """(
  call_time > 0 AND starts_with(call_other_number, '1') AND length(call_other_number) = 11
  AND call_other_number <> user_mobile
)"""

IS_CONTACT = "(regexp_full_match(call_other_number, '1[0-9]{10}') AND call_other_number <> user_mobile)"

IS_ODD_PREFIX = "coalesce(NOT starts_with(call_other_number, '1'), true)"
IS_ODD_LENGTH = "coalesce(length(call_other_number) <> 11, true)"
IS_ODD_TYPE = "coalesce(call_type_name NOT IN ('主叫', '被叫'), true)"


def parse_timestamp_sql(column: str) -> str:
    """Build SQL that parses a ``yyyy-MM-dd HH:mm:ss`` column, yielding null if it is invalid."""
    fmt = "'%Y-%m-%d %H:%M:%S'"
    parsed = f"try_strptime({column}, {fmt})"
    return f"(CASE WHEN strftime({parsed}, {fmt}) = {column} THEN {parsed} END)"


def parse_call_start_sql(start: str, created: str) -> str:
    """Build SQL that parses a call start time written with dashes, slashes or no year."""
    dashed = f"regexp_replace({start}, '^([0-9]{{4}})/([0-9]{{2}})/', '\\1-\\2-')"
    year = f"year({parse_timestamp_sql(created)}) - CAST({start}[1:2] > {created}[6:7] AS INTEGER)"
    with_year = f"(printf('%04d-', {year}) || {start})"
    return f"coalesce({parse_timestamp_sql(dashed)}, {parse_timestamp_sql(with_year)})"


def normalize_number_sql(column: str) -> str:
    """Build SQL that normalizes a mobile number, leaving unrecognized values unchanged."""
    halfwidth = f"translate({column}, '０１２３４５６７８９＋', '0123456789+')"
    pattern = r"^[\s\p{Z}]*(?:\+86|0086|125[0-9]{2,3})?(1[0-9]{10})[\s\p{Z}]*$"
    return (
        f"coalesce(nullif(regexp_extract({halfwidth}, '{pattern}', 1), ''), {column})"
    )


def is_latest_sql(scope: str = "") -> str:
    """Build a predicate that selects the latest record of each call.

    Here and below, ``scope`` is either empty or ``file_name,``.
    """
    return f"""row_number() OVER (
    PARTITION BY {scope} user_mobile, call_other_number, call_start_time
    ORDER BY created_time DESC NULLS LAST, dump_id DESC, call_pos DESC) = 1"""


def merged_calls_sql(calls: str, dumps: str, scope: str = "") -> str:
    """Build ``merged``: calls, deduplicated by key for owners with several dumps in ``dumps``."""
    return f"""
merged AS (
  SELECT * EXCLUDE (dump_cnt)
  FROM (SELECT DISTINCT * FROM {calls})
  JOIN (SELECT {scope} user_mobile, count(DISTINCT dump_id) AS dump_cnt FROM {dumps} GROUP BY ALL)
  USING ({scope} user_mobile)
  QUALIFY dump_cnt = 1 OR {is_latest_sql(scope)}
)"""


def edges_sql(calls: str = "merged", scope: str = "") -> str:
    """Build ``oriented`` personal calls, per-endpoint ``reports`` and reconciled ``edges``."""
    return f"""
oriented AS (
  SELECT *, user_mobile AS reporter,
         CASE WHEN call_type_name = '主叫' THEN user_mobile ELSE call_other_number END AS src,
         CASE WHEN call_type_name = '主叫' THEN call_other_number ELSE user_mobile END AS dst
  FROM {calls} WHERE {IS_PERSON_CALL}
), reports AS (
  SELECT {scope} src, dst, CAST(sum(call_time) AS BIGINT) AS calltime_sum,
         count(*) AS calltime_cnt, reporter
  FROM oriented GROUP BY ALL
), edges AS (
  SELECT * FROM reports
  QUALIFY row_number() OVER (PARTITION BY {scope} src, dst
                             ORDER BY calltime_cnt DESC, calltime_sum DESC, reporter <> src) = 1
)"""


def totals(edge_table: str, scope: str = "") -> str:
    """Build ``totals``: call duration and count per number, overall and by direction."""
    return f"""
calling AS (
  SELECT {scope} src AS user_mobile, CAST(sum(calltime_sum) AS BIGINT) AS callingtime_sum,
         CAST(sum(calltime_cnt) AS BIGINT) AS calling_cnt
  FROM {edge_table} GROUP BY ALL
), called AS (
  SELECT {scope} dst AS user_mobile, CAST(sum(calltime_sum) AS BIGINT) AS calledtime_sum,
         CAST(sum(calltime_cnt) AS BIGINT) AS called_cnt
  FROM {edge_table} GROUP BY ALL
), totals AS (
  SELECT {scope} user_mobile,
         coalesce(callingtime_sum, 0) + coalesce(calledtime_sum, 0) AS calltime_sum,
         coalesce(calling_cnt, 0) + coalesce(called_cnt, 0) AS call_cnt,
         callingtime_sum, calling_cnt, calledtime_sum, called_cnt
  FROM calling FULL JOIN called USING ({scope} user_mobile)
)"""


def first_profiles_sql(dumps: str, scope: str = "") -> str:
    """Build ``first_profiles``: each owner's earliest profile."""
    return f"""
first_profiles AS (
  SELECT {scope} user_mobile, {PROFILE_COLUMNS}, true AS file_people FROM {dumps}
  QUALIFY row_number() OVER (PARTITION BY {scope} user_mobile
                             ORDER BY created_time NULLS LAST, dump_id) = 1
)"""


def best_profiles_sql(dumps: str) -> str:
    """Build ``best_profiles``: each owner's most complete profile and earliest creation time."""
    return f"""
best_profiles AS (
  SELECT * EXCLUDE (earliest) REPLACE (earliest AS created_time)
  FROM (
    SELECT user_mobile, {PROFILE_COLUMNS}, true AS file_people, dump_id,
           min(created_time) OVER (PARTITION BY user_mobile) AS earliest
    FROM {dumps}
    QUALIFY row_number() OVER (
      PARTITION BY user_mobile
      ORDER BY list_count([{PROFILE_COLUMNS}]) DESC, created_time NULLS LAST, dump_id) = 1
  )
)"""


def links(edge_table: str, cte_name: str = "links") -> str:
    """Build ``links``: each neighbour pair in both directions, with ``seconds`` and ``calls``."""
    return f"""
{cte_name} AS MATERIALIZED (
  SELECT src, dst, CAST(sum(calltime_sum) AS BIGINT) AS seconds,
         CAST(sum(calltime_cnt) AS BIGINT) AS calls
  FROM (SELECT src, dst, calltime_sum, calltime_cnt FROM {edge_table}
        UNION ALL SELECT dst, src, calltime_sum, calltime_cnt FROM {edge_table})
  WHERE src <> dst AND calltime_cnt >= 1
  GROUP BY ALL
)"""


MERGED_CALLS = merged_calls_sql("call_records", "call_records")
UNIQUE_CALLS = f"unique_calls AS (SELECT * FROM call_records QUALIFY {is_latest_sql()})"
DUMP_EDGES = f"{DUMPS}, {merged_calls_sql('raw_calls', 'dumps')}, {edges_sql()}"
MONTHLY_CALLS = f"{DUMPS}, {merged_calls_sql('raw_calls', 'raw_calls', 'file_name,')}"
LINKS = links("call_edges")

SAVED_EDGES = """
saved_edges AS (
  SELECT f[1] AS src, f[2] AS dst,
         try_cast(f[3] AS BIGINT) AS calltime_sum, try_cast(f[4] AS BIGINT) AS calltime_cnt
  FROM (SELECT string_split(line, ',') AS f FROM edge_lines
        WHERE regexp_full_match(line, '[^,]+,[^,]+,[0-9]{1,10},[0-9]{1,10}'))
  WHERE src <> dst AND calltime_sum > 0 AND calltime_cnt > 0
)"""

SAVED_VERTICES = r"""
vertex_fields AS (
  SELECT line_id,
         [nullif(CASE WHEN f LIKE '"%"' THEN regexp_replace(f[2:-2], '\\(["\\])', '\1', 'g')
                      ELSE f END, '')
          FOR f IN regexp_extract_all(line || ',', '("(?:[^"\\]|\\.)*"|[^,]*),', 1)] AS f
  FROM vertex_lines
), saved_vertices AS (
  SELECT f[1] AS user_mobile, n[2] AS calltime_sum, n[3] AS call_cnt, n[4] AS callingtime_sum,
         n[5] AS calling_cnt, n[6] AS calledtime_sum, n[7] AS called_cnt, f[8] AS real_name,
         f[9] AS identity_code, f[10] AS channel_src, f[11] AS channel_attr, f[12] AS created_time,
         f[13] AS channel_type, f[14] AS channel_code, lower(f[15]) = 'true' AS file_people
  FROM (SELECT f, [CASE WHEN regexp_full_match(x, '[+-]?[0-9]+') THEN try_cast(x AS BIGINT) END
                   FOR x IN f] AS n
        FROM vertex_fields WHERE len(f) = 15)
)"""

# ``overdue``: the watchlist, built from either the current listings or the uploaded files.
OVERDUE = """
overdue AS (
  SELECT user_mobile AS number, min(listed_at) AS listed_at
  FROM overdue_numbers WHERE user_mobile <> '' GROUP BY ALL
)"""

UPLOADED_OVERDUE = """
uploads AS MATERIALIZED (
  SELECT file_id, try_cast(body AS JSON) AS doc FROM overdue_files WHERE json_valid(body)
), entries AS (
  SELECT file_id, entry ->> '$' AS number
  FROM (SELECT file_id, unnest(json_extract(doc, '$.*')) AS entry FROM uploads)
  WHERE json_type(entry) = 'VARCHAR' AND number <> ''
), overdue AS (SELECT DISTINCT number FROM entries)"""

# The next three fragments must come after the ``links`` and ``overdue`` CTEs they depend on.
FLAGGED = (
    "flagged AS (SELECT *, dst IN (SELECT number FROM overdue) AS listed FROM links)"
)

EXPOSURE = f"""
{FLAGGED}, exposure AS (
  SELECT src AS user_mobile, count(*) FILTER (listed) AS over_num,
         CASE WHEN over_num > 0 THEN avg(seconds) ELSE 0 END AS over_calltime_mean,
         CASE WHEN over_num > 0 THEN avg(calls) ELSE 0 END AS over_callcnt_mean
  FROM flagged GROUP BY src
)"""

WEIGHTS = f"""
{FLAGGED}, plain AS (
  SELECT src, dst, listed, ln(1 + calls) / sum(ln(1 + calls)) OVER (PARTITION BY src) AS w1
  FROM flagged
), weights AS MATERIALIZED (
  SELECT src, dst, listed, w1,
         CASE WHEN r IS NULL THEN w1 WHEN listed THEN w1 * (0.5 + 0.5 / r) ELSE w1 * 0.5 END AS w2
  FROM (SELECT *, sum(w1) FILTER (listed) OVER (PARTITION BY src) AS r FROM plain)
)"""
