"""Queries on the raw lines in ``dump_lines``: parsing, quarantine and schema audits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from dialgraph.operators import dump_audits, dumps
from dialgraph.plans.ingest import quarantine
from dialgraph.queries import inputs
from dialgraph.queries import sql_parts as sql
from dialgraph.sources.workspace import new_folder


def ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report line, error and dump counts for each raw file."""
    return dumps.ingest_report(_load_parsed_dumps(spark, data_dir))


INGEST_REPORT_SQL = f"""
WITH {sql.DUMPS}
SELECT file_name, count(*) FILTER (NOT blank) AS line_cnt, count(*) FILTER (blank) AS blank_cnt,
       count(*) FILTER (NOT blank AND doc IS NULL) AS load_error,
       count(*) FILTER (doc IS NOT NULL AND records IS NULL) AS error_cnt,
       count(*) FILTER (user_mobile <> '') AS dump_cnt
FROM parsed GROUP BY file_name
"""


def rejected_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid lines and return them with the subscriber and rejection reason."""
    return quarantine(
        _load_parsed_dumps(spark, data_dir), new_folder(spark, "quarantine")
    )


REJECTED_DUMPS_SQL = f"""
WITH {sql.DUMPS}
SELECT line_id, file_name, user_mobile,
       CASE WHEN doc IS NULL THEN 'bad_json' WHEN records IS NULL THEN 'bad_calls'
            WHEN coalesce(user_mobile, '') = '' THEN 'no_owner' END AS reason,
       line
FROM parsed WHERE NOT blank AND reason IS NOT NULL
"""


def parse_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the subscriber profile from each parseable dump."""
    return dumps.read_profiles(inputs.dump_lines(spark, data_dir))


PARSE_PROFILES_SQL = f"""
WITH {sql.DUMPS}
SELECT line_id, user_mobile, {sql.PROFILE_COLUMNS}, true AS file_people FROM dumps
"""


def flatten_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each dump into one typed row per call, without deduplication or filtering."""
    calls = dumps.extract_calls(_load_parsed_dumps(spark, data_dir))
    return calls.drop("file_name").withColumnRenamed("dump_id", "line_id")


FLATTEN_CALLS_SQL = f"""
WITH {sql.DUMPS}
SELECT dump_id AS line_id, * EXCLUDE (file_name, dump_id) FROM raw_calls
"""


def flatten_sms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each dump into one row per SMS message, keeping all message fields."""
    return dumps.read_messages(inputs.dump_lines(spark, data_dir))


FLATTEN_SMS_SQL = f"""
WITH {sql.DUMPS}, texts AS (
  SELECT line_id, user_mobile, json_extract(doc, '$.task_data.sms_info[*]') AS months,
         json_extract(doc, '$.task_data.sms_info[*].sms_record[*]') AS found
  FROM dumps
), messages AS (
  SELECT line_id, unnest(range(len(found))) AS msg_pos, user_mobile, unnest(found) AS message
  FROM texts
  WHERE len(months) = len([m FOR m IN months IF json_type(m, '$.sms_record') = 'ARRAY'])
)
SELECT line_id, msg_pos, user_mobile, message ->> 'msg_other_num' AS msg_other_num,
       CASE WHEN json_type(message) = 'OBJECT'
            THEN map(json_keys(message), json_extract_string(message, '$.*')) END AS msg_fields
FROM messages
"""


def account_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dump's account attributes as key-value rows."""
    return dumps.read_account_attributes(inputs.dump_lines(spark, data_dir))


ACCOUNT_ATTRIBUTES_SQL = f"""
WITH {sql.DUMPS}
SELECT line_id, user_mobile, unnest(json_keys(doc, '$.task_data.account_info')) AS field_name,
       unnest(json_extract_string(doc, '$.task_data.account_info.*')) AS field_value
FROM dumps
"""


def account_table(
    spark: SparkSession,
    data_dir: str,
    fields: Sequence[str] = ("balance", "plan_name", "status"),
) -> DataFrame:
    """Return one row per dump that has an account section, with ``fields`` as columns."""
    return dumps.read_accounts(inputs.dump_lines(spark, data_dir), fields)


ACCOUNT_TABLE_SQL = f"""
WITH {sql.DUMPS}
SELECT line_id, user_mobile, account ->> 'balance' AS balance,
       account ->> 'plan_name' AS plan_name, account ->> 'status' AS status
FROM (SELECT *, json_extract(doc, '$.task_data.account_info') AS account FROM dumps)
WHERE json_type(account) = 'OBJECT'
"""


def dump_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count call records and dumps per subscriber to identify high-volume and repeat submitters."""
    return dumps.compute_dump_volume(_load_parsed_dumps(spark, data_dir))


DUMP_VOLUME_SQL = f"""
WITH {sql.DUMPS}
SELECT user_mobile, CAST(coalesce(sum(len(records)), 0) AS BIGINT) AS record_cnt,
       count(*) AS dump_cnt
FROM dumps GROUP BY user_mobile
"""


def channel_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dumps per channel, grouping those with a missing channel key separately."""
    return dump_audits.audit_channels(inputs.dump_lines(spark, data_dir))


CHANNEL_AUDIT_SQL = f"""
WITH {sql.DUMPS}
SELECT channel_attr, channel_code,
       NOT list_has_all(json_keys(doc), ['channel_attr', 'channel_code']) AS key_missing,
       count(*) AS dump_cnt
FROM parsed WHERE doc IS NOT NULL GROUP BY ALL
"""


def structure_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dumps by a fingerprint of their section names to detect schema variants."""
    return dump_audits.audit_structure(inputs.dump_lines(spark, data_dir))


STRUCTURE_AUDIT_SQL = f"""
WITH {sql.DUMPS}
SELECT CASE WHEN json_type(doc, '$.task_data') = 'OBJECT'
            THEN md5(coalesce(array_to_string(json_keys(doc, '$.task_data'), ''), ''))
       END AS fingerprint,
       count(*) AS dump_cnt, min(line_id) AS first_line_id
FROM parsed WHERE doc IS NOT NULL GROUP BY ALL
"""


def discover_dump_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every field path and type in the raw dumps to detect unknown and mixed-type fields."""
    return dump_audits.discover_schema(inputs.dump_lines(spark, data_dir))


DISCOVER_DUMP_SCHEMA_SQL = rf"""
WITH {sql.DUMPS}
SELECT regexp_replace(replace(node.fullkey[3:], '"', ''), '\[[0-9]+\]', '[]', 'g') AS field_path,
       CASE WHEN node.type = 'VARCHAR' THEN 'string'
            WHEN node.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(node.type) END AS json_type,
       count(*) AS value_cnt, count(DISTINCT line_id) AS line_cnt
FROM docs, LATERAL json_tree(doc) AS node
WHERE node.fullkey <> '$' GROUP BY ALL
"""


def inferred_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of each monthly file to detect schema drift."""
    return dump_audits.infer_schemas(inputs.dump_lines(spark, data_dir))


def _load_parsed_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    return dumps.parse_dumps(inputs.dump_lines(spark, data_dir))
