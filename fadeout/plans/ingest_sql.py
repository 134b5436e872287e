"""DuckDB SQL equivalents of ``plans.ingest``."""

from fadeout.plans import common_sql as sql

_HAS_INVALID_NUMBER = " OR ".join(
    f"({key.lower()} IS NULL AND json_type(doc, '{key}') <> 'NULL')"
    for key in ("ts", "sessionId", "itemInSession", "registration", "length")
)

PUBLISH_EVENT_FILES = f"""
SELECT file_name, line_no, line AS payload FROM export_lines
WHERE {sql.parse_json_object("line")} IS NOT NULL
"""

INGEST_TOPIC_TO_TABLE = (
    f"SELECT {sql.FIELDS}, {sql.PART_DATE} AS part_date FROM {sql.TOPIC_EVENTS}"
)

QUARANTINE_BAD_MESSAGES = f"""
SELECT msg_partition, msg_offset,
       CASE WHEN value IS NULL OR {sql.is_blank("payload")} THEN 'empty'
            WHEN doc IS NULL THEN 'malformed'
            WHEN {_HAS_INVALID_NUMBER} THEN 'mistyped'
            WHEN coalesce(userid, '') = '' THEN 'no_user'
            WHEN sessionid IS NULL THEN 'no_session' END AS reason,
       octet_length(value)::INT AS value_bytes
FROM {sql.TOPIC_EVENTS} WHERE reason IS NOT NULL
"""

STREAM_DEDUPLICATE_EVENTS = (
    f"SELECT DISTINCT {sql.FIELDS} FROM {sql.clean(sql.TOPIC_EVENTS)}"
)

STREAM_TAP_PAYLOADS = (
    f"SELECT msg_partition, msg_offset, payload FROM {sql.TOPIC_EVENTS}"
)

STREAM_FAN_OUT = f"""
SELECT unnest(['table', 'tap']) AS sink, page, count(*) AS events, max(ts) AS last_ts
FROM {sql.TOPIC_EVENTS} GROUP BY page
"""

MERGE_NEW_EVENTS = f"""
SELECT {sql.FIELDS}, {sql.PART_DATE} AS part_date, min(batch_id) AS first_batch_id
FROM activity_batch
WHERE json_array({sql.FIELDS}) NOT IN (SELECT json_array({sql.FIELDS}) FROM activity_log)
GROUP BY ALL
"""

MESSAGE_ARRIVAL_DELAYS = f"""
SELECT epoch_ms(epoch_ms(msg_time))::DATE AS arrival_date,
       (arrival_date - {sql.DATE})::INT AS days_late, count(*) AS messages
FROM {sql.TOPIC_EVENTS} GROUP BY ALL
"""
