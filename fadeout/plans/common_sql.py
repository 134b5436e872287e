"""Shared SQL fragments for the plans' DuckDB reference queries.

The queries expect one view per dataset table. They favour readability over performance and
share no logic with the Spark code they validate.
"""

from fadeout.schema import EVENT_COLUMNS, DEFAULT_FEATURE_PAGES, WIRE_TYPES

FIELDS = ", ".join(EVENT_COLUMNS)
CHURNED = "CASE WHEN page = 'Cancellation Confirmation' THEN 1 ELSE 0 END"
STATE = "string_split(location, ',')[2]"
DEVICE = r"""list_filter(
    regexp_split_to_array(string_split(useragent, '(')[2], '[ \t\n\v\f\r;]+'),
    lambda token: token <> '')[1]"""
DATE = "epoch_ms(ts)::DATE"
EVENT_TS = "date_trunc('second', epoch_ms(ts))"
PART_DATE = "strftime(epoch_ms(ts), '%Y%m%d')"
NEWEST_FIRST = "ts DESC NULLS LAST, iteminsession DESC NULLS LAST"
LAST_LEVEL = f"first(level ORDER BY {NEWEST_FIRST}, level DESC NULLS LAST)"

PAGE_RATES = {
    page: "avg_daily_" + page.replace(" ", "").lower() for page in DEFAULT_FEATURE_PAGES
}
NUMERIC_FEATURES = (
    "registered_days",
    "avg_length",
    "avg_daily_session",
    "avg_daily_sess_cnt",
    "avg_daily_sess_dur",
    *PAGE_RATES.values(),
)


def union_all(queries) -> str:
    return "\nUNION ALL\n".join(queries)


def days_between(start: str, end: str) -> str:
    return f"trunc(({end} - {start}) / 86400000)::INT"


def clean(events: str) -> str:
    return f"(SELECT * FROM {events} WHERE userid <> '' AND sessionid IS NOT NULL)"


def aggregate_user_days(events: str) -> str:
    """Return a subquery that aggregates cleaned ``events`` by user and date."""
    return f"""(
    SELECT userid, date, sum(events)::BIGINT AS events, sum(songs)::BIGINT AS songs,
           count(*) AS sessions, coalesce(max(peak), 0) AS max_iteminsession,
           avg(seconds) AS avg_sess_dur
    FROM (SELECT userid, {DATE} AS date, sessionid, count(*) AS events,
                 count(*) FILTER (page = 'NextSong') AS songs, max(iteminsession) AS peak,
                 (max(ts) - min(ts)) / 1000 AS seconds
          FROM {events} GROUP BY ALL)
    GROUP BY ALL)"""


def features(events: str) -> str:
    """Return a subquery that builds the feature table from cleaned ``events``."""
    rates = ", ".join(
        f"coalesce(avg(visits) FILTER (page = '{page}'), 0) AS {name}"
        for page, name in PAGE_RATES.items()
    )
    return f"""(
    WITH history AS {events}
    SELECT * FROM (
        SELECT userid,
               first(gender ORDER BY {NEWEST_FIRST}, gender DESC)
                   FILTER (gender IS NOT NULL) AS gender,
               {LAST_LEVEL} AS last_level,
               {days_between("min(registration)", "max(ts)")} AS registered_days,
               max({CHURNED})::DOUBLE AS label, coalesce(avg(length), 0) AS avg_length
        FROM history GROUP BY userid)
    JOIN (SELECT userid, avg(max_iteminsession) AS avg_daily_session,
                 avg(sessions) AS avg_daily_sess_cnt, avg(avg_sess_dur) AS avg_daily_sess_dur
          FROM {aggregate_user_days("history")} GROUP BY userid) USING (userid)
    JOIN (SELECT userid, {rates}
          FROM (SELECT userid, {DATE}, page, count(*) AS visits FROM history GROUP BY ALL)
          GROUP BY userid) USING (userid))"""


def is_blank(column: str) -> str:
    return rf"regexp_full_match({column}, '[ \t\n\v\f\r]*')"


def parse_json_object(column: str) -> str:
    """Return SQL that casts ``column`` to JSON, yielding null unless it holds a single object."""
    return f"CASE WHEN json_type(TRY_CAST({column} AS JSON)) = 'OBJECT' THEN {column}::JSON END"


def _extract_json_field(key: str) -> str:
    sql_type = WIRE_TYPES[key].simpleString()
    if sql_type == "string":
        return f"doc ->> '{key}'"
    json_types = (
        "'BIGINT', 'UBIGINT', 'DOUBLE'"
        if sql_type == "double"
        else "'BIGINT', 'UBIGINT'"
    )
    return f"if(json_type(doc, '{key}') IN ({json_types}), TRY_CAST(doc ->> '{key}' AS {sql_type}), NULL)"


def parse_events(rows: str, column: str) -> str:
    """Return a subquery adding the JSON ``doc`` and event fields from ``column`` to ``rows``."""
    fields = ", ".join(
        f"{_extract_json_field(key)} AS {key.lower()}" for key in WIRE_TYPES
    )
    return f"(SELECT *, {fields} FROM (SELECT *, {parse_json_object(column)} AS doc FROM {rows}))"


CLEAN_LOG = clean("activity_log")
LABELLED_LOG = f"""(
    SELECT *, {CHURNED} AS churned, max({CHURNED}) OVER (PARTITION BY userid) AS churn_user,
           {STATE} AS state, {DEVICE} AS device
    FROM {CLEAN_LOG})"""
LOG_AND_ARRIVALS = (
    f"(SELECT {FIELDS} FROM activity_log UNION ALL SELECT {FIELDS} FROM activity_batch)"
)
LOG_FEATURES = features(CLEAN_LOG)
TOPIC_EVENTS = parse_events(
    "(SELECT *, try(decode(value)) AS payload FROM topic_messages)", "payload"
)
EXPORT_EVENTS = parse_events(
    f"(SELECT * FROM export_lines WHERE NOT {is_blank('line')})", "line"
)
