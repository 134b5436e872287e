"""DuckDB SQL equivalents of ``plans.profiles``."""

from fadeout.plans import common_sql as sql
from fadeout.schema import CATEGORY_COLUMNS, MEASURE_COLUMNS, STORED_COLUMNS


def _build_profile_query(column: str) -> str:
    measure = f"{column}::DOUBLE" if column in MEASURE_COLUMNS else "NULL::DOUBLE"
    cardinality = (
        f"count(DISTINCT [{column}])" if column in CATEGORY_COLUMNS else "NULL::BIGINT"
    )
    return f"""
    SELECT '{column}' AS column_name, (SELECT count(*) FROM activity_log) AS total_rows,
           (SELECT count(*) FROM activity_log WHERE coalesce({column}::TEXT, '') = '') AS missing,
           count(*) AS clean_rows, count({column}) AS clean_values,
           avg({measure}) AS mean, stddev_samp({measure}) AS stddev,
           min({measure}) AS min_value, max({measure}) AS max_value, {cardinality} AS categories
    FROM {sql.CLEAN_LOG}"""


PROFILE_EVENT_TABLE = sql.union_all(map(_build_profile_query, STORED_COLUMNS))

CATEGORICAL_VALUES = sql.union_all(
    f"""SELECT '{column}' AS column_name, {column} AS value, count(*) AS events
        FROM {sql.CLEAN_LOG} GROUP BY ALL""" for column in CATEGORY_COLUMNS
)
