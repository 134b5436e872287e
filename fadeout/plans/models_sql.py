"""DuckDB SQL equivalents of ``plans.models``, for the results that SQL can express."""

from fadeout.plans import common_sql as sql

SPLIT_USERS = f"""
SELECT userid, max({sql.CHURNED})::DOUBLE AS label,
       ('0x' || md5('42:' || userid)[:8])::BIGINT % 100 >= 80 AS is_test
FROM {sql.CLEAN_LOG} GROUP BY userid
"""
