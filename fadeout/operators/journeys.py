"""Page-to-page transitions within user sessions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from fadeout.operators.joins import join_user_columns
from fadeout.operators.labels import cancellations
from fadeout.operators.ordering import with_next_row

_SESSION_KEYS = ("userid", "sessionid")
_STEP_ORDER = ("ts", "iteminsession", "page")


def page_transitions(events: DataFrame) -> DataFrame:
    """Count transitions and users by churn class, ``from_page`` and ``to_page``.

    Expects clean events, and drops duplicates and those without a timestamp or page. A null
    ``to_page`` marks the end of a session. ``share`` is the fraction of the churn class's
    transitions from the same page.
    """
    steps = (
        events.select(*_SESSION_KEYS, *_STEP_ORDER)
        .dropna(subset=["ts", "page"])
        .distinct()
    )
    user_transitions = (
        with_next_row(steps, _SESSION_KEYS, _STEP_ORDER)
        .groupBy(
            "userid", col("page").alias("from_page"), col("next.page").alias("to_page")
        )
        .count()
    )
    churners = cancellations(events).select("userid", lit(1).alias("churn_user"))
    outgoing_total = F.sum("transitions").over(
        Window.partitionBy("churn_user", "from_page")
    )
    return (
        join_user_columns(user_transitions, churners)
        .groupBy(zeroifnull("churn_user").alias("churn_user"), "from_page", "to_page")
        .agg(F.sum("count").alias("transitions"), count("*").alias("users"))
        .withColumn("share", col("transitions") / outgoing_total)
    )
