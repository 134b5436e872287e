"""Churn model evaluation: confusion matrices, AUC and curves for multiple models at once.

Functions take labeled predictions: rows with a ``score`` from 0 to 1 and a ``label`` (1 = churn).
``by`` lists the grouping columns that identify each model. Scores are not binned or rounded, and
no model's scores are sorted in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    avg,
    ceil,
    col,
    concat,
    count_if,
    desc,
    explode,
    floor,
    get,
    inline,
    least,
    lit,
    percentile_approx,
    posexplode,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from fadeout.functions.numbers import ratio_or_zero
from fadeout.operators.joins import join_lookup, join_user_columns
from fadeout.operators.labels import user_labels, user_status
from fadeout.operators.ordering import running_totals, top_per_group
from fadeout.session import materialize

# A score above this predicts churn.
THRESHOLD = 0.5


def label_scores(scores: DataFrame, events: DataFrame) -> DataFrame:
    """Join valid scores to churn labels, keeping only users present in the cleaned ``events``."""
    labels = user_labels(events).withColumnRenamed("churn_user", "label")
    return join_user_columns(_filter_valid_scores(scores), labels, "inner")


def max_score_per_user(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the highest valid score per model and user, for user-level analysis."""
    return (
        _filter_valid_scores(scores)
        .groupBy(*by, "userid")
        .agg(F.max("score").alias("score"))
    )


def classification_metrics(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the confusion matrix and derived metrics in a single aggregation.

    ``weighted_precision``, ``weighted_recall`` and ``f1`` are weighted by class support, while
    ``churn_f1`` covers only the positive class. ``auc`` is the ROC AUC of the 0/1 prediction.
    """
    churned = (col("label") == 1).cast("long")
    return _with_metrics(
        predictions.groupBy(*by).agg(
            *_confusion_counts(col("score"), churned, 1 - churned)
        )
    )


def evaluate(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``classification_metrics`` plus ``score_auc``, the exact ROC AUC of the scores."""
    positives = col("positives")
    negatives = col("negatives")
    # Mann-Whitney U: for each negative, count the higher-scored positives, with ties counting half.
    u_statistic = F.sum(negatives * (col("tp") - positives / 2))
    auc = try_divide(u_statistic, F.sum(positives).cast("double") * F.sum(negatives))
    confusion = (
        _counts_by_threshold(predictions, by)
        .groupBy(*by)
        .agg(
            *_confusion_counts(col("threshold"), positives, negatives),
            auc.alias("area"),
        )
    )
    return _with_metrics(confusion).withColumn("score_auc", col("area")).drop("area")


def roc_curve(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return false and true positive rates at each distinct score, plus point 0 at the origin."""
    origin = {"fpr": lit(0.0), "tpr": lit(0.0)}
    return _build_curve(
        _counts_by_threshold(predictions, by),
        by,
        {"fpr": _fpr(), "tpr": _tpr()},
        origin,
    )


def pr_curve(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return recall and precision at each distinct score, plus point 0 at recall 0."""
    rates = {"recall": _tpr(), "precision": _precision()}
    return _build_curve(
        _counts_by_threshold(predictions, by), by, rates, {**rates, "recall": lit(0.0)}
    )


def operating_points(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the ``roc_curve`` and ``pr_curve`` metrics in one DataFrame; recall is ``tpr``."""
    rates = {"fpr": _fpr(), "tpr": _tpr(), "precision": _precision()}
    origin = {**rates, "fpr": lit(0.0), "tpr": lit(0.0)}
    return _build_curve(_counts_by_threshold(predictions, by), by, rates, origin)


def short_roc_curve(
    predictions: DataFrame, by: Sequence[str] = (), steps: int = 200
) -> DataFrame:
    """Downsample the exact ROC curve to ``steps`` + 1 points for plotting, without ranking scores.

    Approximate quantiles of each class supply half of the thresholds, so the resulting AUC is
    within 2/``steps`` of the exact value, even with many ties. Each model needs rows of both classes.
    """
    is_churner = col("label") == 1
    model_key = struct(lit(0), *by).alias("_model")
    predictions = predictions.select(model_key, "score", "label")

    def score_quantiles(condition: Column, count: int) -> Column:
        probabilities = [i / count for i in range(count)]
        return percentile_approx(when(condition, col("score")), probabilities)

    thresholds = concat(
        score_quantiles(is_churner, steps // 2),
        score_quantiles(~is_churner, steps - steps // 2),
    )
    model_thresholds = predictions.groupBy("_model").agg(
        sort_array(thresholds, asc=False).alias("thresholds")
    )
    grids = materialize(model_thresholds.dropna(subset="thresholds"))

    # Binary search for the first threshold at or below each score.
    bucketed = join_lookup(predictions, grids, ["_model"], "inner").withColumn(
        "place", lit(0)
    )
    for power in reversed(range(steps.bit_length())):
        next_index = col("place") + 2**power
        below_threshold = col("score") < get("thresholds", next_index - 1)
        bucketed = bucketed.withColumn(
            "place", when(below_threshold, next_index).otherwise(col("place"))
        )
    counts = bucketed.groupBy("_model", "place").agg(
        count_if(~is_churner).alias("fpr"), count_if(is_churner).alias("tpr")
    )

    def cumulative_rate(name: str) -> Column:
        total = F.sum(zeroifnull(name))
        model_window = Window.partitionBy("_model")
        return (
            total.over(model_window.orderBy("place")) / total.over(model_window)
        ).alias(name)

    thresholds_with_origin = array_prepend("thresholds", lit(None).cast("double"))
    return (
        grids.select(
            "_model", posexplode(thresholds_with_origin).alias("point", "threshold")
        )
        .withColumn("place", col("point") - 1)
        .join(counts, ["_model", "place"], "left")
        .select(
            *[f"_model.{name}" for name in by],
            "point",
            "threshold",
            cumulative_rate("fpr"),
            cumulative_rate("tpr"),
        )
    )


def best_f1_threshold(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Find the inclusive threshold that maximizes ``churn_f1``, choosing the highest on ties."""
    fn = col("positives_total") - col("tp")
    f1 = _f1(col("tp"), col("fp") + fn)
    candidate = struct(f1.alias("churn_f1"), "threshold", "tp", "fp", fn.alias("fn"))
    best = (
        _counts_by_threshold(predictions, by)
        .groupBy(*by)
        .agg(F.max(candidate).alias("best"))
    )
    return best.select(
        *by, "best.threshold", "best.tp", "best.fp", "best.fn", "best.churn_f1"
    )


def calibration(
    predictions: DataFrame, by: Sequence[str] = (), bins: int = 10
) -> DataFrame:
    """Compare predicted and observed churn rates in each equal-width score ``bin``.

    ``brier`` is the mean squared error between score and label.
    """
    bin_index = least(floor(col("score") * bins), lit(bins - 1)).cast("int")
    return predictions.groupBy(*by, bin_index.alias("bin")).agg(
        F.count("*").alias("cases"),
        avg("score").alias("mean_score"),
        avg("label").alias("churn_rate"),
        avg((col("score") - col("label")) ** 2).alias("brier"),
    )


def cumulative_gains(
    predictions: DataFrame,
    by: Sequence[str] = (),
    percents: Sequence[int] = range(10, 101, 10),
) -> DataFrame:
    """Compute the cumulative gains from contacting the top ``percent`` of rows by score.

    ``lift`` is the ratio of churners reached to the number expected from random selection. If the
    cutoff falls within tied scores, the churners in that tie are prorated.
    """
    tie_count = col("positives") + col("negatives")
    cumulative_count = col("tp") + col("fp")
    total = col("positives_total") + col("negatives_total")
    contacted = ceil(total * col("percent") / 100)
    churners_reached = col("tp") - col("positives") * (
        (cumulative_count - contacted) / tie_count
    )
    return (
        _counts_by_threshold(predictions, by)
        .withColumn("percent", explode(lit(list(percents))))
        .filter(contacted.between(cumulative_count - tie_count + 1, cumulative_count))
        .select(
            *by,
            "percent",
            contacted.alias("contacted"),
            "threshold",
            churners_reached.alias("churners_reached"),
            _tpr(churners_reached).alias("recall"),
            (_tpr(churners_reached) * total / contacted).alias("lift"),
        )
    )


def users_at_risk(
    scores: DataFrame, events: DataFrame, by: Sequence[str], top_n: int
) -> DataFrame:
    """Return the ``top_n`` retained users by highest valid score, per model and latest level."""
    retained_users = (
        user_status(events)
        .filter(col("churn_user") == 0)
        .select("userid", "last_level")
    )
    candidates = max_score_per_user(scores, by).join(retained_users, "userid")
    ranked = top_per_group(
        candidates, [*by, "last_level"], [desc("score"), "userid"], top_n
    )
    return ranked.select(*by, "last_level", "position", "userid", "score")


def _filter_valid_scores(scores: DataFrame) -> DataFrame:
    return scores.filter(col("score").between(0, 1))


def _counts_by_threshold(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Rank distinct scores in descending order, counting ``tp`` and ``fp`` at or above each."""
    counts = predictions.groupBy(*by, col("score").alias("threshold")).agg(
        count_if(col("label") == 1).alias("positives"),
        count_if(col("label") == 0).alias("negatives"),
    )
    measures = {
        "positives": col("positives"),
        "negatives": col("negatives"),
        "rows": lit(1),
    }
    return running_totals(counts, by, [desc("threshold")], measures).withColumnsRenamed(
        {"positives_so_far": "tp", "negatives_so_far": "fp", "rows_so_far": "point"}
    )


def _build_curve(
    points: DataFrame,
    by: Sequence[str],
    rates: dict[str, Column],
    origin: dict[str, Column],
) -> DataFrame:
    def build_point(
        index: Column, threshold: Column, values: dict[str, Column]
    ) -> Column:
        fields = [value.alias(name) for name, value in values.items()]
        return struct(index.alias("point"), threshold.alias("threshold"), *fields)

    current_point = build_point(col("point"), col("threshold"), rates)
    origin_point = build_point(lit(0).cast("long"), lit(None).cast("double"), origin)
    point_structs = when(
        col("point") == 1, array(origin_point, current_point)
    ).otherwise(array(current_point))
    return points.select(*by, inline(point_structs))


def _tpr(tp: Column | str = "tp") -> Column:
    return try_divide(tp, "positives_total")


def _fpr(fp: Column | str = "fp") -> Column:
    return try_divide(fp, "negatives_total")


def _precision() -> Column:
    return col("tp") / (col("tp") + col("fp"))


def _f1(correct: Column, misclassified: Column) -> Column:
    return ratio_or_zero(2 * correct, 2 * correct + misclassified)


def _confusion_counts(
    score: Column, positives: Column, negatives: Column
) -> list[Column]:
    predicted_positive = score > THRESHOLD
    cells = {
        "tp": when(predicted_positive, positives),
        "fp": when(predicted_positive, negatives),
        "fn": when(~predicted_positive, positives),
        "tn": when(~predicted_positive, negatives),
    }
    return [zeroifnull(F.sum(cell)).alias(name) for name, cell in cells.items()]


def _with_metrics(confusion: DataFrame) -> DataFrame:
    tp, fp, fn, tn = map(col, ("tp", "fp", "fn", "tn"))
    churned, retained = tp + fn, tn + fp

    def weighted_avg(churned_metric: Column, retained_metric: Column) -> Column:
        return try_divide(
            churned * churned_metric + retained * retained_metric, churned + retained
        )

    return confusion.withColumns(
        {
            "accuracy": try_divide(tp + tn, churned + retained),
            "weighted_precision": weighted_avg(
                ratio_or_zero(tp, tp + fp), ratio_or_zero(tn, tn + fn)
            ),
            "weighted_recall": weighted_avg(
                ratio_or_zero(tp, churned), ratio_or_zero(tn, retained)
            ),
            "f1": weighted_avg(_f1(tp, fp + fn), _f1(tn, fp + fn)),
            "churn_f1": _f1(tp, fp + fn),
            "auc": (try_divide(tp, churned) + try_divide(tn, retained)) / 2,
        }
    )
