"""Plans that build, refresh, profile and encode the feature table."""

from datetime import UTC, datetime, timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from fadeout.jobs.features import run_feature_job
from fadeout.ml import encoding
from fadeout.ml.drift import end_of_activity, feature_drift
from fadeout.ml.models import load_model, model_pages, save_model
from fadeout.operators import cohorts, distributions, profiling
from fadeout.operators.events import clean_events, filter_by_period
from fadeout.operators.features import features_as_of, flatten_page_rates, user_features
from fadeout.operators.joins import join_user_history
from fadeout.session import materialize
from fadeout.sources.dataset import Dataset
from fadeout.sources.workspace import Workspace

CUTOFF = datetime(2024, 12, 1, tzinfo=UTC)
HORIZON = timedelta(days=14)
INDEXED_COLUMNS = ("page", "level", "gender", "location", "useragent", "artist", "song")


def log_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one labelled row of churn features per user in the log, on demand."""
    return user_features(Dataset(spark, data_dir).clean_log())


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feature job on the log, and return the stored feature table."""
    log_path = Dataset(spark, data_dir).path("activity_log")
    return run_feature_job(log_path, Workspace.scratch(spark).table("features"))


def build_all_pages_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature table with a column for every page in the log; return it in long format."""
    log_path = Dataset(spark, data_dir).path("activity_log")
    table = Workspace.scratch(spark).table("features")
    return flatten_page_rates(run_feature_job(log_path, table, pages=None))


def features_as_of_cutoff(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = CUTOFF,
    horizon: timedelta = HORIZON,
) -> DataFrame:
    """Compute point-in-time features at ``cutoff``, labelled by churn in the next ``horizon``."""
    return features_as_of(Dataset(spark, data_dir).clean_log(), cutoff, horizon)


def attach_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each event in the new batch to its user's features from the stored history."""
    dataset = Dataset(spark, data_dir)
    new_events = dataset.read("activity_batch").select(
        "batch_id", "ts", "userid", "sessionid", "page"
    )
    features = user_features(dataset.clean_log(), pages=()).drop("gender")
    return join_user_history(
        new_events, features.select(*features.drop("label").columns, "label")
    )


def feature_missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per feature, as a check before training."""
    counts = profiling.count_missing_values(
        log_features(spark, data_dir).drop("userid")
    )
    return counts.withColumnRenamed("total_rows", "users")


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the numeric features and the label."""
    features = log_features(spark, data_dir)
    _, numeric_columns = encoding.feature_roles(features)
    correlations = distributions.correlations(features, [*numeric_columns, "label"])
    return correlations.withColumnRenamed("count", "users")


def churn_factor_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and median of each numeric feature for retained and churned users."""
    features = log_features(spark, data_dir)
    _, numeric_columns = encoding.feature_roles(features)
    return cohorts.compare_features_by_churn(features, numeric_columns)


def churn_by_tenure_and_adverts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn rate by its two main drivers: months of tenure and adverts per day."""
    bands = {
        "tenure_from": ("registered_days", 30),
        "adverts_from": ("avg_daily_rolladvert", 1),
    }
    return cohorts.churn_by_bands(log_features(spark, data_dir), bands)


def weekly_feature_drift(
    spark: SparkSession, data_dir: str, week_start: datetime | None = None
) -> DataFrame:
    """Measure week-over-week drift in each numeric feature, as a signal for retraining.

    If ``week_start`` is omitted, use the seven-day window ending on the last day of activity.
    """
    events = clean_events(Dataset(spark, data_dir).log_and_arrivals())
    week = timedelta(weeks=1)
    week_start = week_start or end_of_activity(events) - week
    baseline = user_features(filter_by_period(events, week_start - week, week_start))
    current = user_features(filter_by_period(events, week_start, week_start + week))
    _, numeric_columns = encoding.feature_roles(baseline)
    return feature_drift(baseline, current, numeric_columns)


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the log's categorical values by frequency, including artists and songs."""
    return encoding.index_categories(
        Dataset(spark, data_dir).clean_log(), INDEXED_COLUMNS
    )


def build_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one named feature vector per user, and return the stored vectors in long format."""
    encoded = encoding.encode_features(materialize(log_features(spark, data_dir)))
    training_data = Workspace.scratch(spark).table("training").overwrite(encoded)
    return encoding.flatten_vectors(training_data, ["userid", "label"])


def encode_with_saved_encoder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save an encoder on the log, then reload it to encode the users in the new batch."""
    encoder_path = Workspace.scratch(spark).path("encoder")
    fitted_encoder = encoding.FeatureEncoder.fit(log_features(spark, data_dir))
    save_model(spark, PipelineModel([fitted_encoder]), encoder_path)

    encoder = load_model(spark, encoder_path)
    new_events = clean_events(Dataset(spark, data_dir).read("activity_batch"))
    encoded = encoder.transform(user_features(new_events, model_pages(encoder)))
    return encoding.flatten_vectors(encoded, ["userid"])
