"""Tests for feature encoding and the layout of the feature vector."""

import pytest
from pyspark.ml import PipelineModel

from fadeout.ml.encoding import (
    FeatureEncoder,
    encode_features,
    feature_roles,
    slot_names,
)
from fadeout.ml.models import load_model, model_pages, save_model
from fadeout.session import settings, create_small_df

SCHEMA = (
    "userid string, colour string, plan string, label double, days int, spend double"
)


def users(spark, *rows):
    column_names = [column.split()[0] for column in SCHEMA.split(", ")]
    return create_small_df(
        spark, (dict(zip(column_names, row)) for row in rows), SCHEMA
    )


@pytest.fixture
def known(spark):
    colours = ["red", "red", "red", None, "", "a.b`c", "zinc"]
    return users(
        spark,
        *[(str(i), colour, "free", 0.0, i, 0.5) for i, colour in enumerate(colours)],
    )


def collect_vectors(encoded_df) -> dict[str, list[float]]:
    return {row.userid: row.features.toArray().tolist() for row in encoded_df.collect()}


def test_selects_feature_columns_by_data_type(spark):
    df = create_small_df(
        spark, [], f"{SCHEMA}, plays bigint, seen date, is_test boolean"
    )
    assert feature_roles(df) == (["colour", "plan"], ["days", "spend", "plays"])


def test_one_hot_encoding_orders_by_frequency_and_drops_last_category(known):
    encoded_df = encode_features(known)
    assert slot_names(encoded_df) == [
        "colour=red",
        "colour=unknown",
        "colour=a.b`c",
        "days",
        "spend",
    ]
    assert encoded_df.columns == [
        "userid",
        "colour",
        "plan",
        "days",
        "spend",
        "label",
        "features",
    ]
    assert collect_vectors(encoded_df)["4"] == [0, 1, 0, 4, 0.5]
    assert collect_vectors(encoded_df)["6"] == [0, 0, 0, 6, 0.5]


def test_slot_names_are_persisted_with_feature_vector(known, workspace):
    encoded_df = encode_features(known)
    assert slot_names(workspace.table("training").overwrite(encoded_df)) == slot_names(
        encoded_df
    )


def test_saved_encoder_handles_unseen_and_missing_values(spark, known, workspace):
    model_dir = workspace.path("encoder")
    save_model(spark, PipelineModel([FeatureEncoder.fit(known, ["Home"])]), model_dir)
    loaded_model = load_model(spark, model_dir)
    inference_df = users(
        spark, ("new", "teal", "gold", 1.0, None, float("nan")), ("old", "red")
    )
    assert model_pages(loaded_model) == ["Home"]
    assert slot_names(loaded_model.transform(inference_df)) == slot_names(
        encode_features(known)
    )
    assert collect_vectors(loaded_model.transform(inference_df)) == {
        "new": [0, 0, 0, 0, 0],
        "old": [1, 0, 0, 0, 0],
    }


def test_fit_raises_when_cardinality_exceeds_configured_limit(spark, known):
    with settings(spark, {"spark.fadeout.maxCategoryValues": "2"}):
        with pytest.raises(ValueError, match="maxCategoryValues"):
            FeatureEncoder.fit(known)
