"""Encode a feature table as one feature vector per user, with named slots."""

import json
from collections.abc import Collection, Mapping, Sequence

from pyspark.ml import Transformer
from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    expr,
    lit,
    nullif,
    posexplode,
)
from pyspark.sql.types import NumericType, StringType

from fadeout.operators.ordering import running_totals
from fadeout.operators.profiling import compute_value_counts
from fadeout.schema import DEFAULT_FEATURE_PAGES
from fadeout.session import get_app_setting

UNKNOWN = "unknown"


class FeatureEncoder(Transformer):
    """A fitted pipeline stage that adds ``features``: one-hot slots followed by numeric values.

    ``slots`` maps each categorical column to the values to encode. ``numbers`` lists the numeric
    columns, and ``pages`` lists the pages that the feature table must be built for.

    Null or empty categories are imputed as "unknown", and null or non-finite numbers as 0. The
    rarest category and any unseen ones are encoded as all zeros, so no rows are dropped.
    """

    def __init__(
        self,
        slots: Mapping[str, Sequence[str]],
        numbers: Sequence[str],
        pages: Sequence[str],
    ):
        super().__init__()
        self.slots = dict(slots)
        self.numbers = list(numbers)
        self.pages = list(pages)

    @classmethod
    def fit(
        cls, features: DataFrame, pages: Sequence[str] = DEFAULT_FEATURE_PAGES
    ) -> "FeatureEncoder":
        """Fit the encoder, ordering categories by descending frequency and dropping the rarest."""
        categorical_cols, numeric_cols = feature_roles(features)
        slots = {
            name: values[:-1]
            for name, values in _build_vocabulary(features, categorical_cols).items()
        }
        return cls(slots, numeric_cols, pages)

    @classmethod
    def from_json(cls, text: str) -> "FeatureEncoder":
        return cls(**json.loads(text))

    def to_json(self) -> str:
        layout = {"slots": self.slots, "numbers": self.numbers, "pages": self.pages}
        return json.dumps(layout, indent=2)

    @property
    def inputs(self) -> list[str]:
        """The input columns used to build the feature vector."""
        return [*self.slots, *self.numbers]

    def _transform(self, features: DataFrame) -> DataFrame:
        slots = {name: values for name, values in self.slots.items() if values}
        imputed = features.withColumns(
            {f"_{name}": _impute_category(name) for name in slots}
            | {f"_{name}": _impute_numeric(name) for name in self.numbers}
        )
        encoded = one_hot(
            imputed, {f"_{name}": values for name, values in slots.items()}
        )
        input_cols = [
            *(f"_{name}_slots" for name in slots),
            *(f"_{name}" for name in self.numbers),
        ]
        one_hot_names = [
            f"{name}={value}" for name, values in slots.items() for value in values
        ]
        return assemble_features(
            encoded, input_cols, one_hot_names + self.numbers
        ).select(*features.columns, "features")


def feature_roles(
    features: DataFrame, label: str = "label", exclude: Collection[str] = ("userid",)
) -> tuple[list[str], list[str]]:
    """Return the model's categorical (string) and numeric input columns, based on the schema."""
    input_fields = [
        field for field in features.schema if field.name not in (label, *exclude)
    ]
    return (
        [
            field.name
            for field in input_fields
            if isinstance(field.dataType, StringType)
        ],
        [
            field.name
            for field in input_fields
            if isinstance(field.dataType, NumericType)
        ],
    )


def index_categories(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Index each column's non-null values from 0 by descending frequency, breaking ties by value.

    The index stays distributed, so columns of any cardinality are supported.
    """
    counts = compute_value_counts(rows, columns).filter(col("value").isNotNull())
    order = [desc("events"), asc("value")]
    ranked = running_totals(counts, ["column_name"], order, {"values": lit(1)})
    index = (col("values_so_far") - 1).cast("int")
    return ranked.select(*counts.columns, index.alias("category_index"))


def one_hot(rows: DataFrame, slots: Mapping[str, Sequence[str]]) -> DataFrame:
    """Add a sparse ``<column>_slots`` vector per string column. Unlisted values are all zeros."""
    for name, values in slots.items():
        index_col = f"{name}_index"
        # Unlisted values map to an extra last index, which OneHotEncoder drops.
        indexer = StringIndexerModel.from_labels(
            list(values), name, index_col, handleInvalid="keep"
        )
        indexed = indexer.transform(rows)
        encoder = OneHotEncoder(inputCol=index_col, outputCol=f"{name}_slots")
        rows = encoder.fit(indexed).transform(indexed).drop(index_col)
    return rows


def assemble_features(
    rows: DataFrame, columns: Sequence[str], names: Sequence[str]
) -> DataFrame:
    """Assemble numeric and vector ``columns`` into ``features``, with ``names`` as slot names."""
    assembled = VectorAssembler(
        inputCols=list(columns), outputCol="features"
    ).transform(rows)
    attributes = [{"idx": slot, "name": name} for slot, name in enumerate(names)]
    metadata = {"attrs": {"numeric": attributes}, "num_attrs": len(names)}
    return assembled.withMetadata("features", {"ml_attr": metadata})


def encode_features(
    features: DataFrame, encoder: FeatureEncoder | None = None
) -> DataFrame:
    """Build the training table (user id, inputs, label, vector), fitting an encoder if needed."""
    encoder = encoder or FeatureEncoder.fit(features)
    return encoder.transform(features).select(
        "userid", *encoder.inputs, "label", "features"
    )


def slot_names(encoded: DataFrame) -> list[str]:
    """Return the slot names of the ``features`` vector, in order."""
    attribute_groups = encoded.schema["features"].metadata["ml_attr"]["attrs"].values()
    names = {
        attribute["idx"]: attribute["name"]
        for group in attribute_groups
        for attribute in group
    }
    return [names[slot] for slot in sorted(names)]


def flatten_vectors(encoded: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Explode each vector into one row per ``slot``, with its ``feature`` name and ``value``."""
    exploded = encoded.select(
        *keep_cols, posexplode(vector_to_array("features")).alias("slot", "value")
    )
    feature_name = lit(slot_names(encoded))[col("slot")]
    return exploded.select(*keep_cols, "slot", feature_name.alias("feature"), "value")


def _impute_category(name: str) -> Column:
    return coalesce(nullif(name, lit("")), lit(UNKNOWN))


def _impute_numeric(name: str) -> Column:
    value = f"double(`{name}`)"
    return expr(f"if(abs({value}) < double('Infinity'), {value}, 0)")


def _build_vocabulary(
    features: DataFrame, categorical_cols: Sequence[str]
) -> dict[str, list[str]]:
    if not categorical_cols:
        return {}
    imputed = features.select(
        *[_impute_category(name).alias(name) for name in categorical_cols]
    )
    counts = compute_value_counts(imputed, categorical_cols).orderBy(
        desc("events"), "value"
    )
    # Each task holds every value's slot in memory, so reject high-cardinality columns such as ids.
    max_values = get_app_setting(features.sparkSession, "maxCategoryValues")
    ranked = counts.take(max_values + 1)
    if len(ranked) > max_values:
        raise ValueError(
            f"{categorical_cols} have too many values for spark.fadeout.maxCategoryValues"
        )
    return {
        name: [row.value for row in ranked if row.column_name == name]
        for name in categorical_cols
    }
