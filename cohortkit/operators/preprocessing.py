"""Feature preprocessing: imputation, standardization and one-hot encoding.

The statistics come from Spark aggregates rather than from MLlib's estimators, whose median is
approximate and does not interpolate and whose scaler uses the sample standard deviation.
Categories are kept in a lookup table and joined to the rows, so cardinality is not limited.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from math import sqrt

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cohortkit.operators.ordering import add_row_numbers_and_aggregate
from cohortkit.operators.skew import fits_broadcast, lookup_join
from cohortkit.operators.statistics import unpivot_numeric, describe
from cohortkit.operators.tabulation import literal_table
from cohortkit.runtime import concurrently

VOCABULARY = "feature string, category string, slot int"
VECTOR = "_inputs"


@dataclass(frozen=True)
class Scaling:
    """Imputation and standardization parameters for one numeric feature."""

    feature: str
    fill_value: float = 0.0
    filled_rows: int = 0
    center: float = 0.0
    scale: float = 1.0

    def standardized(self) -> str:
        """Return a SQL expression for the imputed, standardized feature."""
        imputed = f"nvl(double({self.feature}), {self.fill_value!r}D)"
        return f"({imputed} - {self.center!r}D) / {self.scale!r}D"


@dataclass(frozen=True)
class Encoding:
    """One-hot slots (feature vector indices) and imputation value for one categorical feature."""

    feature: str
    fill_value: str
    first_slot: int
    size: int
    fits_broadcast: bool

    @property
    def slot(self) -> str:
        """Name of the column holding the category's slot, which is null for unseen categories."""
        return f"_{self.feature}_slot"

    def filled(self) -> Column:
        """Return the category column with nulls replaced by ``fill_value``."""
        return F.coalesce(self.feature, F.lit(self.fill_value))


def _compute_scaling(summary: Row) -> Scaling:
    """Compute scaling parameters by pooling the observed and median-imputed values."""
    observed = summary.value_count
    missing = summary.missing_count
    if observed == 0:
        return Scaling(summary.feature, filled_rows=missing)
    if summary.min_value == summary.max_value:
        return Scaling(summary.feature, summary.median, missing, summary.median)
    total = observed + missing
    delta = summary.median - summary.mean_value
    sum_of_squares = (
        observed - 1
    ) * summary.std_value**2 + delta**2 * observed * missing / total
    center = summary.mean_value + delta * missing / total
    return Scaling(
        summary.feature, summary.median, missing, center, sqrt(sum_of_squares / total)
    )


def learn_scalings(rows: DataFrame, features: Sequence[str]) -> list[Scaling]:
    """Compute each feature's exact median, and its mean and population stddev after imputation."""
    values_df = unpivot_numeric(rows, [], features, "feature")
    summaries = describe(values_df, "value", {"median": 0.5}, ["feature"]).collect()
    scalings = {summary.feature: _compute_scaling(summary) for summary in summaries}
    return [scalings.get(feature, Scaling(feature)) for feature in features]


def learn_encodings(
    rows: DataFrame, features: Sequence[str], first_slot: int
) -> tuple[list[Encoding], DataFrame]:
    """Return each feature's encoding and the ``VOCABULARY`` table mapping categories to slots.

    Nulls are imputed with the mode, with ties broken by the smallest category. All-null features
    get no encoding.
    """
    values_df = rows.unpivot([], list(features), "feature", "category").dropna()
    order = [F.array_position(F.lit(list(features)), F.col("feature")), "category"]
    counts_df = values_df.groupBy("feature", "category").count()
    numbered_df, summaries = add_row_numbers_and_aggregate(
        counts_df, order, list(map(_category_summary, features))
    )
    encodings, next_slot = [], first_slot
    for feature, summary in zip(features, summaries, strict=True):
        if summary and summary.size:
            encodings.append(
                Encoding(feature, first_slot=next_slot, **summary.asDict())
            )
            next_slot += summary.size
    slot_expr = f"int(position) - 1 + {first_slot} AS slot"
    return encodings, numbered_df.selectExpr("feature", "category", slot_expr)


def _category_summary(feature: str) -> Column:
    """Build an aggregate that summarizes one feature from the category counts of all features."""
    matches_feature = f"feature = '{feature}'"
    return F.struct(
        F.expr(
            f"min(if({matches_feature}, struct(-count, category), NULL)).category AS fill_value"
        ),
        F.expr(f"count_if({matches_feature}) AS size"),
        fits_broadcast(F.expr(f"if({matches_feature}, category, NULL)")).alias(
            "fits_broadcast"
        ),
    )


@dataclass(frozen=True)
class Preprocessor:
    """Fitted preprocessing state that transforms raw features into model inputs."""

    scalings: list[Scaling]
    encodings: list[Encoding]
    vocabulary: DataFrame

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        numeric_cols: Sequence[str],
        categorical_cols: Sequence[str],
    ) -> Preprocessor:
        """Fit the preprocessor on ``rows``, which is read repeatedly and should be materialized."""
        steps = [
            partial(learn_scalings, rows, numeric_cols),
            partial(learn_encodings, rows, categorical_cols, len(numeric_cols)),
        ]
        scalings, (encodings, vocabulary_df) = concurrently(rows.sparkSession, steps)
        return cls(scalings, encodings, vocabulary_df)

    @property
    def width(self) -> int:
        """The length of the feature vector."""
        return len(self.scalings) + sum(encoding.size for encoding in self.encodings)

    def input_names(self) -> DataFrame:
        """Map each ``slot`` to its ``input_name``: a numeric feature or ``feature_category``."""
        numeric_names_df = literal_table(
            self.vocabulary.sparkSession,
            enumerate(scaling.feature for scaling in self.scalings),
            {"slot": "int", "input_name": "string"},
        )
        return numeric_names_df.union(
            self.vocabulary.selectExpr("slot", "concat(feature, '_', category)")
        )

    def with_slots(self, rows: DataFrame) -> DataFrame:
        """Add each encoding's slot column. Small vocabularies share a single broadcast."""
        broadcast_features = [
            encoding.feature for encoding in self.encodings if encoding.fits_broadcast
        ]
        for encoding in self.encodings:
            features = (
                broadcast_features if encoding.fits_broadcast else [encoding.feature]
            )
            lookup_df = self.vocabulary.filter(
                F.col("feature").isin(features)
            ).selectExpr(
                "concat(feature, '=', category) AS _filled", f"slot AS {encoding.slot}"
            )
            join_key = F.concat(F.lit(f"{encoding.feature}="), encoding.filled())
            keyed_df = rows.withColumn("_filled", join_key)
            rows = lookup_join(
                keyed_df, lookup_df, "_filled", encoding.fits_broadcast, "left"
            )
        return rows.drop("_filled")

    def with_vector(self, rows: DataFrame) -> DataFrame:
        """Add the MLlib feature vector ``VECTOR``. Unseen categories are encoded as all zeros."""
        numeric_exprs = {
            f"_{s.feature}_input": F.expr(s.standardized()) for s in self.scalings
        }
        index_cols = [f"_{encoding.feature}_index" for encoding in self.encodings]
        one_hot_cols = [f"{index_col}_indicators" for index_col in index_cols]
        # Unseen categories map to the last index, which the encoder drops.
        index_exprs = (
            F.expr(f"nvl({e.slot} - {e.first_slot}, {e.size})").alias(
                index_col,
                metadata={"ml_attr": {"type": "nominal", "num_vals": e.size + 1}},
            )
            for e, index_col in zip(self.encodings, index_cols, strict=True)
        )
        encoded_df = (
            self.with_slots(rows).withColumns(numeric_exprs).select("*", *index_exprs)
        )
        if index_cols:
            encoder = OneHotEncoder(
                inputCols=index_cols, outputCols=one_hot_cols, dropLast=True
            )
            encoded_df = encoder.fit(encoded_df).transform(encoded_df)
        assembler = VectorAssembler(
            inputCols=[*numeric_exprs, *one_hot_cols], outputCol=VECTOR
        )
        return assembler.transform(encoded_df).select(*rows.columns, VECTOR)

    def entries(self, rows: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return the inputs in long format: all numeric values and the nonzero one-hot entries."""
        entries = [
            F.expr(
                f"struct({slot} AS slot, '{s.feature}' AS name, {s.standardized()} AS value)"
            )
            for slot, s in enumerate(self.scalings)
        ] + [
            F.struct(
                F.col(encoding.slot).alias("slot"),
                F.concat(F.lit(f"{encoding.feature}_"), encoding.filled()).alias(
                    "name"
                ),
                F.lit(1.0).alias("value"),
            )
            for encoding in self.encodings
        ]
        exploded_entries = F.inline(F.array(*entries)).alias(
            "slot", "input_name", "input_value"
        )
        return (
            self.with_slots(rows)
            .select(*keep_cols, exploded_entries)
            .filter("slot IS NOT NULL")
        )
