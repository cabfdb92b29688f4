"""Model inputs, fitted state and the class-balanced boosted-tree classifier.

``prepare_matrix`` turns labelled feature rows into the training matrix: text columns label-coded
(vocabularies fitted on all labelled rows, before the split), the seeded entity split, and every
feature standardized with train-side statistics. The fitted vocabularies, scaler, model, seed and
loss curve form a ``FittedState`` that is saved to a folder and reused for scoring, so scoring
never refits anything.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass, field

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.models.symmetric_trees import SymmetricTrees
from encore.operators.encode import (apply_label_codes, apply_scaler, balanced_class_weights,
                                     entity_side, fit_label_vocabularies, fit_scaler)
from encore.session import materialize
from encore.sources.files import path_exists

DEFAULT_SEED = 42


@dataclass
class FittedState:
    """Everything needed to score new rows exactly as the training rows were prepared."""
    text_cols: list[str]
    feature_cols: list[str]
    scaler: dict[str, dict]
    vocab: DataFrame
    seed: int
    model: SymmetricTrees | None = None
    extra: dict = field(default_factory=dict)

    def save(self, path: str) -> None:
        self.vocab.write.mode("overwrite").parquet(os.path.join(path, "vocab"))
        meta = {"text_cols": self.text_cols, "feature_cols": self.feature_cols,
                "scaler": self.scaler, "seed": self.seed, "extra": self.extra,
                "model": self.model and self.model.to_json()}
        spark = self.vocab.sparkSession
        # The metadata is written last, as one small JSON row, and marks the state complete.
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1) \
            .write.mode("overwrite").text(os.path.join(path, "meta"))

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        return path_exists(spark, f"{path}/meta/_SUCCESS")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "FittedState":
        meta = json.loads(spark.read.text(os.path.join(path, "meta")).head()[0])
        vocab = spark.read.parquet(os.path.join(path, "vocab"))
        model = SymmetricTrees.from_json(meta["model"]) if meta["model"] else None
        return FittedState(meta["text_cols"], meta["feature_cols"], meta["scaler"], vocab,
                           meta["seed"], model, meta.get("extra", {}))


def text_columns(df: DataFrame, exclude: tuple[str, ...] = ("account_id",)) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.StringType) and f.name not in exclude]


def feature_columns(df: DataFrame, exclude: tuple[str, ...] = ("account_id", "label", "side")) -> list[str]:
    return [c for c in df.columns if c not in exclude]


def encode_and_scale(df: DataFrame, state: FittedState) -> DataFrame:
    """Code text columns (unseen -> -1) and standardize all features with the fitted state."""
    coded = apply_label_codes(df, state.vocab, state.text_cols)
    return apply_scaler(coded, state.scaler, state.feature_cols)


def prepare_matrix(labelled: DataFrame, seed: int = DEFAULT_SEED,
                   holdout_fraction: float | None = 0.2) -> tuple[DataFrame, FittedState]:
    """Training matrix from labelled feature rows (feature columns, ``account_id``, ``label``).

    Returns rows with coded and standardized features, ``side`` and ``label``, and the fitted
    state. With ``holdout_fraction=None`` every row is on the train side.
    """
    text_cols = text_columns(labelled.drop("label"))
    feats = feature_columns(labelled)
    # Checkpointed once: every column's lookup and the scaler pass read the same vocabularies.
    vocab = materialize(fit_label_vocabularies(labelled, text_cols))
    coded = apply_label_codes(labelled, vocab, text_cols)
    side = entity_side(labelled, "account_id", seed, holdout_fraction) if holdout_fraction else F.lit("train")
    coded = coded.withColumn("side", side)
    scaler = fit_scaler(coded.where(F.col("side") == "train"), feats)
    matrix = apply_scaler(coded, scaler, feats).select(
        "account_id", *feats, "side", F.col("label").cast("int").alias("label"))
    return matrix, FittedState(text_cols, feats, scaler, vocab, seed)


def model_inputs(matrix: DataFrame, state: FittedState, missing: str = "below_min") -> DataFrame:
    """Add the ``features`` vector.

    ``missing='below_min'`` (trees): a null becomes one below the smallest train value of its
    column, so missing values sort lowest. ``missing='indicator'`` (linear and neural models): a
    null becomes 0 and a 0/1 indicator column is added for each feature that has nulls.
    """
    cols = list(state.feature_cols)
    if missing == "below_min":
        fills = {c: (state.scaler[c]["scaled_min"] if state.scaler[c]["scaled_min"] is not None else 0.0) - 1.0
                 for c in cols}
        df = matrix.withColumns({f"_f_{c}": F.coalesce(F.col(c), F.lit(fills[c])) for c in cols})
        inputs = [f"_f_{c}" for c in cols]
    else:
        with_nulls = [c for c in cols if state.extra.get("null_counts", {}).get(c, 0) > 0]
        df = matrix.withColumns({f"_f_{c}": F.coalesce(F.col(c), F.lit(0.0)) for c in cols})
        df = df.withColumns({f"_m_{c}": F.col(c).isNull().cast("double") for c in with_nulls})
        inputs = [f"_f_{c}" for c in cols] + [f"_m_{c}" for c in with_nulls]
    assembled = VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="keep").transform(df)
    return assembled.drop(*[c for c in inputs])


def null_counts(matrix: DataFrame, cols: list[str]) -> dict[str, int]:
    row = matrix.agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in cols]).collect()[0]
    return {c: int(row[c]) for c in cols}


def with_class_weights(train_rows: DataFrame) -> DataFrame:
    """Add ``weight``: the larger class's train count divided by the row's class count."""
    weights = balanced_class_weights(train_rows)
    expr = F.lit(1.0)
    for lab, (_, w) in weights.items():
        expr = F.when(F.col("label") == lab, F.lit(w)).otherwise(expr)
    return train_rows.withColumn("weight", expr)


def positive_probability(model, rows: DataFrame, out_col: str = "predicted") -> DataFrame:
    """Rows with the model's probability of label 1 as ``out_col``."""
    scored = model.transform(rows)
    return scored.withColumn(out_col, vector_to_array("probability")[1]).drop(
        "features", "rawPrediction", "probability", "prediction")

