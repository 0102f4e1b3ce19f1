"""The price-model job.

Steps: type the model feed, encode the three label columns, fill every gap
(price included) with its column's median, split by a seeded hash of the
house id, standardise the ten features with training statistics, fit ordinary
least squares, predict the test rows and report MSE and R².

Label codes and medians come from all rows by default (the job's long-standing
behaviour); :func:`train_price_model_train_only_fit` learns them from
training rows only.  What is learned is kept in a :class:`PriceModel`.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.functions import parse_sale_date
from estatelens.operators import features as feat
from estatelens.operators.cleaning import type_training_rows
from estatelens.operators.regression import LinearModel, fit_linear_regression, regression_metrics
from estatelens.schema import FEATURES, LABEL, MODEL_COLUMNS
from estatelens.session import work_folder


@dataclass
class PriceModel:
    """Everything the job learns: label codes, fill values, scaling and the linear fit."""

    codes: feat.LabelCodes
    fills: dict[str, float]
    scaling: feat.Scaling
    linear: LinearModel

    def features_of(self, rows: DataFrame) -> DataFrame:
        """Encode, fill and scale typed rows (model-feed or report-feed typed) for prediction."""
        encoded = feat.apply_label_codes(rows, self.codes)
        filled = feat.impute(encoded, {c: self.fills[c] for c in FEATURES})
        return feat.apply_scaling(filled, self.scaling)


@dataclass
class ModelRun:
    """The outcome of one run: the model, the test predictions and the one-row metrics."""

    model: PriceModel
    predictions: DataFrame
    metrics: DataFrame


def prepare_rows(raw: DataFrame, keep=()) -> DataFrame:
    """Typed model rows (unreadable numbers stop the job), written once for the job's several passes.

    Codes, medians, scaling and the fit each read only their columns of this table.
    """
    spark, path = raw.sparkSession, work_folder(raw.sparkSession, "model_rows")
    typed = type_training_rows(raw, strict=True, keep=keep)
    typed.write.parquet(path)
    return spark.read.schema(typed.schema).parquet(path)


def fit_preparation(typed: DataFrame) -> tuple[feat.LabelCodes, dict[str, float]]:
    """Label codes and the median of every model column over ``typed``."""
    codes = feat.fit_label_codes(typed)
    encoded = feat.apply_label_codes(typed.select("id", *MODEL_COLUMNS), codes)
    fills = feat.medians_dict(feat.column_medians(encoded, MODEL_COLUMNS), require=True)
    return codes, fills


def scaled_split(matrix: DataFrame, is_test, scaling: feat.Scaling | None = None):
    """Mark test rows, fit the scaling on training rows and apply it to all rows."""
    marked = matrix.withColumn("is_test", is_test)
    if scaling is None:
        scaling = feat.fit_scaling(marked.where(~F.col("is_test")))
    return feat.apply_scaling(marked, scaling).select("id", "is_test", LABEL, *FEATURES), scaling


def _run(typed: DataFrame, codes, fills, is_test, is_train=None, drop_missing_price: bool = False) -> ModelRun:
    """Scale, fit and evaluate; rows that are not test rows train the model unless ``is_train`` tells which do."""
    if drop_missing_price:
        typed, fills = typed.where(F.col(LABEL).isNotNull()), {c: v for c, v in fills.items() if c != LABEL}
    train = feat.feature_matrix(typed.where(~is_test if is_train is None else is_train), codes, fills)
    test = feat.feature_matrix(typed.where(is_test), codes, fills)
    scaling = feat.fit_scaling(train)
    linear = fit_linear_regression(feat.apply_scaling(train, scaling), FEATURES, LABEL, standardised=True)
    predictions = feat.apply_scaling(test, scaling).select("id", LABEL, linear.prediction().alias("prediction"))
    metrics = regression_metrics(predictions, LABEL, "prediction")
    return ModelRun(PriceModel(codes, fills, scaling, linear), predictions, metrics)


def train_price_model(raw: DataFrame, seed: int = 42, fraction: float = 0.2, exact: bool = False) -> ModelRun:
    """The model job: codes and medians from all rows, hash split, scale, fit, evaluate.

    With ``exact`` the test set is exactly ``ceil(fraction * n)`` of the ``n``
    distinct house ids (those with the smallest digests).
    """
    typed = prepare_rows(raw)
    codes, fills = fit_preparation(typed)
    if exact:
        cutoff = feat.exact_split_cutoff(typed, "id", seed, fraction)
        is_test = feat.is_test_row_exact(cutoff, "id", seed)
    else:
        is_test = feat.is_test_row("id", seed, fraction)
    return _run(typed, codes, fills, is_test)


def train_price_model_train_only_fit(raw: DataFrame, seed: int = 42, fraction: float = 0.2) -> ModelRun:
    """Leak-free variant: codes and medians learned from training rows only.

    Test rows take the missing code for labels unseen in training.  Rows whose
    price is missing are left out of the fit and of the evaluation.
    """
    typed = prepare_rows(raw)
    is_test = feat.is_test_row("id", seed, fraction)
    codes, fills = fit_preparation(typed.where(~is_test))
    return _run(typed, codes, fills, is_test, drop_missing_price=True)


def backtest_price_model(raw: DataFrame, cut_offs: Sequence[dt.date]) -> DataFrame:
    """The model's error on the sales of the year after each cut-off day, trained on what was known then.

    ``raw`` is the model feed with ``received_at``.  Rows received and dated before the day,
    or without a date, train the model; label codes, medians and scaling come from them alone.
    Rows without a price are left out.  One row per day: ``cut_off``, ``train_rows``,
    ``test_rows``, ``mse`` and ``r2``, the last two null without training rows.
    """
    typed = (prepare_rows(raw, keep=["received_at"]).withColumn("date", parse_sale_date("date"))
             .where(F.col(LABEL).isNotNull()))
    out = []
    for day in cut_offs:
        cut = F.lit(day).cast("date")
        is_test = F.coalesce((F.col("date") >= cut) & (F.col("date") < F.add_months(cut, 12)), F.lit(False))
        is_train = ((F.col("received_at") < cut.cast("timestamp_ntz"))
                    & (F.col("date").isNull() | (F.col("date") < cut)))
        sizes = typed.agg(F.count_if(is_train).alias("train"), F.count_if(is_test).alias("test")).first()
        mse = r2 = None
        if sizes["train"]:
            codes, fills = fit_preparation(typed.where(is_train))
            mse, r2 = _run(typed, codes, fills, is_test, is_train, drop_missing_price=True).metrics.first()
        out.append((day, sizes["train"], sizes["test"], mse, r2))
    return raw.sparkSession.createDataFrame(out, "cut_off date, train_rows bigint, test_rows bigint, mse double, r2 double")


def score_sale_lines(model: PriceModel, lines: DataFrame, keep=("id", "date", "price")) -> DataFrame:
    """Predict every typed report-feed line: the ``keep`` columns (its own price included) and prediction."""
    keep = list(keep)
    rows = lines.select(*keep, *[c for c in FEATURES if c not in keep])
    return model.features_of(rows).select(*keep, model.linear.prediction().alias("prediction"))


def save_model(spark, model: PriceModel, path: str) -> str:
    """Write everything the model learned to the folder ``path`` (replaced as a whole).

    ``path/state`` holds one JSON document (fill values, scaling, coefficients,
    missing codes); ``path/codes`` holds the label codes as a Parquet table.
    """
    state = {
        "fills": model.fills,
        "means": model.scaling.means,
        "scales": model.scaling.scales,
        "features": list(model.linear.features),
        "intercept": model.linear.intercept,
        "coefficients": list(model.linear.coefficients),
        "missing": model.codes.missing,
    }
    model.codes.codes.write.mode("overwrite").parquet(f"{path}/codes")
    (spark.createDataFrame([(json.dumps(state, sort_keys=True),)], "value string")
     .coalesce(1).write.mode("overwrite").text(f"{path}/state"))
    return path


def load_model(spark, path: str) -> PriceModel:
    """Read a model written by :func:`save_model`."""
    state = json.loads(spark.read.text(f"{path}/state").first()["value"])
    codes = spark.read.parquet(f"{path}/codes")
    missing = {c: int(n) for c, n in state["missing"].items()}
    return PriceModel(
        feat.LabelCodes(codes, missing),
        {k: float(v) for k, v in state["fills"].items()},
        feat.Scaling({k: float(v) for k, v in state["means"].items()},
                     {k: float(v) for k, v in state["scales"].items()}),
        LinearModel(tuple(state["features"]), float(state["intercept"]),
                    tuple(float(b) for b in state["coefficients"])),
    )


def residuals_by_zipcode(model: PriceModel, lines: DataFrame) -> DataFrame:
    """Per zipcode text: scored lines, priced lines, mean residual and root mean squared residual.

    The residual is the line's own cleaned price minus the model's prediction;
    a positive mean means the model under-prices that zipcode.  The zipcode is
    not a model feature, so this shows the location effect the model leaves out.
    """
    scored = score_sale_lines(model, lines, keep=("zipcode", "price"))
    residual = F.col("price") - F.col("prediction")
    return scored.groupBy("zipcode").agg(
        F.count(F.lit(1)).alias("lines"), F.count("price").alias("priced"),
        F.avg(residual).alias("mean_residual"), F.sqrt(F.avg(residual * residual)).alias("rms_residual"))
