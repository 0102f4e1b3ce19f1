"""Feature preparation, the split, scaling, least squares and metrics."""

import math
import random
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from estatelens import catalog
from estatelens.operators import cleaning, features
from estatelens.operators.features import (
    apply_label_codes,
    exact_split_cutoff,
    fit_label_codes,
    fit_scaling,
    apply_scaling,
    is_test_row,
    is_test_row_exact,
    split_threshold,
)
from estatelens.operators.regression import fit_linear_regression, regression_metrics
from estatelens.plans import model_job
from estatelens.schema import SALE_FIELDS
from tests.conftest import assert_matches_sql, duck


def test_label_codes_sorted_by_code_point(spark):
    df = spark.createDataFrame([("b",), ("b",), ("a",), ("B",), (None,)], "waterfront string")
    fitted = fit_label_codes(df, ["waterfront"])
    assert [r[0] for r in apply_label_codes(df, fitted).collect()] == [2, 2, 1, 0, 3]
    unseen = spark.createDataFrame([("c",), ("a",)], "waterfront string")
    assert [r[0] for r in apply_label_codes(unseen, fitted).collect()] == [3, 1]


def test_many_labels_take_the_same_way(spark):
    n = 50_001
    df = spark.range(n).select(F.format_string("label %08d", (F.col("id") * 7919) % n).alias("view"),
                               ((F.col("id") * 7919) % n).alias("expected"))
    fitted = fit_label_codes(df, ["view"])
    assert fitted.missing == {"view": n}
    assert apply_label_codes(df, fitted).where("view != expected").count() == 0


@pytest.mark.parametrize("most_inside, accuracy", [(100_000, 10_000), (5, 10_000), (100_000, 1)])
def test_medians_of_many_columns(spark, monkeypatch, most_inside, accuracy):
    # Brackets that are narrowed again, and a sketch so poor that brackets miss the median.
    monkeypatch.setattr(features, "MOST_INSIDE", most_inside)
    monkeypatch.setattr(features, "SKETCH_ACCURACY", accuracy)
    chance = random.Random(2)
    rows = [(chance.gauss(0, 1), float(chance.randrange(4)), chance.choice([None, 7.0]), float(i)) for i in range(5000)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    found = features.column_medians(df, df.columns).first()
    for i, value in enumerate(found):
        assert value == statistics.median(row[i] for row in rows if row[i] is not None)


def test_medians_skip_missing_and_nan(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, None), (3.0, None), (10.0, None), (None, None),
                                (float("nan"), None)], "a double, b double")
    row = features.column_medians(df, ["a", "b"]).first()
    assert (row.a, row.b) == (2.5, None)
    with pytest.raises(ValueError):
        features.medians_dict(features.column_medians(df, ["a", "b"]))


def test_split_is_a_function_of_the_id(spark):
    assert split_threshold(0.2) == "33333333"
    ids = spark.range(1, 2001).withColumnRenamed("id", "id")
    one = {r.id: r.t for r in ids.coalesce(1).select("id", is_test_row("id").alias("t")).collect()}
    four = {r.id: r.t for r in ids.repartition(4).select("id", is_test_row("id").alias("t")).collect()}
    assert one == four
    assert 300 < sum(one.values()) < 500


def test_exact_split_size_and_partition_independence(spark):
    for n in (11, 1000, 1001):
        ids = spark.range(1, n + 1)
        expected = math.ceil(0.2 * n)
        got = []
        for parts in (1, 4):
            df = ids.repartition(parts)
            cutoff = exact_split_cutoff(df, "id", 42, 0.2)
            got.append(sorted(r.id for r in df.where(is_test_row_exact(cutoff, "id")).collect()))
        assert got[0] == got[1] and len(got[0]) == expected


def test_scaling_uses_training_rows_only(spark):
    df = spark.createDataFrame([(1.0, False), (3.0, False), (5.0, True)], "x double, is_test boolean")
    s = fit_scaling(df.where("not is_test"), ["x"])
    assert [r.x for r in apply_scaling(df, s).collect()] == [-1.0, 1.0, 3.0]
    df = spark.createDataFrame([(7.0, False), (7.0, False), (9.0, True)], "x double, is_test boolean")
    s = fit_scaling(df.where("not is_test"), ["x"])
    assert [r.x for r in apply_scaling(df, s).collect()] == [0.0, 0.0, 2.0]


def test_least_squares_with_collinear_and_constant_features(spark):
    rows = [(float(a), 2.0 * a, 1.0, 3.0 * a + 1) for a in range(10)]
    df = spark.createDataFrame(rows, "a double, b double, c double, y double")
    model = fit_linear_regression(df, ["a", "b", "c"], "y")
    preds = [r.prediction for r in df.withColumn("prediction", model.prediction()).collect()]
    assert np.allclose(preds, [r[3] for r in rows])


def test_metrics_and_their_special_cases(spark):
    def metrics(pairs):
        df = spark.createDataFrame(pairs, "price double, prediction double")
        return tuple(regression_metrics(df).first())
    mse, r2 = metrics([(1.0, 1.0), (2.0, 2.0), (3.0, 4.0)])
    assert math.isclose(mse, 1 / 3) and math.isclose(r2, 0.5)
    assert metrics([(1.0, 1.0), (1.0, 1.0)]) == (0.0, 1.0)
    assert metrics([(1.0, 2.0), (1.0, 1.0)])[1] == 0.0
    assert metrics([(1.0, 2.0)]) == (None, None)


def test_unreadable_numbers_stop_the_model_job(spark):
    row = ["1", "20230101T000000", "$1,000", "3", "2", "1,000", "5,000", "1", "No", "No View", "Good", "7",
           "1990", "98001", "47.5", "-122.2"]
    ok = spark.createDataFrame([tuple(row)], ", ".join(f"{c} string" for c in SALE_FIELDS))
    assert cleaning.type_training_rows(ok).first().price == 1000.0
    row[3] = "three"
    bad = spark.createDataFrame([tuple(row)], ", ".join(f"{c} string" for c in SALE_FIELDS))
    with pytest.raises(Exception, match="unreadable number in bedrooms"):
        cleaning.type_training_rows(bad).collect()


def test_model_preparation_matches_sql(spark, small_dir):
    for query, sql in [
        (catalog.load_training_feed, cleaning.TRAINING_ROWS_SQL),
        (catalog.encode_categories, features.ENCODE_CATEGORIES_SQL),
        (catalog.feature_medians, features.FEATURE_MEDIANS_SQL),
        (catalog.feature_matrix, features.FEATURE_MATRIX_SQL),
        (catalog.split_train_test, features.SPLIT_TRAIN_TEST_SQL),
        (catalog.split_train_test_exact, features.SPLIT_TRAIN_TEST_EXACT_SQL),
        (catalog.scale_features, features.SCALE_FEATURES_SQL),
    ]:
        assert_matches_sql(query(spark, small_dir), small_dir, sql)


def test_model_job_matches_numpy(spark, odd_dir):
    scaled = np.array(duck(odd_dir).execute(features.SCALE_FEATURES_SQL).fetchall(), dtype=object)
    is_test = scaled[:, 1].astype(bool)
    y, x = scaled[:, 2].astype(float), scaled[:, 3:].astype(float)
    a = np.c_[np.ones((~is_test).sum()), x[~is_test]]
    beta, *_ = np.linalg.lstsq(a, y[~is_test], rcond=None)
    pred = np.c_[np.ones(is_test.sum()), x[is_test]] @ beta
    mse = np.mean((y[is_test] - pred) ** 2)
    r2 = 1 - np.sum((y[is_test] - pred) ** 2) / np.sum((y[is_test] - y[is_test].mean()) ** 2)
    run = model_job.train_price_model(catalog.read_training_feed(spark, odd_dir))
    got = run.metrics.first()
    assert math.isclose(got.mse, mse, rel_tol=1e-9) and math.isclose(got.r2, r2, rel_tol=1e-9)
    terms = {r.term: r.coefficient for r in run.model.linear.terms(spark).collect()}
    assert math.isclose(terms["intercept"], beta[0], rel_tol=1e-9)
    assert run.predictions.count() == int(is_test.sum())


def test_metrics_file(spark, small_dir, tmp_path):
    path = str(tmp_path / "results.txt")
    lines = catalog.write_model_metrics(spark, small_dir, path)
    text = open(path, encoding="utf-8").read().splitlines()
    assert len(text) == 2 and text[0].startswith("Mean Squared Error: ") and text[1].startswith("R² Score: ")
    assert sorted((r.position, r.line) for r in lines.collect()) == [(1, text[0]), (2, text[1])]
    again = catalog.write_model_metrics(spark, small_dir, path)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, lines.collect()))


def test_scoring_sale_lines(spark, small_dir):
    scored = catalog.predict_sale_prices(spark, small_dir)
    assert scored.columns == ["id", "date", "price", "prediction"]
    assert scored.count() == catalog.load_sale_feed(spark, small_dir).count()
    assert scored.where(F.col("prediction").isNull()).count() == 0


def test_one_call_forms(spark):
    from estatelens.operators.features import impute_median, label_encode, standard_scale, train_test_split
    from estatelens.operators.regression import mean_squared_error, r2_score
    from estatelens.sources import name_columns
    df = name_columns(spark.createDataFrame([("b", 1.0), ("a", None), ("b", 3.0)], "_c0 string, _c1 double"),
                      ["waterfront", "x"])
    coded, _ = label_encode(df, ["waterfront"])
    filled, fills = impute_median(coded, ["x"])
    assert fills == {"x": 2.0} and [r.x for r in filled.collect()] == [1.0, 2.0, 3.0]
    scaled, stats = standard_scale(filled, ["x"])
    assert stats.means == {"x": 2.0}
    ids = train_test_split(spark.range(1, 101), "id", 0.2, 42, exact=True)
    assert ids.where("is_test").count() == 20
    pairs = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 4.0)], "price double, prediction double")
    assert math.isclose(mean_squared_error(pairs).first().mse, 1 / 3) and r2_score(pairs).first().r2 == 0.5
    with pytest.raises(ValueError):
        name_columns(df, ["only_one"])


def test_saved_model_scores_like_the_trained_one(spark, small_dir, tmp_path):
    run = model_job.train_price_model(catalog.read_training_feed(spark, small_dir))
    path = model_job.save_model(spark, run.model, str(tmp_path / "model"))
    loaded = model_job.load_model(spark, path)
    assert loaded.fills == run.model.fills and loaded.linear == run.model.linear
    lines = catalog.load_sale_feed(spark, small_dir)
    a = sorted(map(tuple, model_job.score_sale_lines(run.model, lines).collect()), key=repr)
    b = sorted(map(tuple, model_job.score_sale_lines(loaded, lines).collect()), key=repr)
    assert a == b


def test_scaled_training_rows_have_mean_zero_and_unit_spread(spark, small_dir):
    scaled = catalog.scale_features(spark, small_dir)
    train = scaled.where(~F.col("is_test"))
    row = train.agg(*[F.avg(c).alias(f"m_{c}") for c in features.FEATURES],
                    *[F.stddev_pop(c).alias(f"s_{c}") for c in features.FEATURES]).first()
    for c in features.FEATURES:
        assert abs(row[f"m_{c}"]) < 1e-9
        assert abs(row[f"s_{c}"] - 1.0) < 1e-9 or abs(row[f"s_{c}"]) < 1e-12
    ids = catalog.split_train_test(spark, small_dir)
    assert ids.count() == ids.select("id").distinct().count()
