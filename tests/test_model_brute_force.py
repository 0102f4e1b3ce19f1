"""The model queries against an independent pandas/NumPy computation of the same model."""

import datetime as dt
import hashlib
import math
import re

import numpy as np
import pandas as pd
import pytest

from estatelens import catalog
from estatelens.operators.cleaning import SALE_LINES_SQL, TRAINING_ROWS_SQL
from estatelens.schema import FEATURES, LABEL_FIELDS
from tests.conftest import duck


def digest(i: int) -> str:
    return hashlib.md5(f"42:{i}".encode()).hexdigest()


def codes_of(frame: pd.DataFrame) -> dict[str, dict[str, int]]:
    return {c: {v: i for i, v in enumerate(sorted(frame[c].dropna().unique()))} for c in LABEL_FIELDS}


def encode(frame: pd.DataFrame, codes) -> pd.DataFrame:
    out = frame.copy()
    for c in LABEL_FIELDS:
        out[c] = out[c].map(lambda v, m=codes[c]: m.get(v, len(m)) if v is not None else len(m)).astype(float)
    return out


def fit_and_score(train: pd.DataFrame, test: pd.DataFrame):
    x = train[list(FEATURES)].to_numpy(float)
    mean, sd = x.mean(axis=0), x.std(axis=0)
    sd[sd == 0] = 1.0
    a = np.c_[np.ones(len(train)), (x - mean) / sd]
    beta, *_ = np.linalg.lstsq(a, train["price"].to_numpy(float), rcond=None)
    def predict(frame):
        z = (frame[list(FEATURES)].to_numpy(float) - mean) / sd
        return np.c_[np.ones(len(frame)), z] @ beta
    return beta, predict


def metrics(y, p):
    if len(y) < 2:
        return None, None
    mse = float(np.mean((y - p) ** 2))
    sst = float(np.sum((y - y.mean()) ** 2))
    r2 = (1.0 if mse == 0 else 0.0) if sst == 0 else 1 - float(np.sum((y - p) ** 2)) / sst
    return mse, r2


@pytest.fixture(scope="module")
def typed(odd_dir):
    rows = duck(odd_dir).execute(TRAINING_ROWS_SQL).df()
    return rows.astype({c: object for c in LABEL_FIELDS}).where(rows.notna(), None)


def all_rows_model(typed):
    codes = codes_of(typed)
    enc = encode(typed, codes)
    cols = ["price"] + list(FEATURES)
    med = {c: float(np.nanmedian(enc[c].to_numpy(float))) for c in cols}
    filled = enc.copy()
    for c in cols:
        filled[c] = filled[c].astype(float).fillna(med[c])
    return codes, med, filled


def test_default_and_exact_split_metrics(spark, odd_dir, typed):
    _, _, filled = all_rows_model(typed)
    is_test = filled["id"].map(lambda i: digest(int(i)) < "33333333")
    beta, predict = fit_and_score(filled[~is_test], filled[is_test])
    y = filled[is_test]["price"].to_numpy(float)
    mse, r2 = metrics(y, predict(filled[is_test]))
    got = catalog.train_price_model(spark, odd_dir).first()
    assert math.isclose(got.mse, mse, rel_tol=1e-9) and math.isclose(got.r2, r2, rel_tol=1e-9)
    terms = {r.term: r.coefficient for r in catalog.price_model_coefficients(spark, odd_dir).collect()}
    assert np.allclose([terms["intercept"]] + [terms[f] for f in FEATURES], beta, rtol=1e-7)
    preds = catalog.test_set_predictions(spark, odd_dir).toPandas()
    assert len(preds) == int(is_test.sum())
    assert np.allclose(np.sort(preds["prediction"].to_numpy()), np.sort(predict(filled[is_test])), rtol=1e-9)

    ids = sorted(filled["id"].unique(), key=lambda i: digest(int(i)))
    test_ids = set(ids[:math.ceil(0.2 * len(ids))])
    exact = filled["id"].isin(test_ids)
    _, predict = fit_and_score(filled[~exact], filled[exact])
    mse, r2 = metrics(filled[exact]["price"].to_numpy(float), predict(filled[exact]))
    got = catalog.train_price_model_exact_split(spark, odd_dir).first()
    assert math.isclose(got.mse, mse, rel_tol=1e-9) and math.isclose(got.r2, r2, rel_tol=1e-9)


def train_only_metrics(train: pd.DataFrame, test: pd.DataFrame):
    """Codes, medians, scaling and fit from ``train`` alone; mse and r2 over the priced rows of ``test``."""
    codes = codes_of(train)
    enc_train, enc_test = encode(train, codes), encode(test, codes)
    med = {c: float(np.nanmedian(enc_train[c].to_numpy(float))) for c in FEATURES}

    def fill(frame):
        out = frame.copy()
        for c in FEATURES:
            out[c] = out[c].astype(float).fillna(med[c])
        out["price"] = out["price"].astype(float)
        return out[out["price"].notna()]

    tr, te = fill(enc_train), fill(enc_test)
    _, predict = fit_and_score(tr, te)
    return metrics(te["price"].to_numpy(float), predict(te))


def test_train_only_fit_metrics(spark, odd_dir, typed):
    is_test = typed["id"].map(lambda i: digest(int(i)) < "33333333")
    mse, r2 = train_only_metrics(typed[~is_test], typed[is_test])
    got = catalog.train_price_model_train_only_fit(spark, odd_dir).first()
    assert math.isclose(got.mse, mse, rel_tol=1e-9) and math.isclose(got.r2, r2, rel_tol=1e-9)


def test_backtest_knows_only_what_was_known(spark, odd_dir):
    columns = TRAINING_ROWS_SQL.replace("FROM house_training_raw", ", received_at FROM house_training_dated")
    con = duck(odd_dir)
    con.execute(f"CREATE VIEW house_training_dated AS SELECT * FROM read_parquet('{odd_dir}/house_training_dated.parquet')")
    rows = con.execute(columns).df()
    received = rows["received_at"]
    day = rows["date"].map(lambda d: pd.to_datetime(d[:8], format="%Y%m%d", errors="coerce")
                           if isinstance(d, str) and re.fullmatch("[0-9]{8}T[0-9]{6}", d) else pd.NaT)
    rows = rows.astype({c: object for c in LABEL_FIELDS}).where(rows.notna(), None)
    priced = rows["price"].notna()
    days = [dt.date(2019, 1, 1), dt.date(2022, 1, 1), dt.date(2024, 1, 1)]
    got = catalog.backtest_price_model(spark, odd_dir, days).collect()
    assert [r.cut_off for r in got] == days
    assert (got[0].train_rows, got[0].mse, got[0].r2) == (0, None, None)
    for cut, row in zip(map(pd.Timestamp, days[1:]), got[1:]):
        train = priced & (received < cut) & (day.isna() | (day < cut))
        test = priced & (day >= cut) & (day < cut + pd.DateOffset(years=1))
        assert (row.train_rows, row.test_rows) == (train.sum(), test.sum())
        assert (row.mse, row.r2) == pytest.approx(train_only_metrics(rows[train], rows[test]), rel=1e-9)


def test_sale_lines_scored_with_the_model(spark, odd_dir, typed):
    codes, med, filled = all_rows_model(typed)
    is_test = filled["id"].map(lambda i: digest(int(i)) < "33333333")
    _, predict = fit_and_score(filled[~is_test], filled[is_test])
    lines = duck(odd_dir).execute(SALE_LINES_SQL).df()
    lines = lines.astype({c: object for c in LABEL_FIELDS}).where(lines.notna(), None)
    feats = encode(lines, codes)
    for c in FEATURES:
        feats[c] = feats[c].astype(float).fillna(med[c])
    expected = np.sort(predict(feats))
    got = catalog.predict_sale_prices(spark, odd_dir).toPandas()
    assert len(got) == len(lines)
    assert np.allclose(np.sort(got["prediction"].to_numpy()), expected, rtol=1e-9)


def test_residuals_by_zipcode(spark, odd_dir):
    """Residual summaries equal a pandas aggregation of the scored lines (scoring is checked above)."""
    from estatelens.plans import model_job
    run = model_job.train_price_model(catalog.read_training_feed(spark, odd_dir))
    lines = model_job.score_sale_lines(run.model, catalog.load_sale_feed(spark, odd_dir),
                                       keep=("zipcode", "price")).toPandas()
    lines["r"] = lines["price"] - lines["prediction"]
    got = {r.zipcode: r for r in catalog.model_residuals_by_zipcode(spark, odd_dir).collect()}
    for z, g in lines.groupby(lines["zipcode"].fillna("<null>")):
        key = None if z == "<null>" else z
        r = got[key]
        assert r.lines == len(g) and r.priced == int(g["price"].notna().sum())
        priced = g[g["price"].notna()]
        if len(priced):
            assert math.isclose(r.mean_residual, priced["r"].mean(), rel_tol=1e-9, abs_tol=1e-6)
            assert math.isclose(r.rms_residual, float(np.sqrt((priced["r"] ** 2).mean())), rel_tol=1e-9)
        else:
            assert r.mean_residual is None
