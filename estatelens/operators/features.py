"""Feature preparation for the price model.

Fitted medians, means and deviations are one number per column; they are applied as
literals, in a narrow projection.  Label codes are a table, which Spark joins by broadcast
as long as it is small.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.operators.quantiles import exact_quantiles
from estatelens.operators.running import number_rows
from estatelens.schema import FEATURES, LABEL, LABEL_FIELDS, MODEL_COLUMNS, NON_FEATURES
from estatelens.session import work_folder

CODES = "column string, label string, code int"
GRID = 100  # quantiles by which a median is bracketed
SKETCH_ACCURACY = 2_000  # the sketch's rank error is one in so many
MOST_INSIDE = 100_000  # a bracket that may hold more values is narrowed again before these are counted


@dataclass
class LabelCodes:
    """Codes of each label column: 0-based position among sorted distinct labels.

    ``codes`` is a DataFrame ``(column, label, code)``; ``missing`` maps each
    column to the code of a missing or unseen label (its number of labels).
    """

    codes: DataFrame
    missing: dict[str, int]


def fit_label_codes(df: DataFrame, cols: Sequence[str] = LABEL_FIELDS) -> LabelCodes:
    """Sort each column's distinct present labels by code point and number them from 0.

    The labels are numbered in ranges that are divided among tasks, whatever their number.
    """
    cells = (df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("label"))
                                           for c in cols])).alias("x"))
             .select("x.*").where(F.col("label").isNotNull()).distinct())
    spark, path = df.sparkSession, work_folder(df.sparkSession, "label_codes")
    number_rows(cells, ["column"], ["label"], "code").select(
        "column", "label", F.col("code").cast("int").alias("code")).write.parquet(path)
    codes = spark.read.schema(CODES).parquet(path)
    sizes = {r["column"]: r["n"] for r in codes.groupBy("column").agg(F.count(F.lit(1)).alias("n")).collect()}
    return LabelCodes(codes, {c: int(sizes.get(c, 0)) for c in cols})


def apply_label_codes(df: DataFrame, fitted: LabelCodes) -> DataFrame:
    """Replace each label column by its integer code; missing or unseen labels take the missing code."""
    out = df
    for c in fitted.missing:
        own = fitted.codes.where(F.col("column") == c).select(F.col("label").alias(f"_l_{c}"), F.col("code").alias(f"_c_{c}"))
        out = out.join(own, F.col(c) == F.col(f"_l_{c}"), "left")
    return out.select([F.coalesce(f"_c_{c}", F.lit(fitted.missing[c])).cast("int").alias(c) if c in fitted.missing
                       else F.col(c) for c in df.columns])


def encode_categories(rows: DataFrame, cols: Sequence[str] = LABEL_FIELDS) -> tuple[DataFrame, LabelCodes]:
    """Fit label codes on ``rows`` and apply them; returns the encoded rows and the codes."""
    fitted = fit_label_codes(rows, cols)
    return apply_label_codes(rows, fitted), fitted


def column_medians(df: DataFrame, cols: Sequence[str] = MODEL_COLUMNS) -> DataFrame:
    """Exact median of each column's present values (NaN missing), as one row of doubles.

    A first pass brackets all medians with sketches.  A second one counts, for all columns at
    once, the rows below each bracket and the few different values inside it, which are enough to
    find the median.  Only for columns of very many values are brackets narrowed once more in between.
    """
    cols = list(cols)
    present = [F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")) for c in cols]
    brackets, sizes = _median_brackets(df, present)
    medians = []
    for c, n, found in zip(cols, sizes, _values_in_brackets(df, present, brackets)):
        middle = [_at_rank(found, rank) for rank in ((n - 1) // 2, n // 2)] if n else [None, None]
        if n and None in middle:  # the sketch was further off than it promises
            middle = [exact_quantiles(df, [], c, [0.5], ["median"]).first()["median"]] * 2
        medians.append((middle[0] + middle[1]) / 2 if n else None)
    return df.sparkSession.createDataFrame([tuple(medians)], ", ".join(f"`{c}` double" for c in cols))


def _median_brackets(df: DataFrame, present: list[Column]) -> tuple[list[tuple[float, float] | None], list[int]]:
    """For each column two values between which its median lies, and how many values it has."""
    grid = [i / GRID for i in range(GRID + 1)]
    brackets: list[tuple[float, float] | None] = [None] * len(present)
    before = math.inf
    while True:
        aggregates = []
        for i, (v, bracket) in enumerate(zip(present, brackets)):
            inside = v if bracket is None else F.when(v.between(*bracket), v)
            below = F.lit(0) if bracket is None else F.count_if(v < bracket[0])
            aggregates += [F.count(v).alias(f"n{i}"), below.alias(f"below{i}") if bracket else F.max(below).alias(f"below{i}"),
                           F.count(inside).alias(f"inside{i}"),
                           F.percentile_approx(inside, grid, SKETCH_ACCURACY).alias(f"grid{i}")]
        row = df.agg(*aggregates).first()
        for i in range(len(present)):
            if row[f"inside{i}"]:
                at = ((row[f"n{i}"] - 1) / 2 - row[f"below{i}"]) / row[f"inside{i}"] * GRID
                lo, hi = (min(max(place, 0), GRID) for place in (math.floor(at) - 1, math.ceil(at) + 1))
                brackets[i] = (row[f"grid{i}"][lo], row[f"grid{i}"][hi])
        most = max([row[f"inside{i}"] for i in range(len(present))], default=0)
        if most * 3 / GRID <= MOST_INSIDE or most >= before:  # what no bracket divides are equal values
            return brackets, [row[f"n{i}"] for i in range(len(present))]
        before = most


def _values_in_brackets(df: DataFrame, present: list[Column], brackets: list) -> list[list[tuple[float, int]]]:
    """Per column the sorted values inside its bracket with their counts, after one entry for all that are below.

    A row adds one number, whose bits tell for each column whether it is below, and its values
    inside brackets, which are few.
    """
    bits, cells = F.lit(0).cast("long"), []
    for i, (v, bracket) in enumerate(zip(present, brackets)):
        if bracket is None:
            continue
        bits = bits + F.when(v < bracket[0], 1 << 2 * i).when(v.between(*bracket), 2 << 2 * i).otherwise(0)
        if bracket[0] < bracket[1]:
            cells.append(F.struct(F.lit(i).alias("column"), F.when(v.between(*bracket), v).alias("value"),
                                  F.lit(0).cast("long").alias("bits")))
    whole = F.array(F.struct(F.lit(-1).alias("column"), F.lit(0.0).alias("value"), bits.alias("bits")))
    if cells:
        whole = F.concat(whole, F.filter(F.array(*cells), lambda cell: cell["value"].isNotNull()))
    counts = df.select(F.explode(whole).alias("cell")).groupBy("cell.column", "cell.value", "cell.bits").count().collect()
    out = []
    for i, bracket in enumerate(brackets):
        sides = [sum(r["count"] for r in counts if r["column"] == -1 and r["bits"] >> 2 * i & 3 == side) for side in (1, 2)]
        inside = sorted((r["value"], r["count"]) for r in counts if r["column"] == i)
        if bracket is not None and bracket[0] == bracket[1]:
            inside = [(bracket[0], sides[1])]
        out.append([(None, sides[0]), *inside])
    return out


def _at_rank(counts: list[tuple[float, int]], rank: int) -> float | None:
    """The value at a 0-based rank; None where it isn't among those counted."""
    for value, n in counts:
        if rank < n:
            return value
        rank -= n
    return None


def approx_column_medians(df: DataFrame, cols: Sequence[str] = MODEL_COLUMNS, accuracy: int = 10_000) -> DataFrame:
    """Approximate median of each column (rank error at most ``1/accuracy``), one row of doubles.

    Each value is one of the column's present values; NaN counts as missing.
    """
    def clean(c: str) -> Column:
        v = F.col(c).cast("double")
        return F.when(~F.isnan(v), v)
    return df.agg(*[F.percentile_approx(clean(c), 0.5, accuracy).alias(c) for c in cols])


def medians_dict(medians: DataFrame, require: bool = True) -> dict[str, float | None]:
    """The one-row median table as a dict; with ``require`` a column without values is an error."""
    row = medians.first().asDict()
    if require:
        empty = [c for c, v in row.items() if v is None]
        if empty:
            raise ValueError(f"columns without any present value: {empty}")
    return row


def impute(df: DataFrame, fills: Mapping[str, float]) -> DataFrame:
    """Fill nulls (and NaN) of the given columns with fixed values, as doubles."""
    out = []
    for c in df.columns:
        if c in fills:
            v = F.col(c).cast("double")
            out.append(F.coalesce(F.when(~F.isnan(v), v), F.lit(fills[c])).alias(c))
        else:
            out.append(F.col(c))
    return df.select(out)


def drop_non_features(df: DataFrame, cols: Sequence[str] = NON_FEATURES, keep: Sequence[str] = ("id",)) -> DataFrame:
    """Drop the columns the model does not use, keeping ``keep`` as row keys; all must exist."""
    absent = [c for c in cols if c not in df.columns]
    if absent:
        raise ValueError(f"columns to drop are missing: {absent}")
    return df.drop(*[c for c in cols if c not in keep])


def feature_matrix(typed: DataFrame, codes: LabelCodes, fills: Mapping[str, float]) -> DataFrame:
    """id, price and the ten features as doubles, labels encoded and gaps filled."""
    encoded = apply_label_codes(drop_non_features(typed), codes)
    filled = impute(encoded, fills)
    return filled.select(F.col("id"), *[F.col(c).cast("double").alias(c) for c in (LABEL,) + FEATURES])


# --- splitting ------------------------------------------------------------------

def split_threshold(fraction: float) -> str:
    """``fraction`` of 2^32 as eight lowercase hex digits: the digest prefix cut-off."""
    return format(min(int(fraction * 2 ** 32), 2 ** 32 - 1), "08x")


def split_digest(key: str | Column = "id", seed: int = 42) -> Column:
    """Lowercase hex MD5 of ``'<seed>:<key>'``: a row's position in the seeded shuffle."""
    k = F.col(key) if isinstance(key, str) else key
    return F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))


def is_test_row(key: str | Column = "id", seed: int = 42, fraction: float = 0.2) -> Column:
    """True for rows whose key falls in the test share of the seeded split.

    A pure function of the key, so all rows of a key fall on one side and the
    split needs no join, no shuffle and no knowledge of row order.
    """
    return split_digest(key, seed) < F.lit(split_threshold(fraction))


def exact_split_cutoff(df: DataFrame, key: str = "id", seed: int = 42, fraction: float = 0.2,
                       prefix_len: int = 4) -> str | None:
    """The largest digest among the ``ceil(fraction * n)`` smallest of the ``n`` distinct keys.

    Digests are counted per ``prefix_len``-hex-digit prefix (at most 16^prefix_len
    small rows reach the driver); only the prefix bucket holding the cut-off is
    ranked, and that bucket holds about n / 16^prefix_len keys.
    """
    digests = df.where(F.col(key).isNotNull()).select(F.col(key)).distinct().select(split_digest(key, seed).alias("d"))
    digests = digests.cache()
    try:
        buckets = sorted((r["p"], r["n"]) for r in
                         digests.groupBy(F.substring("d", 1, prefix_len).alias("p"))
                         .agg(F.count(F.lit(1)).alias("n")).collect())
        n = sum(c for _, c in buckets)
        k = math.ceil(fraction * n - 1e-9)
        if k <= 0:
            return None
        seen = 0
        for p, c in buckets:
            if seen + c >= k:
                inside = (digests.where(F.substring("d", 1, prefix_len) == p)
                          .orderBy("d").limit(k - seen).agg(F.max("d").alias("d")).first())
                return inside["d"]
            seen += c
        return None
    finally:
        digests.unpersist()


def is_test_row_exact(cutoff: str | None, key: str | Column = "id", seed: int = 42) -> Column:
    """True for keys whose digest is at or below the exact-size ``cutoff``."""
    if cutoff is None:
        return F.lit(False)
    return split_digest(key, seed) <= F.lit(cutoff)


# --- scaling ------------------------------------------------------------------

@dataclass
class Scaling:
    """Per-feature mean and population deviation (0 replaced by 1) of the training rows."""

    means: dict[str, float]
    scales: dict[str, float]


def fit_scaling(train: DataFrame, cols: Sequence[str] = FEATURES) -> Scaling:
    """Means and population deviations of ``cols`` over ``train``, in one aggregation."""
    row = train.agg(*[F.avg(c).alias(f"m_{c}") for c in cols],
                    *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
    means, scales = {}, {}
    for c in cols:
        if row[f"m_{c}"] is None:
            raise ValueError("no training rows to fit the scaling on")
        means[c] = float(row[f"m_{c}"])
        s = row[f"s_{c}"]
        scales[c] = 1.0 if s is None or s == 0 or math.isnan(s) else float(s)
    return Scaling(means, scales)


def apply_scaling(df: DataFrame, scaling: Scaling) -> DataFrame:
    """``(x - mean) / scale`` for each fitted column; other columns unchanged."""
    return df.select([((F.col(c) - F.lit(scaling.means[c])) / F.lit(scaling.scales[c])).alias(c)
                      if c in scaling.means else F.col(c) for c in df.columns])


def _model_sql() -> dict[str, str]:
    from estatelens.operators.cleaning import TRAINING_ROWS_SQL
    labels = " UNION ALL ".join(
        f"SELECT DISTINCT '{c}' AS col, {c} AS v FROM t WHERE {c} IS NOT NULL" for c in LABEL_FIELDS)
    codes = f"""codes AS (SELECT col, v, CAST(row_number() OVER (PARTITION BY col ORDER BY v) - 1 AS INTEGER) AS code
              FROM ({labels})),
miss AS (SELECT c.col, CAST(count(x.v) AS INTEGER) AS n
         FROM (VALUES {", ".join(f"('{c}')" for c in LABEL_FIELDS)}) c(col) LEFT JOIN codes x USING (col) GROUP BY c.col)"""
    enc_cols = []
    joins = []
    for c in LABEL_FIELDS:
        enc_cols.append(f"coalesce(k_{c}.code, (SELECT n FROM miss WHERE col = '{c}')) AS {c}")
        joins.append(f"LEFT JOIN codes k_{c} ON k_{c}.col = '{c}' AND k_{c}.v = t.{c}")
    other = [c for c in MODEL_COLUMNS if c not in LABEL_FIELDS]
    encoded = (f"SELECT t.id, {', '.join('t.' + c for c in other)}, {', '.join(enc_cols)} FROM t "
               + " ".join(joins))
    base = f"WITH t AS ({TRAINING_ROWS_SQL}),\n{codes},\nenc AS ({encoded})"
    medians = ", ".join(f"median(CAST({c} AS DOUBLE)) AS {c}" for c in MODEL_COLUMNS)
    matrix_cols = ", ".join(f"coalesce(CAST(e.{c} AS DOUBLE), m.{c}) AS {c}" for c in MODEL_COLUMNS)
    with_matrix = f"{base},\nmed AS (SELECT {medians} FROM enc),\nmat AS (SELECT e.id, {matrix_cols} FROM enc e, med m)"
    split = "md5('42:' || CAST(id AS VARCHAR)) < '33333333'"
    stats = ", ".join(f"avg({c}) AS m_{c}, CASE WHEN stddev_pop({c}) = 0 THEN 1 ELSE stddev_pop({c}) END AS s_{c}"
                      for c in FEATURES)
    scaled = ", ".join(f"(x.{c} - s.m_{c}) / s.s_{c} AS {c}" for c in FEATURES)
    return {
        "encode_categories": f"{base}\nSELECT id, {', '.join(LABEL_FIELDS)} FROM enc",
        "feature_medians": f"{base}\nSELECT {medians} FROM enc",
        "feature_matrix": f"{with_matrix}\nSELECT * FROM mat",
        "split_train_test": f"WITH t AS ({TRAINING_ROWS_SQL})\nSELECT DISTINCT id, {split} AS is_test FROM t",
        "split_train_test_exact": f"""WITH t AS ({TRAINING_ROWS_SQL}),
ids AS (SELECT DISTINCT id FROM t WHERE id IS NOT NULL),
r AS (SELECT id, row_number() OVER (ORDER BY md5('42:' || CAST(id AS VARCHAR))) AS rn, count(*) OVER () AS n FROM ids)
SELECT id, rn <= ceil(0.2 * n) AS is_test FROM r""",
        "scale_features": f"""{with_matrix},
x AS (SELECT *, {split} AS is_test FROM mat),
s AS (SELECT {stats} FROM x WHERE NOT is_test)
SELECT x.id, x.is_test, x.price, {scaled} FROM x, s""",
    }


_MODEL_SQL = _model_sql()
# Model preparation steps in DuckDB SQL over a view named house_training_raw.
ENCODE_CATEGORIES_SQL = _MODEL_SQL["encode_categories"]
FEATURE_MEDIANS_SQL = _MODEL_SQL["feature_medians"]
FEATURE_MATRIX_SQL = _MODEL_SQL["feature_matrix"]
SPLIT_TRAIN_TEST_SQL = _MODEL_SQL["split_train_test"]
SPLIT_TRAIN_TEST_EXACT_SQL = _MODEL_SQL["split_train_test_exact"]
SCALE_FEATURES_SQL = _MODEL_SQL["scale_features"]


# --- one-call forms of the fit-and-apply steps ------------------------------------

def label_encode(df: DataFrame, cols: Sequence[str] = LABEL_FIELDS,
                 fitted: LabelCodes | None = None) -> tuple[DataFrame, LabelCodes]:
    """Code the label columns, fitting the codes on ``df`` unless ``fitted`` is given."""
    fitted = fitted or fit_label_codes(df, cols)
    return apply_label_codes(df, fitted), fitted


def impute_median(df: DataFrame, cols: Sequence[str] = MODEL_COLUMNS,
                  medians: Mapping[str, float] | None = None) -> tuple[DataFrame, dict[str, float]]:
    """Fill gaps in ``cols`` with their exact medians (computed on ``df`` unless given)."""
    fills = dict(medians) if medians is not None else medians_dict(column_medians(df, cols), require=True)
    return impute(df, {c: fills[c] for c in cols}), fills


def train_test_split(df: DataFrame, key: str = "id", test_size: float = 0.2, seed: int = 42,
                     exact: bool = False) -> DataFrame:
    """``df`` with a boolean ``is_test`` from the seeded hash split of ``key``.

    ``exact=True`` makes the test set exactly ``ceil(test_size * n)`` of the ``n``
    distinct keys; otherwise each key's side depends on the key alone.
    """
    if exact:
        return df.withColumn("is_test", is_test_row_exact(exact_split_cutoff(df, key, seed, test_size), key, seed))
    return df.withColumn("is_test", is_test_row(key, seed, test_size))


def standard_scale(df: DataFrame, cols: Sequence[str] = FEATURES, stats: Scaling | None = None,
                   train_filter: Column | None = None) -> tuple[DataFrame, Scaling]:
    """Standardise ``cols`` with ``stats``, or with statistics of the rows matching ``train_filter``."""
    if stats is None:
        stats = fit_scaling(df if train_filter is None else df.where(train_filter), cols)
    return apply_scaling(df, stats), stats
