"""Every named query as a function of ``(spark, data_dir)``.

``data_dir`` is a folder of Parquet tables (``house_sales_raw.parquet``,
``house_training_raw.parquet``, ``view_scale.parquet``).  Each function reads
the tables it needs, runs the library's operators and returns a DataFrame.
Jobs that write files place them in a fresh folder under the session's
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens import sinks
from estatelens.operators import (cleaning, comparables, drift, features, history, market, price_index, quality,
                                  quantiles, ranking, reports)
from estatelens.plans import intake_job, merge_job, model_job, reports_job
from estatelens.schema import LABEL_FIELDS, MODEL_COLUMNS, REPORT_FILES
from estatelens.session import work_folder
from estatelens.sinks import fs, read_metrics_lines, write_metrics
from estatelens.sources import read_sale_feed, read_table, read_training_feed, read_view_scale, table_path


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.type_sale_lines(read_sale_feed(spark, data_dir))


# --- typing and cleaning -----------------------------------------------------

def load_sale_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed report-feed lines, header lines dropped, repeated lines kept."""
    return _lines(spark, data_dir)


def clean_report_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each data line's id text, price text and cleaned price."""
    return cleaning.clean_report_price(read_sale_feed(spark, data_dir))


def unparsable_price_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine: data lines whose price text is present but unreadable."""
    return cleaning.unparsable_price_rows(read_sale_feed(spark, data_dir))


# --- market reports ----------------------------------------------------------

def price_stats_by_zipcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, maximum, minimum price and priced-line count per zipcode."""
    return reports.price_stats_by_zipcode(_lines(spark, data_dir))


def features_by_bedrooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price, mean living area and line count per bedroom count."""
    return reports.features_by_bedrooms(_lines(spark, data_dir))


def condition_grade_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line count per (condition, grade) pair."""
    return reports.condition_grade_distribution(_lines(spark, data_dir))


def waterfront_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price, line count and mean numeric view per waterfront value."""
    return reports.waterfront_summary(_lines(spark, data_dir))


def waterfront_summary_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """The waterfront summary with view labels scored by the view score table."""
    return reports.waterfront_summary(_lines(spark, data_dir), read_view_scale(spark, data_dir))


def sale_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of data lines in the report feed."""
    return reports.row_count(read_sale_feed(spark, data_dir))


def preview_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five typed lines in full column order."""
    return reports.preview(_lines(spark, data_dir), 5)


# --- quality and delivery ----------------------------------------------------

def sale_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered field of the report feed: lines, missing, unreadable, distinct texts."""
    return quality.sale_feed_profile(read_sale_feed(spark, data_dir))


def model_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per field of the model feed: rows, missing, unreadable, distinct texts."""
    return quality.model_feed_profile(read_training_feed(spark, data_dir))


def feed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: arrival, data lines, header lines and late lines."""
    return quality.feed_file_audit(read_sale_feed(spark, data_dir))


def stale_file_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files with far more late lines or unreadable prices than usual."""
    return quality.stale_file_alerts(read_sale_feed(spark, data_dir))


# --- sale history ------------------------------------------------------------

def dedupe_sale_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct typed line with its number of copies and first arrival."""
    return history.dedupe_sale_lines(_lines(spark, data_dir))


def price_stats_by_zipcode_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zipcode price statistics counting each distinct line once."""
    return history.price_stats_by_zipcode_distinct(_lines(spark, data_dir))


def price_stats_by_zipcode_for_period(spark: SparkSession, data_dir: str,
                                      start: str = "2023-01-01", end: str = "2024-01-01") -> DataFrame:
    """Zipcode price statistics over sales dated in [start, end)."""
    return history.price_stats_by_zipcode_for_period(_lines(spark, data_dir), start, end)


def corrected_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per sale with the price of its latest delivery."""
    return history.corrected_sales(_lines(spark, data_dir))


def latest_sale_per_house(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each house's latest sale and its number of sale dates."""
    return history.latest_sale_per_house(_lines(spark, data_dir))


def monthly_sales_by_zipcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, priced lines and mean price per zipcode and sale month."""
    return history.monthly_sales_by_zipcode(_lines(spark, data_dir))


# --- quantiles, distinct counts and top-k -----------------------------------

def median_price_by_zipcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median price and priced-line count per zipcode."""
    return quantiles.median_by_group(_lines(spark, data_dir), ["zipcode"], "price", "median_price", "priced")


def approx_price_quantiles_by_zipcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and 90th percentile of price per zipcode (rank error <= 0.01%)."""
    return quantiles.approx_quantiles_by_group(_lines(spark, data_dir), ["zipcode"], "price",
                                               [0.25, 0.5, 0.75, 0.9], ["p25", "p50", "p75", "p90"],
                                               accuracy=10_000, count_name="priced")


def approx_distinct_houses_by_zipcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and an estimate of distinct houses per zipcode."""
    return quantiles.approx_distinct_by_group(_lines(spark, data_dir), ["zipcode"], "id", rsd=0.01,
                                              count_name="lines", distinct_name="houses")


def top_zipcodes_by_avg_price(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k zipcodes with the highest mean price."""
    return ranking.top_zipcodes_by_avg_price(price_stats_by_zipcode(spark, data_dir), k)


def top_priced_sales(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k highest-priced sale lines."""
    return ranking.top_priced_sales(_lines(spark, data_dir), k)


# --- the model ---------------------------------------------------------------

def _typed_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed model rows, written once for the several passes of the model steps."""
    return model_job.prepare_rows(read_training_feed(spark, data_dir))


def _prepared(spark: SparkSession, data_dir: str):
    typed = _typed_training(spark, data_dir)
    codes, fills = model_job.fit_preparation(typed)
    return typed, codes, fills


def load_training_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed model-feed rows; an unreadable number stops the job."""
    return cleaning.type_training_rows(read_training_feed(spark, data_dir), strict=True)


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model row's id and the codes of its waterfront, view and condition labels."""
    typed = _typed_training(spark, data_dir)
    encoded, _ = features.encode_categories(typed.select("id", *LABEL_FIELDS))
    return encoded


def feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median of every model column after encoding: the fill values."""
    typed = _typed_training(spark, data_dir)
    encoded, _ = features.encode_categories(typed.select(*MODEL_COLUMNS))
    return features.column_medians(encoded, MODEL_COLUMNS)


def approx_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate medians of the model columns (rank error at most 0.01%)."""
    typed = _typed_training(spark, data_dir)
    encoded, _ = features.encode_categories(typed.select(*MODEL_COLUMNS))
    return features.approx_column_medians(encoded, MODEL_COLUMNS, accuracy=10_000)


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """id, price and the ten features, encoded and median-filled."""
    typed, codes, fills = _prepared(spark, data_dir)
    return features.feature_matrix(typed, codes, fills)


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct house id with its side of the seeded 80/20 split."""
    ids = _typed_training(spark, data_dir).select("id").distinct()
    return ids.select("id", features.is_test_row("id", 42, 0.2).alias("is_test"))


def split_train_test_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct house id; exactly ceil(0.2 n) of them are test ids."""
    typed = _typed_training(spark, data_dir)
    cutoff = features.exact_split_cutoff(typed, "id", 42, 0.2)
    ids = typed.select("id").distinct()
    return ids.select("id", features.is_test_row_exact(cutoff, "id", 42).alias("is_test"))


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows marked by the split and standardised with training statistics."""
    typed, codes, fills = _prepared(spark, data_dir)
    matrix = features.feature_matrix(typed, codes, fills)
    scaled, _ = model_job.scaled_split(matrix, features.is_test_row("id", 42, 0.2))
    return scaled


def price_model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted intercept and coefficients in scaled units."""
    run = model_job.train_price_model(read_training_feed(spark, data_dir))
    return run.model.linear.terms(spark)


def test_set_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """id, filled price and predicted price of every test row."""
    return model_job.train_price_model(read_training_feed(spark, data_dir)).predictions


def train_price_model(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """The model job: returns (mse, r2) and writes the metric file and test predictions.

    Side outputs go to ``work_dir`` (default: a fresh folder under the session's
    checkpoint folder): ``results.txt`` and the ``predictions`` Parquet table.
    """
    run = model_job.train_price_model(read_training_feed(spark, data_dir))
    work_dir = work_dir or work_folder(spark, "price_model")
    run.predictions.write.mode("overwrite").parquet(f"{work_dir}/predictions")
    metrics = run.metrics.cache()
    write_metrics(spark, metrics, f"{work_dir}/results.txt")
    return metrics


def write_model_metrics(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the model's metric file and return its two lines."""
    run = model_job.train_price_model(read_training_feed(spark, data_dir))
    path = path or f"{work_folder(spark, 'model_metrics')}/results.txt"
    write_metrics(spark, run.metrics, path)
    return read_metrics_lines(spark, path)


def train_price_model_exact_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model metrics when exactly ceil(0.2 n) house ids are held out."""
    return model_job.train_price_model(read_training_feed(spark, data_dir), exact=True).metrics


def train_price_model_train_only_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model metrics with codes and medians learned from training rows only."""
    return model_job.train_price_model_train_only_fit(read_training_feed(spark, data_dir)).metrics


def predict_sale_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every report-feed line scored by the model trained on the model feed."""
    run = model_job.train_price_model(read_training_feed(spark, data_dir))
    return model_job.score_sale_lines(run.model, _lines(spark, data_dir))


def model_residuals_by_zipcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the price model errs: mean and root mean squared residual of sale lines per zipcode."""
    run = model_job.train_price_model(read_training_feed(spark, data_dir))
    return model_job.residuals_by_zipcode(run.model, _lines(spark, data_dir))


# --- report files ------------------------------------------------------------

def validate_sale_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """(lines, priced) of the report feed, after the missing/empty/no-price checks."""
    return reports_job.validate_sale_feed(spark, table_path(data_dir, "house_sales_raw"))


def refresh_reports(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    """Publish the four reports as single CSV files; returns (report, rows)."""
    dest = dest or work_folder(spark, "reports")
    return reports_job.refresh_reports(spark, table_path(data_dir, "house_sales_raw"), dest)


def publish_reports(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    """Publish the four report tables under their file names; returns (report, rows)."""
    dest = dest or work_folder(spark, "published")
    named = {REPORT_FILES[n]: df for n, df in reports.all_reports(_lines(spark, data_dir)).items()}
    return sinks.publish_reports(spark, named, dest)


def write_report_csv(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    """Write the bedrooms report as CSV part files and read it back typed."""
    dest = dest or f"{work_folder(spark, 'report_csv')}/house_features_analysis"
    report = reports.features_by_bedrooms(_lines(spark, data_dir))
    sinks.write_csv(report, dest)
    return sinks.read_report_csv(spark, dest, "bedrooms int, avg_price double, avg_sqft double, count bigint")


# --- incremental merge -------------------------------------------------------

def incremental_sales_merge(spark: SparkSession, data_dir: str, table: str | None = None,
                            months_per_merge: int = 6) -> DataFrame:
    """Merge the feed's files into a table of current sales, in arrival order.

    Files are merged in arrival windows of ``months_per_merge`` months (a file
    is never split: all its lines share one arrival time), then the first
    window is merged again to show that re-merging changes nothing.  Returns
    the final table: one row per sale with its winning price and arrival.
    """
    table = table or work_folder(spark, "current_sales")
    lines = _lines(spark, data_dir)
    window = F.floor((F.year("received_at") * 12 + F.month("received_at") - 1) / months_per_merge)
    keyed = lines.withColumn("_window", window)
    arrivals = work_folder(spark, "arrivals")
    keyed = merge_job.store_lines_by(keyed, "_window", arrivals)
    windows = sorted(r["_window"] for r in keyed.select("_window").distinct().collect())
    for w in windows:
        merge_job.merge_sale_files(spark, keyed.where(F.col("_window") == w).drop("_window"), table)
    if windows:
        merge_job.merge_sale_files(spark, keyed.where(F.col("_window") == windows[0]).drop("_window"), table)
    fs.delete(spark, arrivals)
    return merge_job.current_sales(spark, table)


# --- further market measures -------------------------------------------------

def price_per_sqft_by_zipcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price per square foot of living area per zipcode."""
    return market.price_per_sqft_by_zipcode(_lines(spark, data_dir))


def repeat_sale_appreciation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled yearly price change between consecutive sales of the same house, per zipcode."""
    return market.repeat_sale_appreciation(_lines(spark, data_dir))


def zipcode_sale_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Houses sold and the median days since their previous sale, per zipcode and month."""
    return market.zipcode_sale_velocity(_lines(spark, data_dir))


# --- delivered files -----------------------------------------------------------

def merge_sale_files(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Take the delivered CSV files into a table of current sales, and return it.

    Refused files and quarantined lines lie beside it (``intake_job.refused_files``,
    ``intake_job.quarantined_lines``).  Calling it again with the same ``table`` takes in
    only files that came since.
    """
    table = table or work_folder(spark, "current_sales")
    intake_job.take_in_files(spark, read_table(spark, data_dir, "sale_files"), table)
    return merge_job.current_sales(spark, table)


# --- market value over place and time --------------------------------------------

def comparable_sale_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sale with the median price of similar houses sold nearby in the 180 days before."""
    return comparables.comparable_sale_prices(_lines(spark, data_dir))


def monthly_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price index by month from consecutive sales of the same houses."""
    return price_index.monthly_price_index(history.corrected_sales(_lines(spark, data_dir)))


def model_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the scored sale lines have drifted from the rows that the price model learns from."""
    trained = cleaning.type_training_rows(read_training_feed(spark, data_dir))
    return drift.field_drift(trained, _lines(spark, data_dir))


BACKTEST_DAYS = tuple(dt.date(year, 1, 1) for year in (2022, 2023, 2024))


def backtest_price_model(spark: SparkSession, data_dir: str, cut_offs=BACKTEST_DAYS) -> DataFrame:
    """Error of the price model on the year after each cut-off day, trained on what was known then."""
    return model_job.backtest_price_model(read_table(spark, data_dir, "house_training_dated"), cut_offs)
