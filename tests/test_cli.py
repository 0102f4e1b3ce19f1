"""The command-line entry, run in-process against the test session."""

import os

import pytest

from estatelens.__main__ import main
from estatelens.plans import merge_job
from estatelens.sources.validation import MissingColumnError


def test_cli_jobs(spark, small_dir, tmp_path, capsys):
    sales = os.path.join(small_dir, "house_sales_raw.parquet")
    training = os.path.join(small_dir, "house_training_raw.parquet")
    assert main(["validate-feed", sales]) == 0
    assert main(["refresh-reports", sales, str(tmp_path / "reports")]) == 0
    assert sorted(os.listdir(tmp_path / "reports")) == [
        "condition_distribution_final.csv", "house_features_analysis_final.csv",
        "price_stats_by_zipcode_final.csv", "waterfront_analysis_final.csv"]
    metrics = tmp_path / "results.txt"
    assert main(["train-model", training, str(metrics), "--model", str(tmp_path / "model"),
                 "--predictions", str(tmp_path / "predictions")]) == 0
    assert metrics.read_text(encoding="utf-8").startswith("Mean Squared Error: ")
    assert main(["score-sales", sales, str(tmp_path / "scored"), "--model", str(tmp_path / "model")]) == 0
    scored = spark.read.parquet(str(tmp_path / "scored"))
    assert scored.columns == ["id", "date", "price", "prediction"]
    assert main(["merge-sales", sales, str(tmp_path / "current")]) == 0
    assert "merged" in capsys.readouterr().out
    assert spark.read.parquet(str(tmp_path / "current" / "data")).count() > 0


def test_cli_streams_over_csv_landing_files(spark, tmp_path):
    # Made-up delivered file: its header line is read as a line and dropped by typing.
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    (inbox / "sales_0.csv").write_text(
        "id,date,price,bedrooms,bathrooms,sqft_living,sqft_lot,floors,waterfront,view,condition,grade,"
        "yr_built,zipcode,lat,long\n"
        '7,20230101T000000,"250,000",3,2,1500,5000,1,No,No View,Good,7,1990,01478,47.5,-122.2\n')
    target, quarantine = tmp_path / "sales", tmp_path / "quarantine"
    assert main(["stream-ingest", str(inbox), str(target), str(quarantine), str(tmp_path / "ck1"), "--once"]) == 0
    assert [(r.id, r.price) for r in spark.read.parquet(str(target)).collect()] == [(7, 250000.0)]
    assert main(["stream-reports", str(inbox), str(tmp_path / "reports"), str(tmp_path / "ck2"), "--once"]) == 0
    assert len([f for f in os.listdir(tmp_path / "reports") if f.endswith("_final.csv")]) == 4


def test_cli_merges_csv_files(spark, tmp_path):
    # Made-up delivered files; the second corrects a price, the third lacks the price field.
    feed, table = tmp_path / "feed", tmp_path / "current"
    feed.mkdir()
    for day, price in enumerate(['"250,000"', "260000"]):
        file = feed / f"sales_{day}.csv"
        file.write_text(f"7,20230101T000000,{price},3,2,1500,5000,1,No,No View,Good,7,1990,01478,47.5,-122.2\n")
        os.utime(file, (1_700_000_000 + day, 1_700_000_000 + day))
    assert main(["merge-sales", str(feed), str(table), "--format", "csv"]) == 0
    assert [(r.id, r.price) for r in merge_job.current_sales(spark, str(table)).collect()] == [(7, 260000.0)]
    short = tmp_path / "short.csv"
    short.write_text("7,20230101T000000,3,2,1500,5000,1,No,No View,Good,7,1990,01478,47.5,-122.2\n")
    with pytest.raises(MissingColumnError):
        main(["refresh-reports", str(short), str(tmp_path / "reports"), "--format", "csv"])
