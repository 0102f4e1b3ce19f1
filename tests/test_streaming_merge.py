"""Streaming jobs over landing files, and the incremental sales merge."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from estatelens import catalog
from estatelens.operators import cleaning, history, reports
from estatelens.plans import merge_job
from estatelens.schema import RAW_SALE_SCHEMA
from estatelens.sinks import read_report_csv
from estatelens.streaming import (
    feed_stream,
    on_time_monthly_sales_stream,
    price_stats_stream,
    read_batched_table,
    report_stream,
    sale_feed_stream,
    sales_ingest_stream,
)


def feed_rows():
    """Three delivered files (the last re-sends the first) with odd prices and a header line each."""
    def line(id_, date, price, zipcode, src, at):
        return (id_, date, price, "3", "2", "1000", "5000", "1", "No", "No View", "Good", "7", "1990", zipcode,
                "47.5", "-122.2", src, at)
    files = []
    t = [dt.datetime(2023, 1, 3), dt.datetime(2023, 3, 20), dt.datetime(2023, 5, 1)]
    for i, (src, at) in enumerate(zip(["f1.csv", "f2.csv", "f1_resend1.csv"], t)):
        rows = [("id", "date", "price", "bedrooms", "bathrooms", "sqft_living", "sqft_lot", "floors", "waterfront",
                 "view", "condition", "grade", "yr_built", "zipcode", "lat", "long", src, at)]
        if i != 1:
            rows += [line("1", "20230101T000000", "100", "01478", src, at),
                     line("2", "20221231T000000", "unknown", "01478", src, at),
                     line("3", "20230102T000000", " 1,000 ", None, src, at)]
        else:
            rows += [line("1", "20230101T000000", "110", "01478", src, at),
                     line("4", "20230115T000000", "$5", "98001", src, at),
                     line("5", "2023-01-16", "300", "98001", src, at)]
        files.append(rows)
    return files


def land(spark, inbox, rows, name, mtime):
    """Write one landing file atomically-enough for a test and set its arrival time."""
    tmp = f"{inbox}_tmp/{name}"
    spark.createDataFrame(rows, RAW_SALE_SCHEMA).coalesce(1).write.parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    target = os.path.join(inbox, f"{name}.parquet")
    os.makedirs(inbox, exist_ok=True)
    os.rename(os.path.join(tmp, part), target)
    os.utime(target, (mtime, mtime))


def test_streams_survive_restarts_and_equal_batch(spark, tmp_path):
    inbox = str(tmp_path / "inbox")
    files = feed_rows()
    everything = spark.createDataFrame([r for f in files for r in f], RAW_SALE_SCHEMA)
    batch_lines = cleaning.type_sale_lines(everything)
    target, quarantine = str(tmp_path / "sales"), str(tmp_path / "quarantine")
    stats_table, monthly_table, dest = str(tmp_path / "stats"), str(tmp_path / "monthly"), str(tmp_path / "reports")
    for i, rows in enumerate(files):
        land(spark, inbox, rows, f"file{i}", 1_700_000_000 + i)
        for start in (
            lambda: sales_ingest_stream(sale_feed_stream(spark, inbox, max_files_per_trigger=1), target, quarantine,
                                        str(tmp_path / "ck_ingest")),
            lambda: price_stats_stream(sale_feed_stream(spark, inbox, max_files_per_trigger=1), stats_table,
                                       str(tmp_path / "ck_stats")),
            lambda: on_time_monthly_sales_stream(sale_feed_stream(spark, inbox, max_files_per_trigger=1),
                                                 monthly_table, str(tmp_path / "ck_monthly")),
            lambda: report_stream(sale_feed_stream(spark, inbox, max_files_per_trigger=1), dest,
                                  str(tmp_path / "ck_reports")),
        ):
            start().awaitTermination()  # each run stops when the inbox is drained: a stop and restart per file
    got = sorted(map(tuple, read_batched_table(spark, target).collect()), key=repr)
    assert got == sorted(map(tuple, batch_lines.collect()), key=repr)
    bad = read_batched_table(spark, quarantine)
    assert sorted(r.price_text for r in bad.collect()) == ["$5", "unknown", "unknown"]
    stats = sorted(map(tuple, spark.read.parquet(stats_table).collect()), key=repr)
    assert stats == sorted(map(tuple, reports.price_stats_by_zipcode(batch_lines).collect()), key=repr)
    monthly = {(r.zipcode, r.month): r for r in spark.read.parquet(monthly_table).collect()}
    jan = monthly[("01478", dt.date(2023, 1, 1))]
    # Sale month January closes on 2023-03-03: the file of 2023-03-20 and the re-send are late.
    assert (jan.sales, jan.priced, jan.avg_price, jan.late) == (1, 1, 100.0, 2)
    # December closes on 2023-01-31: the first delivery is on time, its May re-send is late.
    dec = monthly[("01478", dt.date(2022, 12, 1))]
    assert (dec.sales, dec.priced, dec.avg_price, dec.late) == (1, 0, None, 1)
    back = read_report_csv(spark, f"{dest}/house_features_analysis_final.csv",
                           "bedrooms int, avg_price double, avg_sqft double, count bigint").first()
    assert back["count"] == batch_lines.count()


def test_merge_equals_corrections_and_is_idempotent(spark, tmp_path, odd_dir):
    lines = cleaning.type_sale_lines(spark.read.parquet(f"{odd_dir}/house_sales_raw.parquet"))
    table = str(tmp_path / "current")
    windows = lines.withColumn("_w", F.year("received_at"))
    years = sorted(r[0] for r in windows.select("_w").distinct().collect())
    assert merge_job.merge_sale_files(spark, windows.where(F.col("_w") == years[0]).drop("_w"), table) > 0
    assert merge_job.merge_sale_files(spark, windows.where(F.col("_w") == years[0]).drop("_w"), table) == 0
    for y in years[1:]:
        merge_job.merge_sale_files(spark, windows.where(F.col("_w") == y).drop("_w"), table)
    got = sorted(map(tuple, merge_job.current_sales(spark, table).collect()), key=repr)
    expected = history.corrected_sales(lines).select("id", "date", "price", "received_at")
    assert got == sorted(map(tuple, expected.collect()), key=repr)
    versions = merge_job.committed_versions(spark, table)
    assert merge_job.merge_sale_files(spark, lines, table) == 0
    assert merge_job.committed_versions(spark, table) == versions


def test_windows_are_merged_without_reading_the_feed_again(spark, tmp_path, monkeypatch):
    rows = [r for f in feed_rows() for r in f] + feed_rows()[1]  # one file's lines come twice
    rows.append((None,) * 16 + rows[0][16:])
    spark.createDataFrame(rows, RAW_SALE_SCHEMA).write.parquet(str(tmp_path / "house_sales_raw.parquet"))
    merge, plans, merged = merge_job.merge_sale_files, [], []

    def watched(session, lines, table):
        plans.append(lines._jdf.queryExecution().executedPlan().toString())
        merged.append(merge(session, lines, table))

    monkeypatch.setattr(merge_job, "merge_sale_files", watched)
    got = catalog.incremental_sales_merge(spark, str(tmp_path), str(tmp_path / "current"), months_per_merge=2)
    assert merged == [1, 1, 1, 0]
    assert not any("house_sales_raw" in plan for plan in plans)
    assert all("PartitionFilters: [isnotnull(_window" in plan for plan in plans)
    lines = cleaning.type_sale_lines(spark.createDataFrame(rows, RAW_SALE_SCHEMA))
    expected = history.corrected_sales(lines.where("id IS NOT NULL AND date IS NOT NULL")).drop("lines")
    assert sorted(got.collect(), key=repr) == sorted(expected.collect(), key=repr)


def test_a_merge_groups_new_and_current_sales_in_one_go(spark, tmp_path, monkeypatch):
    table, files = str(tmp_path / "current"), feed_rows()
    lines = cleaning.type_sale_lines(spark.createDataFrame([r for f in files for r in f + f], RAW_SALE_SCHEMA))
    winners, plans = merge_job._winners, []

    def watched(sales):
        plans.append(sales._jdf.queryExecution().executedPlan().toString())
        return winners(sales)

    monkeypatch.setattr(merge_job, "_winners", watched)
    for name in ("f2.csv", "f1.csv", "f1_resend1.csv"):
        merge_job.merge_sale_files(spark, lines.where(F.col("src_file") == name), table)
    assert len(plans) == 3 and not any("hashpartitioning(id" in plan for plan in plans)
    expected = history.corrected_sales(lines.where("id IS NOT NULL AND date IS NOT NULL")).drop("lines")
    assert sorted(merge_job.current_sales(spark, table).collect(), key=repr) == sorted(expected.collect(), key=repr)


@pytest.mark.parametrize("stop", ["before it is ready", "while months are replaced", "before the commit"])
def test_merge_survives_a_stop(spark, tmp_path, monkeypatch, stop):
    table, files = str(tmp_path / "current"), feed_rows()
    lines = cleaning.type_sale_lines(spark.createDataFrame([r for f in files for r in f], RAW_SALE_SCHEMA))
    merge_job.merge_sale_files(spark, lines.where("src_file = 'f1.csv'"), table)
    touch = merge_job.fs.touch

    def stopped(session, path):
        if stop == "before it is ready" or "/_commits/" in path:
            if stop == "while months are replaced":  # Spark removes a month before it moves the new one in
                os.rename(f"{table}/data/sale_month=2023-01-01", str(tmp_path / "removed"))
            raise KeyboardInterrupt
        touch(session, path)

    with monkeypatch.context() as patched:
        patched.setattr(merge_job.fs, "touch", stopped)
        with pytest.raises(KeyboardInterrupt):
            merge_job.merge_sale_files(spark, lines.where("src_file = 'f2.csv'"), table)
    merge_job.merge_sale_files(spark, lines, table)
    expected = history.corrected_sales(lines).drop("lines")
    assert sorted(merge_job.current_sales(spark, table).collect(), key=repr) == sorted(expected.collect(), key=repr)
    assert merge_job.merged_files(spark, table).count() == 3


def test_csv_landing_files(spark, tmp_path):
    # Made-up delivered files: each starts with its header line and is read without a header.
    inbox = tmp_path / "csv_inbox"
    inbox.mkdir()
    header = "id,date,price,bedrooms,bathrooms,sqft_living,sqft_lot,floors,waterfront,view,condition,grade," \
             "yr_built,zipcode,lat,long\n"
    body = ['1,20230101T000000," 1,250,000 ",3,2,"2,420",5000,1,No,No View,Good ,7,1990,01478,47.5,-122.2\n',
            '2,20230102T000000,TBD,3,2,2420,5000,1,No,Average,Good,7,1990,98001,47.5,-122.2\n']
    for i, line in enumerate(body):
        f = inbox / f"sales_{i}.csv"
        f.write_text(header + line)
        os.utime(f, (1_700_000_000 + i, 1_700_000_000 + i))
    target, quarantine = str(tmp_path / "csv_sales"), str(tmp_path / "csv_quarantine")
    sales_ingest_stream(sale_feed_stream(spark, str(inbox), fmt="csv", max_files_per_trigger=1),
                        target, quarantine, str(tmp_path / "ck_csv")).awaitTermination()
    rows = sorted(read_batched_table(spark, target).collect(), key=lambda r: r.id)
    assert [(r.id, r.price, r.sqft_living, r.condition, r.zipcode) for r in rows] == [
        (1, 1250000.0, None, "Good ", "01478"), (2, None, 2420.0, "Good", "98001")]
    assert rows[0].src_file.endswith("sales_0.csv")
    assert rows[0].received_at == dt.datetime.fromtimestamp(1_700_000_000, dt.timezone.utc).replace(tzinfo=None)
    assert [r.price_text for r in read_batched_table(spark, quarantine).collect()] == ["TBD"]


def test_report_groups_are_computed_before_single_files_are_written(spark, tmp_path, monkeypatch):
    inbox, ready = str(tmp_path / "inbox"), []
    land(spark, inbox, feed_rows()[0], "file0", 1_700_000_000)

    def publish(session, tables, dest):
        snapshots = [info for info in session.sparkContext._jsc.sc().getRDDStorageInfo() if info.numPartitions() > 1]
        ready.append(any(info.numCachedPartitions() == info.numPartitions() for info in snapshots))

    monkeypatch.setattr(feed_stream, "publish_reports", publish)
    report_stream(sale_feed_stream(spark, inbox), str(tmp_path / "reports"), str(tmp_path / "ck")).awaitTermination()
    assert ready == [True]
