"""CSV report files, compaction, staged publishing and feed validation."""

import os

import pytest

from estatelens import catalog
from estatelens.operators import reports
from estatelens.plans import reports_job
from estatelens.sinks import compact_csv, fs, publish_reports, read_report_csv, write_csv
from estatelens.sources import scan_csv_header, scan_csv_positional
from estatelens.sources.validation import EmptySourceError, MissingColumnError, MissingSourceError
from tests.conftest import assert_matches_sql

TRICKY = [("a, b", 1.5, 1), ('say "hi"', None, 2), ("  padded  ", 12345678.0, None),
          ("two\nlines", 0.1, 4), (None, 2.0, 5)]
SCHEMA = "name string, value double, n bigint"


def test_csv_round_trip_and_headers_in_every_part(spark, tmp_path):
    df = spark.createDataFrame(TRICKY, SCHEMA).repartition(3)
    path = str(tmp_path / "report")
    write_csv(df, path)
    parts = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert len(parts) >= 2
    for p in parts:
        with open(os.path.join(path, p), encoding="utf-8") as fh:
            assert fh.readline().rstrip("\n") == "name,value,n"
    back = read_report_csv(spark, path, SCHEMA)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(TRICKY, key=repr)
    # An empty text is written as "" and stays apart from null.
    empty = spark.createDataFrame([("", 1.0, 1)], SCHEMA)
    write_csv(empty, str(path) + "_empty")
    assert read_report_csv(spark, str(path) + "_empty", SCHEMA).first().name == ""
    write_csv(df.limit(1), path)
    assert read_report_csv(spark, path, SCHEMA).count() == 1


def test_compaction_gives_one_header(spark, tmp_path):
    df = spark.createDataFrame(TRICKY, SCHEMA).repartition(3)
    folder = str(tmp_path / "parts")
    write_csv(df, folder)
    (tmp_path / "parts" / "notes.txt").write_text("not a report\n")
    out = compact_csv(spark, folder, str(tmp_path / "report_final.csv"))
    text = open(out, encoding="utf-8").read()
    assert text.count("name,value,n") == 1 and text.startswith("name,value,n\n")
    assert sorted(map(tuple, read_report_csv(spark, out, SCHEMA).collect()), key=repr) == sorted(TRICKY, key=repr)


def test_publishing_replaces_only_its_files(spark, tmp_path):
    dest = tmp_path / "shared"
    dest.mkdir()
    (dest / "keep_me.txt").write_text("unrelated\n")
    a = spark.createDataFrame([(1,), (2,)], "x int")
    manifest = publish_reports(spark, {"alpha": a}, str(dest))
    assert [tuple(r) for r in manifest.collect()] == [("alpha", 2)]
    assert (dest / "alpha_final.csv").read_text() == "x\n1\n2\n" or \
        sorted((dest / "alpha_final.csv").read_text().splitlines()) == ["1", "2", "x"]
    bad = spark.createDataFrame([("1",)], "x string").selectExpr("raise_error('boom') as x")
    with pytest.raises(Exception):
        publish_reports(spark, {"alpha": spark.createDataFrame([(9,)], "x int"), "beta": bad}, str(dest))
    assert sorted((dest / "alpha_final.csv").read_text().splitlines()) == ["1", "2", "x"]
    assert (dest / "keep_me.txt").read_text() == "unrelated\n"
    assert not (dest / "beta_final.csv").exists()
    assert sorted(os.listdir(dest)) == ["alpha_final.csv", "keep_me.txt"]


def test_refresh_reports_files(spark, small_dir, tmp_path):
    dest = str(tmp_path / "out")
    first = {r.report: r.rows for r in catalog.refresh_reports(spark, small_dir, dest).collect()}
    assert set(first) == {"price_stats_by_zipcode", "house_features_analysis", "condition_distribution",
                          "waterfront_analysis"}
    lines = catalog.load_sale_feed(spark, small_dir)
    back = read_report_csv(spark, f"{dest}/price_stats_by_zipcode_final.csv",
                           "zipcode string, avg_price double, max_price double, min_price double, house_count bigint")
    expected = reports.price_stats_by_zipcode(lines)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)
    again = {r.report: r.rows for r in catalog.refresh_reports(spark, small_dir, dest).collect()}
    assert again == first


def test_feed_checks_raise_distinct_errors(spark, tmp_path, small_dir):
    with pytest.raises(MissingSourceError):
        reports_job.validate_sale_feed(spark, str(tmp_path / "absent.csv"))
    header_only = tmp_path / "header.csv"
    header_only.write_text("id,date,price,bedrooms,bathrooms,sqft_living,sqft_lot,floors,waterfront,view,"
                           "condition,grade,yr_built,zipcode,lat,long\n")
    with pytest.raises(EmptySourceError):
        reports_job.validate_sale_feed(spark, str(header_only), "csv")
    no_price = tmp_path / "no_price.parquet"
    spark.createDataFrame([("1",)], "id string").write.parquet(str(no_price))
    with pytest.raises(MissingColumnError):
        reports_job.validate_sale_feed(spark, str(no_price))
    assert_matches_sql(catalog.validate_sale_feed(spark, small_dir), small_dir, reports_job.VALIDATE_SALE_FEED_SQL)


def test_csv_readers(spark, tmp_path):
    # Made-up rows: a delivered file with its header and a quoted field.
    f = tmp_path / "sales.csv"
    f.write_text('id,date,price\n1,20230101T000000,"1,250,000"\n2,20230102T000000,"a ""b"", c"\n')
    pos = scan_csv_positional(spark, str(f), header=False, names=["id", "date", "price"])
    assert [tuple(r) for r in pos.collect()] == [("id", "date", "price"), ("1", "20230101T000000", "1,250,000"),
                                                ("2", "20230102T000000", 'a "b", c')]
    g = tmp_path / "model.csv"
    g.write_text(" price ,id\nNA,1\n$5,2\n")
    byname = scan_csv_header(spark, str(g), names=["id", "price"])
    assert [tuple(r) for r in byname.collect()] == [("1", None), ("2", "$5")]
    with pytest.raises(MissingColumnError):
        scan_csv_header(spark, str(g), names=["id", "zipcode"])


def test_positional_files_of_another_layout_are_refused(spark, tmp_path):
    # Made-up deliveries: the second file lacks its price field, the third has two fields swapped.
    names = ["id", "date", "price", "bedrooms"]
    (tmp_path / "a.csv").write_text("id,date,price,bedrooms\n1,x,5,3\n2,y\n")
    with pytest.raises(Exception, match="a.csv: another number of fields in: 2,y"):
        scan_csv_positional(spark, str(tmp_path), names=names).collect()
    skipping = scan_csv_positional(spark, str(tmp_path), header=True, names=names, skip_damaged=True)
    assert [tuple(r) for r in skipping.collect()] == [("1", "x", "5", "3")]
    for other, reason in (("id,date,bedrooms", "missing from the header: price"), ("id,price,date,bedrooms", "another order")):
        (tmp_path / "b.csv").write_text(f"{other}\n2,y,3\n")
        with pytest.raises(Exception, match=f"b.csv: .*{reason}"):
            scan_csv_positional(spark, str(tmp_path), names=names, skip_damaged=True).collect()


def test_empty_text_stays_apart_from_null(spark, tmp_path):
    rows = [("", 1, ""), (None, None, "x"), ("a", 2, None)]
    parts, whole = str(tmp_path / "parts"), str(tmp_path / "whole.csv")
    write_csv(spark.createDataFrame(rows, "t string, n int, u string").repartition(2), parts)
    compact_csv(spark, parts, whole)
    for path in (parts, whole):
        found = read_report_csv(spark, path, "t string, n int, u string").collect()
        assert sorted(map(tuple, found), key=str) == sorted(rows, key=str)


@pytest.mark.parametrize("failing_move", [0, 1])
def test_interrupted_publishing_keeps_the_previous_reports(spark, tmp_path, monkeypatch, failing_move):
    old, new = (spark.createDataFrame([(value,)], "x string") for value in ("old", "new"))
    publish_reports(spark, {"a": old, "b": old}, str(tmp_path))
    real, calls = fs.replace, []

    def interrupted(session, src, dst):
        calls.append(dst)
        if len(calls) == failing_move + 1:
            raise KeyboardInterrupt
        real(session, src, dst)

    monkeypatch.setattr(fs, "replace", interrupted)
    with pytest.raises(KeyboardInterrupt):
        publish_reports(spark, {"a": new, "b": new}, str(tmp_path))
    assert sorted(p.name for p in tmp_path.iterdir()) == ["a_final.csv", "b_final.csv"]
    assert all("old" in p.read_text() for p in tmp_path.iterdir())
