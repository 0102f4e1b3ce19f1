"""Typing of the report feed and the four market reports."""

from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatelens import catalog
from estatelens.operators import cleaning, reports
from estatelens.schema import RAW_SALE_SCHEMA, SALE_FIELDS
from tests.conftest import assert_matches_sql

HEADER = tuple(SALE_FIELDS) + ("f0.csv", None)


def raw_rows(spark, rows):
    """Raw feed rows from (id, price, bedrooms, zipcode, waterfront, view, condition, grade, sqft) tuples."""
    out = []
    for i, (id_, price, bedrooms, zipcode, waterfront, view, condition, grade, sqft) in enumerate(rows):
        out.append((id_, "20210101T000000", price, bedrooms, "2", sqft, "5000", "1", waterfront, view,
                    condition, grade, "1990", zipcode, "47.5", "-122.2", "f0.csv", None))
    return spark.createDataFrame([HEADER] + out, RAW_SALE_SCHEMA)


def test_header_lines_are_dropped_and_fields_typed(spark):
    raw = raw_rows(spark, [("1", " 1,250,000 ", "3", "01478", "No", "No View", "Good ", "7", "2,420")])
    lines = cleaning.type_sale_lines(raw)
    assert lines.count() == 1
    r = lines.first()
    assert (r.id, r.price, r.bedrooms, r.sqft_living, r.zipcode, r.condition) == (
        1, 1250000.0, 3, None, "01478", "Good ")
    assert [f.dataType for f in lines.schema.fields][:4] == [T.LongType(), T.DateType(), T.DoubleType(),
                                                             T.IntegerType()]
    assert reports.row_count(raw).first().n == 1


def test_group_statistics_skip_nulls(spark):
    raw = raw_rows(spark, [
        ("1", "100", "2", "A", "No", "No View", "Good", "7", "1000"),
        ("2", "300", "2", "A", "No", "Average", "Good", "7", "3000"),
        ("3", None, "2", "A", "No", "No View", "Good", "8", None),
        ("4", "unknown", None, "B", "Yes", None, "Good", "8", "2000"),
        ("5", "500", "3", None, None, "Average", None, None, "1000"),
    ])
    lines = cleaning.type_sale_lines(raw)
    z = {r.zipcode: r for r in reports.price_stats_by_zipcode(lines).collect()}
    assert (z["A"].avg_price, z["A"].max_price, z["A"].min_price, z["A"].house_count) == (200.0, 300.0, 100.0, 2)
    assert (z["B"].avg_price, z["B"].house_count) == (None, 0)
    assert z[None].house_count == 1
    b = {r.bedrooms: r for r in reports.features_by_bedrooms(lines).collect()}
    assert (b[2].avg_price, b[2].avg_sqft, b[2]["count"]) == (200.0, 2000.0, 3)
    assert b[None]["count"] == 1
    c = {(r.condition, r.grade): r["count"] for r in reports.condition_grade_distribution(lines).collect()}
    assert c == {("Good", 7): 2, ("Good", 8): 2, (None, None): 1}
    w = {r.waterfront: r for r in reports.waterfront_summary(lines).collect()}
    assert w["No"].avg_view_score is None and w["No"]["count"] == 3
    scored = {r.waterfront: r for r in reports.waterfront_summary(lines, {"No View": 0, "Average": 2}).collect()}
    assert abs(scored["No"].avg_view_score - 2 / 3) < 1e-12
    assert scored["Yes"].avg_view_score is None


def test_all_reports_equal_separate_reports(spark, odd_dir):
    lines = catalog.load_sale_feed(spark, odd_dir)
    together = reports.all_reports(lines)
    for name, fn in [("price_stats_by_zipcode", reports.price_stats_by_zipcode),
                     ("features_by_bedrooms", reports.features_by_bedrooms),
                     ("condition_grade_distribution", reports.condition_grade_distribution),
                     ("waterfront_summary", reports.waterfront_summary)]:
        a = sorted(map(tuple, together[name].collect()), key=repr)
        b = sorted(map(tuple, fn(lines).collect()), key=repr)
        assert a == b, name


def test_laws(spark, small_dir):
    lines = catalog.load_sale_feed(spark, small_dir)
    n = lines.count()
    priced = lines.where(F.col("price").isNotNull()).count()
    stats = reports.price_stats_by_zipcode(lines)
    assert stats.agg(F.sum("house_count")).first()[0] == priced
    assert stats.where("min_price > avg_price or avg_price > max_price").count() == 0
    assert reports.features_by_bedrooms(lines).agg(F.sum("count")).first()[0] == n
    assert reports.condition_grade_distribution(lines).agg(F.sum("count")).first()[0] == n


def test_reports_match_sql(spark, odd_dir):
    for query, sql in [
        (catalog.load_sale_feed, cleaning.SALE_LINES_SQL),
        (catalog.clean_report_price, cleaning.CLEAN_REPORT_PRICE_SQL),
        (catalog.unparsable_price_rows, cleaning.UNPARSABLE_PRICE_ROWS_SQL),
        (catalog.price_stats_by_zipcode, reports.PRICE_STATS_BY_ZIPCODE_SQL),
        (catalog.features_by_bedrooms, reports.FEATURES_BY_BEDROOMS_SQL),
        (catalog.condition_grade_distribution, reports.CONDITION_GRADE_DISTRIBUTION_SQL),
        (catalog.waterfront_summary, reports.WATERFRONT_SUMMARY_SQL),
        (catalog.waterfront_summary_scored, reports.WATERFRONT_SUMMARY_SCORED_SQL),
        (catalog.sale_row_count, reports.SALE_ROW_COUNT_SQL),
        (catalog.preview_sales, reports.PREVIEW_SALES_SQL),
    ]:
        assert_matches_sql(query(spark, odd_dir), odd_dir, sql)


def test_report_plan_is_pruned_and_has_one_exchange(spark, small_dir):
    df = catalog.price_stats_by_zipcode(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<id:string,price:string,zipcode:string>" in plan
    assert plan.count("Exchange hashpartitioning") == 1
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_view_scores_of_any_number(spark):
    lines = spark.createDataFrame([("No", 1.0, "label 10500"), ("No", 3.0, "label 500"), ("No", None, "unknown")],
                                  "waterfront string, price double, view string")
    scores = spark.range(10_001).selectExpr("concat('label ', id + 500) AS view", "CAST(id AS INT) AS score")
    assert [tuple(r) for r in reports.waterfront_summary(lines, scores).collect()] == [("No", 2.0, 3, 5000.0)]
