"""Profiles, delivery audit and sale history against their SQL statements."""

import datetime as dt

from estatelens import catalog
from estatelens.operators import cleaning, history, market, quality, ranking
from estatelens.schema import RAW_SALE_SCHEMA
from tests.conftest import assert_matches_sql

QUERIES = [
    (catalog.sale_feed_profile, quality.SALE_FEED_PROFILE_SQL),
    (catalog.model_feed_profile, quality.MODEL_FEED_PROFILE_SQL),
    (catalog.feed_file_audit, quality.FEED_FILE_AUDIT_SQL),
    (catalog.dedupe_sale_lines, history.DEDUPE_SALE_LINES_SQL),
    (catalog.price_stats_by_zipcode_distinct, history.PRICE_STATS_BY_ZIPCODE_DISTINCT_SQL),
    (catalog.price_stats_by_zipcode_for_period, history.PRICE_STATS_BY_ZIPCODE_FOR_PERIOD_SQL),
    (catalog.corrected_sales, history.CORRECTED_SALES_SQL),
    (catalog.latest_sale_per_house, history.LATEST_SALE_PER_HOUSE_SQL),
    (catalog.monthly_sales_by_zipcode, history.MONTHLY_SALES_BY_ZIPCODE_SQL),
    (catalog.top_zipcodes_by_avg_price, ranking.TOP_ZIPCODES_BY_AVG_PRICE_SQL),
    (catalog.top_priced_sales, ranking.TOP_PRICED_SALES_SQL),
    (catalog.price_per_sqft_by_zipcode, market.PRICE_PER_SQFT_BY_ZIPCODE_SQL),
    (catalog.repeat_sale_appreciation, market.REPEAT_SALE_APPRECIATION_SQL),
    (catalog.stale_file_alerts, quality.STALE_FILE_ALERTS_SQL),
    (catalog.zipcode_sale_velocity, market.ZIPCODE_SALE_VELOCITY_SQL),
]


def test_history_and_quality_match_sql(spark, odd_dir):
    for query, sql in QUERIES:
        assert_matches_sql(query(spark, odd_dir), odd_dir, sql)


def sale(id_, date, price, received, src="a.csv", zipcode="98001"):
    return (id_, date, price, "3", "2", "1000", "5000", "1", "No", "No View", "Good", "7", "1990", zipcode,
            "47.5", "-122.2", src, received)


def test_corrections_and_latest_sales(spark):
    t1, t2 = dt.datetime(2023, 1, 2), dt.datetime(2023, 3, 1)
    raw = spark.createDataFrame([
        sale("1", "20230101T000000", "100", t1),
        sale("1", "20230101T000000", "100", t1),            # repeated line
        sale("1", "20230101T000000", "120", t2, "b.csv"),   # later correction
        sale("1", "20230101T000000", "unknown", t2, "b.csv"),
        sale("1", "20220101T000000", "90", t1),
        sale("2", "20230105T000000", "unknown", t2, "b.csv"),
        sale("2", "20230105T000000", None, t2, "b.csv"),
        sale("3", "2023-01-05", "50", t1),                  # no readable date: not a sale
    ], RAW_SALE_SCHEMA)
    lines = cleaning.type_sale_lines(raw)
    fixed = {(r.id, r.date): r for r in history.corrected_sales(lines).collect()}
    assert len(fixed) == 3
    r = fixed[(1, dt.date(2023, 1, 1))]
    assert (r.price, r.received_at, r.lines) == (120.0, t2, 4)
    assert fixed[(2, dt.date(2023, 1, 5))].price is None
    latest = {r.id: r for r in history.latest_sale_per_house(lines).collect()}
    assert (latest[1].date, latest[1].price, latest[1].sales) == (dt.date(2023, 1, 1), 120.0, 2)
    dedup = history.dedupe_sale_lines(lines)
    assert dedup.agg({"copies": "sum"}).first()[0] == lines.count()
    assert dedup.where("id = 1 and price = 100").first().copies == 2


def test_profile_counts(spark):
    raw = spark.createDataFrame([
        sale("1", "20230101T000000", "100", None),
        sale("1", "20230101T000000", "", None),
        sale("x", "2023-01-01", "TBD", None),
        sale("id", "date", "price", None),  # a file header read as data
    ], RAW_SALE_SCHEMA)
    prof = {r.field: r for r in quality.sale_feed_profile(raw).collect()}
    assert (prof["price"].lines, prof["price"].missing, prof["price"].unreadable,
            prof["price"].distinct_values) == (3, 1, 1, 2)
    assert (prof["id"].unreadable, prof["id"].distinct_values) == (1, 2)
    assert (prof["date"].unreadable, prof["zipcode"].unreadable) == (1, 0)


def test_repeat_sale_pairs(spark):
    t = dt.datetime(2024, 1, 1)
    raw = spark.createDataFrame([
        sale("1", "20210101T000000", "100", t),
        sale("1", "20220101T000000", "110", t),
        sale("1", "20220101T000000", "unknown", t),   # same delivery: the readable price wins
        sale("2", "20210601T000000", "0", t),          # a zero price is no sale to compare with
        sale("2", "20220601T000000", "50", t),
    ], RAW_SALE_SCHEMA)
    r = market.repeat_sale_appreciation(cleaning.type_sale_lines(raw)).first()
    assert r.pairs == 1 and abs(r.annual_change - ((110 / 100) ** (365.25 / 365) - 1)) < 1e-12


def test_copies_of_a_line_meet_before_lines_are_grouped(spark, odd_dir, capsys):
    for query in (catalog.dedupe_sale_lines, catalog.price_stats_by_zipcode_distinct):
        query(spark, odd_dir).explain()
        plan = capsys.readouterr().out
        by_line = [at for at, line in enumerate(plan.splitlines()) if "HashAggregate" in line and "sqft_lot" in line]
        dealt = [at for at, line in enumerate(plan.splitlines()) if "Exchange hashpartitioning(id" in line]
        assert len(dealt) == 1 and by_line and max(by_line) < dealt[0]
