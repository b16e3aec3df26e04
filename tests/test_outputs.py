"""Jobs store what they promise to, next to the rows that they return."""

import os

from pyspark.sql import functions as F

from metroflow.plans import feed_jobs, scraper_jobs


def test_failed_quality_rules_are_stored(spark, small_dir, scratch):
    report = feed_jobs.quality_report(spark, small_dir, f"{scratch}/out").collect()
    alerts = spark.read.schema("rule string").json(f"{scratch}/out/alerts").collect()
    assert len(report) == 6
    assert {r.rule for r in alerts} == {r.rule for r in report if not r.passed} >= {"row_count"}


def test_matrix_has_a_csv_folder_per_segment(spark, small_dir, scratch):
    matrix = scraper_jobs.scraper_segment_matrix(spark, small_dir, f"{scratch}/out")
    exported = spark.read.option("header", True).csv(f"{scratch}/out/csv")
    segment = ["line", "direction", "station", "prev_station"]
    assert exported.count() == matrix.count() > 0
    assert exported.select(segment).distinct().count() == matrix.select(segment).distinct().count()
    filled = exported.agg(F.count("h08"), F.sum(F.col("h08").cast("double"))).first()
    expected = matrix.agg(F.count("h08"), F.sum("h08")).first()
    assert filled[0] == expected[0] and abs(filled[1] - expected[1]) < 1e-6 * expected[1]


def test_features_are_stored_by_date(spark, small_dir, scratch):
    path = f"{scratch}/out"
    table = scraper_jobs.feature_table(spark, small_dir, path)
    plan = scraper_jobs.feature_rows(spark, small_dir)
    assert table.dtypes == plan.dtypes and table.count() == plan.count()
    dates = {d.removeprefix("date=") for d in os.listdir(path) if d.startswith("date=")}
    assert dates == {str(r.date) for r in table.select("date").distinct().collect()}
