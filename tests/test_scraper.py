import datetime as dt

from metroflow.operators import scraper


def test_top_k_cut_is_exact(spark):
    base = dt.datetime(2024, 3, 4)
    rows = [(i, base + dt.timedelta(minutes=(i * 7919) % 5000)) for i in range(1, 5001)]
    df = spark.createDataFrame(rows, "log_id long, call_time timestamp_ntz").repartition(7)
    got = [r.log_id for r in scraper.latest_rows(df, 1200).collect()]
    expected = [i for i, _ in sorted(rows, key=lambda r: (r[1], r[0]), reverse=True)[:1200]]
    assert got == expected
    s1 = {r.log_id for r in scraper.sample_rows(df, 1000, seed=1).collect()}
    s1b = {r.log_id for r in scraper.sample_rows(df.repartition(3), 1000, seed=1).collect()}
    s2 = {r.log_id for r in scraper.sample_rows(df, 1000, seed=2).collect()}
    assert len(s1) == 1000 and s1 == s1b and s1 != s2
    assert scraper.sample_rows(df, 10_000).count() == 5000
