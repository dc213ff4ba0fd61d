import datetime as dt
import random
from pathlib import Path

import duckdb

from topicloom.plans import coverage


def test_all_subtotals_equal_separate_counts(spark):
    rng = random.Random(1)
    months = [None, dt.date(2024, 1, 1), dt.date(2024, 2, 1)]
    rows = [(rng.choice("abcd"), rng.choice(["", "news", "sport"]), rng.choice(months)) for _ in range(300)]
    articles = spark.createDataFrame(rows, "source string, topic string, month date")
    db = duckdb.connect()
    db.register("articles", articles.toPandas())
    sql = (Path(coverage.__file__).parent / "coverage_report.sql").read_text()
    want = db.execute(sql.replace("FROM articles", "FROM (SELECT source, topic, month::DATE AS month FROM articles)")).fetchall()
    got = [tuple(r) for r in coverage.all_subtotals(articles).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert [tuple(r)[-2:] for r in coverage.all_subtotals(articles.limit(0)).collect()] in ([], [(None, 0)])


def test_report_adds_up_to_the_store(spark, sf_tiny):
    report = coverage.coverage_report(spark, sf_tiny).collect()
    stored = coverage.stored_articles(spark, sf_tiny, []).count()
    totals = {}
    for r in report:
        totals[r.level] = totals.get(r.level, 0) + r.n
    assert len(totals) == 8 and set(totals.values()) == {stored}


def test_vocabulary_summaries_take_later_articles(spark, tmp_path):
    rng = random.Random(2)
    month = lambda i: dt.date(2024, 1 + i % 4, 1)
    rows = [(month(i), " ".join(f"w{rng.randrange(1000 * (1 + i % 4))}" for _ in range(60)) if i % 50 else "") for i in range(400)]
    frame = lambda part: spark.createDataFrame(part, "month date, lemmatized_text string")
    coverage.add_articles(spark, frame(rows[:150]), None, str(tmp_path / "one"))
    later = coverage.add_articles(spark, frame(rows[100:]), str(tmp_path / "one"), str(tmp_path / "two"))  # some come twice
    got = coverage.growth(later).orderBy("month").collect()
    so_far = set()
    for r, m in zip(got, sorted({m for m, _ in rows}), strict=True):
        own = {w for k, t in rows if k == m for w in t.split()}
        so_far |= own
        assert r.month == m and abs(r.words / len(own) - 1) < 0.05 and abs(r.words_so_far / len(so_far) - 1) < 0.05
    assert all(len(r.words) < 20_000 for r in later.collect())
