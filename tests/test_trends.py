import os

from pyspark.sql import functions as F

from topicloom.plans import modelling


def test_topic_trends_count_every_article_once(spark, sf_tiny):
    trends = modelling.topic_trends(spark, sf_tiny)
    total = trends.agg(F.sum("n_articles")).first()[0]
    archive = spark.read.parquet(os.path.join(sf_tiny, "news_archive.parquet")).count()
    assert total == archive
    assert trends.where(F.col("week").isNotNull() & (F.dayofweek("week") != 2)).count() == 0
    assert trends.groupBy("week", "label").count().where("count > 1").count() == 0
    bad = trends.where((F.col("mean_confidence") <= 0) | (F.col("mean_confidence") > 1)).count()
    assert bad == 0
