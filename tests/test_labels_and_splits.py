import math
from collections import Counter

from pyspark.sql import functions as F

from topicloom.operators import labels as lb
from topicloom.operators import sampling as sp
from topicloom.operators.sequence import rank_within_groups


def test_keyword_rules_last_match_wins_and_null_never_matches(spark):
    rows = [(1, "спорт футболист", "politics"), (2, "экономика банк футбол", "economy"),
            (3, None, "culture"), (4, "ничего", "culture")]
    df = spark.createDataFrame(rows, "doc_id long, text string, topic string")
    rules = [(1, "sport", ["футбол"]), (2, "finance", ["банк"])]
    out = {r[0]: (r[1], r[2]) for r in lb.apply_keyword_rules(df, rules, "text").select(
        "doc_id", "topic", "matched_rule").collect()}
    assert out == {1: ("sport", 1), 2: ("finance", 2), 3: ("culture", None), 4: ("culture", None)}


def test_label_ids_follow_first_appearance(spark):
    rows = [(5, "b"), (1, "c"), (3, "a"), (2, "c"), (9, "b")]
    df = spark.createDataFrame(rows, "doc_id long, topic string")
    got = {r[0]: r[1] for r in lb.encode_labels(df, "topic", "doc_id").collect()}
    assert got == {"c": 0, "a": 1, "b": 2}


def test_dedup_keeps_smallest_order_per_key_even_with_hot_key(spark):
    # One text holds most rows, as a hot key would.
    rows = [(i, "same", "t%d" % (i % 3)) for i in range(50, 0, -1)] + [(100, "other", "x"), (7, None, "n")]
    df = spark.createDataFrame(rows, "doc_id long, text string, topic string").repartition(7)
    got = {r[0]: (r[1], r[2]) for r in lb.dedup_first(df, "text", "doc_id", ["topic"]).select(
        "text", "doc_id", "topic").collect()}
    assert got == {"same": (1, "t1"), "other": (100, "x"), None: (7, "n")}


def _largest_remainder(sizes, frac_num, frac_den):
    total = sum(sizes.values())
    t = -(-total * frac_num // frac_den)
    base = {k: t * n // total for k, n in sizes.items()}
    rem = {k: t * n - base[k] * total for k, n in sizes.items()}
    short = t - sum(base.values())
    for k in sorted(sizes, key=lambda k: (-rem[k], k))[:short]:
        base[k] += 1
    return base


def test_stratified_split_exact_sizes_and_stable_under_repartition(spark):
    sizes = {0: 37, 1: 5, 2: 1, 3: 120}
    rows = []
    i = 0
    for label, n in sizes.items():
        for _ in range(n):
            rows.append((i * 7 + 3, label))
            i += 1
    df = spark.createDataFrame(rows, "doc_id long, label int")
    a = sp.stratified_split(df).select("doc_id", "label", "split")
    b = sp.stratified_split(df.repartition(5)).select("doc_id", "label", "split")
    ra = sorted(map(tuple, a.collect()))
    assert ra == sorted(map(tuple, b.collect()))
    assert len(ra) == len(rows)
    test_counts = Counter(r[1] for r in ra if r[2] == "test")
    want = _largest_remainder(sizes, 1, 5)
    assert sum(test_counts.values()) == math.ceil(0.2 * len(rows))
    assert {k: test_counts.get(k, 0) for k in sizes} == want


def test_three_way_split_keeps_test_rows_and_folds_balance(spark):
    rows = [(i, i % 4) for i in range(1, 401)]
    df = spark.createDataFrame(rows, "doc_id long, label int")
    two = {r[0]: r[1] for r in sp.stratified_split(df).select("doc_id", "split").collect()}
    three = {r[0]: r[1] for r in sp.three_way_split(df).select("doc_id", "split").collect()}
    assert {k for k, v in two.items() if v == "test"} == {k for k, v in three.items() if v == "test"}
    assert Counter(three.values()) == {"test": 80, "val": 40, "train": 280}
    folds = sp.stratified_folds(sp.stratified_split(df))
    per = Counter((r[0], r[1]) for r in folds.select("label", "fold").collect())
    assert set(per.values()) == {16}


def test_lemmatize_keeps_positions_with_small_and_restricted_dictionaries(spark):
    from topicloom.operators import corpus as cp

    forms = spark.createDataFrame([("кошки", "кошка"), ("бегут", "бежать"), ("бегут", "бегать"), ("дом", "дом"),
                                   ("лес", "лес"), ("река", "река")], "form string, lemma string")
    dictionary = cp.lemma_dictionary(forms)
    docs = spark.createDataFrame([(1, ["кошки", "бегут", "кошки", "домой"]), (2, []), (3, None)],
                                 "doc_id long, tokens array<string>")
    want = {1: ["кошка", "бегать", "кошка", "домой"], 2: [], 3: []}
    for bound in (1000, 2):
        got = {r[0]: r[1] for r in cp.lemmatize(docs, "doc_id", "tokens", dictionary, "lemmas",
                                                max_broadcast=bound).collect()}
        assert got == want


def test_texts_are_lemmatised_where_they_lie(spark, capsys):
    from topicloom.operators import corpus as cp

    dictionary = cp.lemma_dictionary(spark.createDataFrame([("кошки", "кошка"), ("были", "быть")], "form string, lemma string"))
    docs = spark.createDataFrame([(1, "Кошки были и кошки, дома"), (2, None), (2, "и")], "doc_id long, t string")
    got = cp.preprocess(docs, "doc_id", dictionary, ["и", "быть"], F.col("t"))
    got.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert sorted(map(tuple, got.collect())) == [(1, "кошка кошка дома"), (2, ""), (2, "")]


def test_dropped_articles_stay_in_the_clean_corpus_without_a_label(spark, tmp_path):
    from topicloom.plans import labelling

    tables = {
        "news_archive": ([(1, "суд", "мир"), (2, "суд", "реклама"), (3, "кино", "Мир"), (4, "суд", None)], "id long, title string, category string"),
        "rubric_topics": ([("мир", "В мире"), ("реклама", "Прочее")], "rubric string, topic string"),
        "rubric_blocklist": ([("реклама",)], "rubric string"),
        "keyword_rules": ([(0, "Право", ["СУД"])], "rule_pos int, topic string, keywords array<string>"),
        "lemma_forms": ([("а", "а")], "form string, lemma string"),
        "extra_stopwords": ([("но",)], "word string")}
    for name, (rows, schema) in tables.items():
        df = spark.createDataFrame(rows, schema)
        df = df.withColumn("description", F.lit("")) if name == "news_archive" else df
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    c = labelling.build_corpora(spark, str(tmp_path))
    assert sorted(r.doc_id for r in c.clean.collect()) == [1, 2, 3, 4]
    assert sorted((r.doc_id, r.category_clean, r.label) for r in c.labelled.collect()) == [(1, "Право", 0), (3, "В мире", 1)]


def test_ranks_of_a_large_table_are_given_in_many_small_tasks(spark):
    rows = spark.range(2_000).select("id", (F.col("id") % 2).alias("label"), F.md5(F.col("id").cast("string")).alias("h"))
    ranked = rank_within_groups(rows, "label", "h", "id", "rank", rows_per_task=20)
    got = ranked.select("id", "label", "h", "rank", F.spark_partition_id().alias("task")).collect()
    for label in (0, 1):
        mine = sorted((r for r in got if r.label == label), key=lambda r: r.h)
        assert [r.rank for r in mine] == list(range(1, 1_001))
    assert max(Counter(r.task for r in got).values()) < 100
