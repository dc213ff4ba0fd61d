"""Stages of the corpus pipeline on small made-up tables with missing ids, repeated rows and no rows."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, n=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("aeiklmnorstu", k=rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, prose(100, 20)), (2, "yes")], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], SCHEMA)


def test_one_document_of_each_group_stays(spark, folder):
    a, b, c = prose(1), prose(2), prose(3)
    docs = documents(spark, [(5, a), (3, a.upper()), (None, a), (7, b), (7, b), (8, c), (8, a), (None, prose(4)), (None, prose(4))])
    kept = corpus_pipeline.keep_one_of_each(spark, docs, folder)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == sorted([(3, a.upper()), (7, b), (8, c), (0, prose(4))])


def test_contaminated_documents_go_also_without_an_id(spark, folder):
    leak = f"see {prose(100, 20)} there"
    docs = documents(spark, [(1, leak), (None, leak), (2, "oh yes"), (None, prose(5)), (2, leak), (3, None)])
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, folder)
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == sorted([(2, "oh yes"), (0, prose(5)), (3, "")])


def test_every_stage_takes_an_empty_table(spark, folder):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents(spark, []), folder).count() == 0


def test_repeated_passages_and_bad_documents_go(spark, folder, tmp_path):
    passage = prose(6, 55)
    docs = documents(spark, [(1, f"{passage}\n{prose(7, 9)}"), (2, f"{prose(8, 9)}\n{passage}")])
    kept = {r.doc_id: r for r in corpus_pipeline.drop_repeats(spark, docs, folder).collect()}
    assert passage in kept[1].text and passage not in kept[2].text and kept[2].n_chars == len(kept[2].text)
    rows = [(i, "BUY$$ NOW%% " * 9 if i % 3 == 0 else prose(i)) for i in range(90)]
    spark.createDataFrame([(i, int(i % 3 != 0), 0) for i in range(60)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    good = {r.doc_id for r in corpus_pipeline.keep_good(spark, documents(spark, rows), str(tmp_path)).collect()}
    assert good == {i for i in range(90) if i % 3}
