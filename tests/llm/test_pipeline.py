"""The stages of corpus preparation on small tables; all texts are made up for the tests."""

import random

import pytest

import corpus_pipeline as pipeline

KIND = "doc_id long, text string, lang string, source string, row string, copies int"
r = random.Random(8)
POOL = ["".join(r.choice("abcdefgh") for _ in range(r.randint(2, 7))) for _ in range(600)]


def prose(n=60):
    return " ".join(r.choice(POOL) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Clean documents 0-79, junk 100-179, near copies of 0-9 as 200-209, benchmark passages in 300-304, odd rows after."""
    good = {i: prose() for i in range(80)}
    passage = prose(14)
    texts = {
        **good,
        **{100 + i: "BUY!! NOW!! $$$ " * (i % 5 + 4) + str(i) for i in range(80)},
        **{200 + i: good[i] + " end" for i in range(10)},
        **{300 + i: f"{prose(30)} {passage} {prose(30)}" for i in range(5)},
        400: None, 401: "", 402: "one",
    }
    rows = [(i, t, None, "ab"[i % 2] if i % 7 else None, "x", i) for i, t in texts.items()]
    rows += [rows[11], (None, prose(), None, None, None, None)]
    root = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, KIND).repartition(3).write.parquet(f"{root}/documents.parquet")
    labels = [(i, int(i < 80), 0) for i in texts if i < 200] + [(400, None, None), (None, 1, 0)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([("q", passage), ("none", None)], "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def ids(df):
    return sorted(row.doc_id for row in df.collect() if row.doc_id is not None)


def test_each_stage_takes_effect_and_keeps_clean_documents(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    clean = set(range(80))

    good = pipeline.keep_good_quality(spark, docs, tables)
    assert good.columns == docs.columns
    assert clean | set(range(200, 210)) <= set(ids(good)) and not set(range(100, 180)) & set(ids(good))

    apart = pipeline.drop_near_duplicates(spark, docs, tables)
    assert apart.columns == docs.columns
    assert clean <= set(ids(apart)) and not set(range(200, 210)) & set(ids(apart))
    assert ids(apart).count(11) == 1 and {400, 401, 402} <= set(ids(apart))

    fair = pipeline.drop_contaminated(spark, docs, tables)
    assert fair.columns == docs.columns
    assert ids(fair) == [i for i in ids(docs) if not 300 <= i < 305]

    mixed = pipeline.mix_sources(spark, docs, tables)
    assert mixed.columns == docs.columns
    assert set(ids(mixed)) <= set(ids(docs)) and max(ids(mixed).count(i) for i in ids(mixed) if i != 11) <= 3

    assert pipeline.write_tokens(spark, docs, tables).count() == docs.count()


def test_one_near_copy_stays_without_ids_or_with_equal_ids(spark):
    texts = [prose() for _ in range(3)]
    ids_of = [(None, None, None), (7, 7, 7), (None, 9, 9)]
    rows = [(i, text + end, None, None, None, None) for text, own in zip(texts, ids_of) for i, end in zip(own, ("", " end", " stop"))]
    left = pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, KIND), "").collect()
    assert sorted((row.doc_id or 0, texts.index(next(t for t in texts if row.text.startswith(t)))) for row in left) == [(0, 0), (7, 1), (9, 2)]


def test_empty_documents(spark, tables):
    none = spark.read.parquet(f"{tables}/documents.parquet").limit(0)
    for name, stage in pipeline.STAGES:
        assert stage(spark, none, tables).count() == 0, name


def test_whole_pipeline(spark, tables):
    found = pipeline.run(spark, tables)
    told = {row.doc_id for row in found.collect()}
    assert told and not told & {*range(100, 180), *range(200, 210), *range(300, 305)}
