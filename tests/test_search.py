from tests.compare import assert_same, duck, spark_rows
from venuelens.plans import search, terms


def test_matches_sql(spark, sf001, odd):
    for root in (sf001, odd):
        assert_same(search.run_review_search(spark, root), duck(root), search.REVIEW_SEARCH_SQL)


def test_stored_index_answers_more_phrases(spark, scratch):
    """Reviews made up for this test."""
    rows = [("r1", "b", "Great tea, great cake"), ("r2", "b", "tea"), ("r2", "b", "tea"), ("r3", "c", None), ("r4", "c", "123 !"), ("r5", "c", "no cake")]
    reviews = spark.createDataFrame(rows, "review_id string, business_id string, text string")
    for _ in range(2):
        search.write_word_index(reviews, scratch)
    assert tuple(spark.read.parquet(f"{scratch}/totals").first()) == (3, 7 / 3)
    # A posting names its review by a small number, since there is one for each word of each review.
    assert spark.read.parquet(f"{scratch}/postings").dtypes == [("review", "int"), ("term", "string"), ("times", "int")]
    found = search.search(spark, scratch, ["TEA tea", "cake", "coffee", ""])
    assert [x[:3] for x in sorted(map(tuple, found.collect()))] == [("TEA tea", 1, "r2"), ("TEA tea", 2, "r1"), ("cake", 1, "r5"), ("cake", 2, "r1")]
    search.write_word_index(reviews.limit(0), f"{scratch}/empty")
    assert spark_rows(search.search(spark, f"{scratch}/empty", ["tea"])) == []


def test_only_numbers_of_businesses_are_shuffled_with_their_words(spark, scratch):
    """Reviews made up for this test; one is there twice."""
    rows = [("r1", "b", "tea tea cake"), ("r1", "b", "tea tea cake"), ("r2", "b", "Tea"), ("r3", "c", "cake soup"), ("r4", "d", None)]
    found = terms.key_terms(spark.createDataFrame(rows, "review_id string, business_id string, text string"), scratch)
    assert {tuple(x)[:4] for x in found.collect()} == {("b", "tea", 1, 2), ("c", "soup", 1, 1)}
    assert "hashpartitioning(business_id" not in found._jdf.queryExecution().executedPlan().toString()
