import pytest

from tests.compare import assert_same, duck
from venuelens.plans import reviews as r

CASES = [
    (r.review_dedupe, r.REVIEW_DEDUPE_SQL),
    (r.review_enrich, r.REVIEW_ENRICH_SQL),
    (r.review_sentiment_by_stars, r.REVIEW_SENTIMENT_BY_STARS_SQL),
    (r.business_review_summary, r.BUSINESS_REVIEW_SUMMARY_SQL),
    (r.keyword_mentions_by_business, r.KEYWORD_MENTIONS_BY_BUSINESS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, query, sql, folder):
    root = f"{data_root}/{folder}"
    assert_same(query(spark, root), duck(root), sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_distinct_reviewers_within_error(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    exact = dict(duck(root).execute(
        "SELECT business_id, count(DISTINCT user_id) FROM reviews GROUP BY 1").fetchall())
    got = {row.business_id: row.reviewers for row in r.approx_distinct_reviewers(spark, root).collect()}
    assert set(got) == set(exact)
    close = 0
    for k, n in exact.items():
        est = got[k]
        assert est >= 0
        if n <= 100:
            assert abs(est - n) <= max(0.05 * n, 1)
        assert abs(est - n) <= 0.15 * n + 1e-9
        close += abs(est - n) <= 0.05 * n
    assert close >= 0.95 * len(exact)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_monthly_trend_matches_sql(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    assert_same(r.review_monthly_trend(spark, root), duck(root), r.REVIEW_MONTHLY_TREND_SQL)
