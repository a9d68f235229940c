import pytest

from tests.compare import assert_same, duck
from venuelens.plans import combined as cb
from venuelens.plans import users as u

CASES = [
    (cb.city_visit_heatmap, cb.CITY_VISIT_HEATMAP_SQL),
    (cb.category_monthly_seasonality, cb.CATEGORY_MONTHLY_SEASONALITY_SQL),
    (cb.business_scorecard, cb.BUSINESS_SCORECARD_SQL),
    (cb.city_activity_overview, cb.CITY_ACTIVITY_OVERVIEW_SQL),
    (cb.category_vibe_mix, cb.CATEGORY_VIBE_MIX_SQL),
    (u.user_tier_tip_activity, u.USER_TIER_TIP_ACTIVITY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, query, sql, folder):
    root = f"{data_root}/{folder}"
    assert_same(query(spark, root), duck(root), sql)
