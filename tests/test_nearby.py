import math
import random

import pytest

from tests.compare import assert_same, duck
from venuelens.plans.nearby import NEARBY_COMPETITORS_SQL, nearby_competitors
from venuelens.plans.terms import BUSINESS_KEY_TERMS_SQL, business_key_terms


def km(a, b):
    a, b = [math.radians(x) for x in a[:2]], [math.radians(x) for x in b[:2]]
    h = math.sin((a[0] - b[0]) / 2) ** 2 + math.cos(a[0]) * math.cos(b[0]) * math.sin((a[1] - b[1]) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


@pytest.mark.parametrize("query,sql", [(nearby_competitors, NEARBY_COMPETITORS_SQL), (business_key_terms, BUSINESS_KEY_TERMS_SQL)],
                         ids=["nearby_competitors", "business_key_terms"])
def test_matches_sql(spark, sf001, odd, query, sql):
    for root in (sf001, odd):
        assert_same(query(spark, root), duck(root), sql, 8)
