import pytest

from tests.compare import assert_same, duck, spark_rows
from venuelens.plans import erasure


def test_matches_sql(spark, sf001, odd):
    for root in (sf001, odd):
        assert_same(erasure.run_inactive_user_erasure(spark, root), duck(root), erasure.INACTIVE_USER_ERASURE_SQL)


def test_outputs_forget_erased_users(spark, odd, scratch):
    names = ("users", "reviews", "tips")
    inputs = [f"{odd}/{name}.parquet" for name in names]
    first = spark_rows(erasure.erase_inactive_users(spark, *inputs, f"{scratch}/1"))
    before, after = ([spark.read.parquet(p) for p in paths] for paths in (inputs, [f"{scratch}/1/{name}" for name in names]))
    gone = {x[0] for x in before[0].select("user_id").subtract(after[0].select("user_id")).collect()}
    assert gone
    for old, new in zip(before[1:], after[1:]):
        hidden = lambda rows: [(None if x.user_id in gone else x.user_id, *(x[c] for c in old.columns if c != "user_id")) for x in rows]
        assert sorted(map(repr, hidden(old.collect()))) == sorted(map(repr, hidden(new.collect())))
        assert not gone & {x.user_id for x in new.select("user_id").collect()}
    listed = {f for x in after[0].collect() if x.friends for f in x.friends.split(", ")}
    assert not gone & listed
    # Nobody is left to erase.
    again = erasure.erase_inactive_users(spark, *(f"{scratch}/1/{name}" for name in names), f"{scratch}/2")
    assert spark_rows(again) == first


def test_inputs_are_never_replaced(spark, scratch):
    with pytest.raises(ValueError):
        erasure.erase_inactive_users(spark, f"{scratch}/users", f"{scratch}/reviews", f"{scratch}/tips", scratch)
