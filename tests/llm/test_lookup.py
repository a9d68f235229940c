import random

from venuelens.llm import lookup


def test_numbers_are_found(spark, monkeypatch):
    """Several shards, repeated hashes, negative ones and hashes without a number."""
    monkeypatch.setattr(lookup, "_SHARD_KEYS", 50)
    r = random.Random(1)
    known = {r.randrange(-(2**63), 2**63): r.randint(1, 5) for _ in range(700)}
    other = [r.randrange(-(2**63), 2**63) for _ in range(300)] + [0, -1]
    first = next(iter(known))
    numbers = spark.createDataFrame([*known.items(), (first, 3)], "hash long, n int").repartition(4)
    rows = spark.createDataFrame([(x,) for x in [*known, *other, *known]], "hash long").repartition(3)
    found = rows.select("hash", lookup.number_lookup(numbers, "test")("hash")).collect()
    want = known | {first: known[first] + 3}
    assert len(found) == len(known) * 2 + len(other) and all(n == want.get(h, 0) for h, n in found)
    none = lookup.number_lookup(numbers.limit(0), "none")
    assert {x[0] for x in rows.select(none("hash")).collect()} == {0}
