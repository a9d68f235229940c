import pytest

from tests.compare import assert_same, duck, spark_rows
from venuelens.operators.polarity import score_polarity
from venuelens.plans import tips as t

CASES = [
    (t.tip_clean, t.TIP_CLEAN_SQL),
    (t.tip_vibes, t.TIP_VIBES_SQL),
    (t.tip_polarity, t.TIP_POLARITY_SQL),
    (t.tip_enrich, t.TIP_ENRICH_SQL),
    (t.tips_per_business, t.TIPS_PER_BUSINESS_SQL),
    (t.tip_dedupe, t.TIP_DEDUPE_SQL),
    (t.business_tip_sentiment, t.BUSINESS_TIP_SENTIMENT_SQL),
    (t.vibe_label_stats, t.VIBE_LABEL_STATS_SQL),
    (t.user_tip_profile, t.USER_TIP_PROFILE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, query, sql, folder):
    root = f"{data_root}/{folder}"
    assert_same(query(spark, root), duck(root), sql)


def _words(spark):
    rows = [
        ("good", "polar", 0.7, None), ("bad", "polar", -0.7, None), ("solid", "polar", 0.1, None),
        ("great", "polar", 0.8, None), ("very", "intensifier", None, 1.3),
        ("not", "negator", None, None), ("don't", "negator", None, None),
    ]
    return spark.createDataFrame(rows, "word string, kind string, polarity double, intensity double")


def test_polarity_rules(spark):
    texts = [
        ("Good!",), ("not good",), ("not very good",), ("very good",), ("very great",),
        ("good bad",), ("solid",), ("nothing here",), ("",), (None,), ("GOOD, don't good",),
        ("not bad very",), ("good not solid",),
    ]
    df = spark.createDataFrame(texts, "text string")
    got = {r.text: (r.polarity, r.sentiment_score) for r in score_polarity(df, "text", _words(spark)).collect()}
    assert got["Good!"] == (0.7, 1)
    assert got["not good"] == (-0.35, -1)
    assert got["not very good"] == (pytest.approx(-0.455), -1)
    assert got["very good"] == (pytest.approx(0.91), 1)
    assert got["very great"] == (1.0, 1)  # clamped
    assert got["good bad"] == (0.0, 0)
    assert got["solid"] == (0.1, 0)  # exactly 0.1 is neutral
    assert got["nothing here"] == (0.0, 0) and got[""] == (0.0, 0)
    assert got[None] == (None, None)
    assert got["GOOD, don't good"] == (pytest.approx(0.175), 1)
    assert got["good not solid"][1] == 1


def test_mean_of_point_one_is_neutral(spark):
    # 0.7 and -0.5 average to exactly 0.1; in binary floating point the mean
    # lands a hair off, so only exact arithmetic labels it neutral.
    words = spark.createDataFrame(
        [("up", "polar", 0.7, None), ("down", "polar", -0.5, None), ("x", "polar", 0.3, None)],
        "word string, kind string, polarity double, intensity double",
    )
    df = spark.createDataFrame([("up down",), ("x x x",)], "text string")
    got = {r.text: r.sentiment_score for r in score_polarity(df, "text", words).collect()}
    assert got == {"up down": 0, "x x x": 1}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_scores_are_the_same_without_broadcasts(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    tips = spark.read.parquet(f"{root}/tips.parquet").select("text")
    words = spark.read.parquet(f"{root}/polarity_words.parquet")
    scored = spark_rows(score_polarity(tips, "text", words))
    settings = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    for name in settings:
        spark.conf.set(name, "-1")
    try:
        assert spark_rows(score_polarity(tips, "text", words)) == scored
    finally:
        for name in settings:
            spark.conf.unset(name)


def test_vibes_edge_rows(spark):
    rows = [("Asked for a REFUND",), ("romantic, cool and quiet",), ("Nice presentation",),
            ("old times",), ("old  time",), ("café",), ("",)]
    df = spark.createDataFrame(rows, "text string")
    got = {r.text: (r.vibe_keywords, r.tip_length) for r in
           t.enrich_tips(df, _words(spark)).collect()}
    assert got["Asked for a REFUND"] == (["playful"], 18)
    assert got["romantic, cool and quiet"] == (["peaceful", "chill", "romantic"], 24)
    assert got["Nice presentation"] == (["mindful"], 17)
    assert got["old times"] == (["nostalgic"], 9)
    assert got["old  time"][0] == ["undefined"]
    assert got["café"] == (["undefined"], 4)
    assert got[""] == (["undefined"], 0)


def test_clean_dates(spark):
    rows = [("2017-01-01",), ("2018-03-04 05:06:07",), ("2016-12-31",), ("soon",), (None,),
            ("2020-02-30 10:00:00",), ("05/03/2019",), ("2019-5-3",), ("",)]
    df = spark.createDataFrame([("u", "b", "x", d, 0) for (d,) in rows],
                               "user_id string, business_id string, text string, date string, compliment_count bigint")
    kept = sorted(str(r.date) for r in t.clean_tips(df).collect())
    assert kept == ["2017-01-01", "2018-03-04"]


def test_length_percentiles_brute_force(spark, data_root):
    import math
    root = f"{data_root}/sf0.01"
    enriched = t.tip_enrich(spark, root)
    lengths = sorted(r.tip_length for r in enriched.select("tip_length").collect())
    n = len(lengths)
    got = t.approx_tip_length_percentiles(spark, root).collect()[0]
    for p, v in [(0.5, got.p50), (0.9, got.p90), (0.99, got.p99)]:
        target = math.ceil(p * n)
        ranks = [i + 1 for i, x in enumerate(lengths) if x == v]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.001 * n + 1
