import itertools

import pytest

from cairn.operators import frames
from cairn.plans import access, access_scoring, baskets, tweets
from tests.oracle import check_against_sql

CASES = [
    (access.drop_columns, access.DROP_COLUMNS_SQL, ["id"]),
    (baskets.bought_together, baskets.BOUGHT_TOGETHER_SQL, ["upc", "rank"]),
    (tweets.top_bigrams, tweets.TOP_BIGRAMS_SQL, ["rank"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["odd", "small"])
def test_jobs_match_sql(spark, request, job, sql, key, which):
    root = request.getfixturevalue(which)
    check_against_sql(job(spark, root), root, sql, key)


def test_stack_and_part_give_back_both_frames(spark):
    train = spark.createDataFrame([(1, 5), (1, 5)], "action int, code long")
    test = spark.createDataFrame([(6, 70)], "code long, id long")
    stacked = frames.stack_splits(train, test)
    assert sorted(map(str, stacked.select("split", "id", "action", "code").collect())) == [
        "Row(split='test', id=70, action=None, code=6)",
        *["Row(split='train', id=None, action=1, code=5)"] * 2,
    ]
    for part, whole in zip(frames.part_splits(stacked, train.columns, test.columns), (train, test)):
        assert part.columns == whole.columns and part.collect() == whole.collect()


def test_saved_scores_depend_on_the_codes_alone(spark, small, scratch_dir):
    requests = access._requests(spark, small)
    access_scoring.save_approval_model(requests.filter("action is not null and id % 5 != 0"), scratch_dir)
    delivery = requests.filter("action is null").drop("action")
    scores = {r.id: r.probability for r in access_scoring.score_delivery(delivery, scratch_dir).collect()}
    assert len(scores) == delivery.count() and all(0 <= p <= 1 for p in scores.values())
    one = delivery.limit(1).select(*reversed(delivery.columns)).selectExpr("*", "'x' as more")
    for r in access_scoring.score_delivery(one, scratch_dir).collect():
        assert r.probability == scores[r.id]
    new = delivery.limit(1).selectExpr("-1L as id", *[f"-7L as {c}" for c in delivery.columns if c != "id"])
    assert 0 < access_scoring.score_delivery(new, scratch_dir).first().probability < 1


def test_saved_scores_weigh_every_code(spark, small, scratch_dir):
    requests = access._requests(spark, small).filter("action is not null")
    access_scoring.save_approval_model(requests, scratch_dir)
    known = requests.drop("action").orderBy("id").first().asDict()
    codes = [c for c in known if c != "id"]
    rows = [known | {"id": -1}] + [known | {"id": i, c: -7} for i, c in enumerate(codes)]
    delivery = spark.createDataFrame(rows, ", ".join(f"{c} long" for c in known))
    scores = {r.id: r.probability for r in access_scoring.score_delivery(delivery, scratch_dir).collect()}
    assert len(codes) == 9 and all(scores[i] != scores[-1] for i in range(9))
