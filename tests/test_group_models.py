"""Target encoding as a pipeline stage, its tuning, and one discriminant model per group."""

import datetime

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder

from cairn.operators.target_encoder import TargetEncoder
from cairn.plans import access_tuning, store_alerts
from cairn.sources import load


def test_encoder_follows_its_formula_and_survives_saving(spark, tmp_path):
    rows = [(1, 7, 1), (1, 7, 0), (1, 8, 1), (2, 8, 1), (None, 8, 0), (3, None, None)]
    train = spark.createDataFrame(rows, "a long, b long, label int")
    encoder = TargetEncoder(inputCols=["a", "b"], outputCols=["x", "y"], k=2.0, f=0.5)
    model = Pipeline(stages=[encoder]).fit(train)
    model.write().overwrite().save(f"{tmp_path}/model")
    weight = lambda n: 1 / (1 + np.exp(-(n - 2) / 0.5))
    mixed = lambda s, n: weight(n) * s / n + (1 - weight(n)) * 0.6
    asked = spark.createDataFrame([(1, 7), (None, 8), (3, None), (99, 99)], "a long, b long")
    want = [(mixed(2, 3), mixed(1, 2)), (mixed(0, 1), mixed(2, 3)), (0.6, 0.6), (0.6, 0.6)]
    for fitted in (model, PipelineModel.load(f"{tmp_path}/model")):
        got = {(r.a, r.b): (r.x, r.y) for r in fitted.transform(asked).collect()}
        assert np.allclose([got[k] for k in [(1, 7), (None, 8), (3, None), (99, 99)]], want)


def test_encoder_is_refitted_in_every_fold(spark):
    # Every value occurs once, so an encoder that saw the held-out labels would score perfectly.
    rows = [(i, i % 2, i % 3) for i in range(90)]
    data = spark.createDataFrame(rows, "a long, label int, fold int")
    encoder = TargetEncoder(inputCols=["a"], outputCols=["x"], k=0.0, f=0.1)
    pipeline = Pipeline(stages=[encoder, VectorAssembler(inputCols=["x"], outputCol="features"), LogisticRegression(maxIter=5)])
    grid = ParamGridBuilder().addGrid(encoder.k, [0.0, 1.0]).build()
    tuned = CrossValidator(estimator=pipeline, estimatorParamMaps=grid, evaluator=BinaryClassificationEvaluator(), numFolds=3, foldCol="fold")
    assert np.allclose(tuned.fit(data).avgMetrics, 0.5)


def test_tuning_chooses_one_point_and_saves_it(spark, small, tmp_path):
    requests = load(spark, small, "access_requests")
    grid = [(3, 1.5), (30, 5.0)]
    got = access_tuning.tuned_encoding_of(requests, str(tmp_path), grid).collect()
    assert [(r.k, r.f) for r in got] == grid and sum(r.chosen for r in got) == 1
    assert max(got, key=lambda r: (r.auc, -r.k)).chosen and all(0 < r.auc < 1 for r in got)
    scores = spark.read.option("header", True).option("inferSchema", True).csv(f"{tmp_path}/scores")
    assert scores.count() == requests.filter("action is null").count()
    none = access_tuning.tuned_encoding_of(requests.filter("action is null"), None, grid).collect()
    assert [(r.auc, r.chosen) for r in none] == [(None, True), (None, False)]


def plain_busy_days(rows, last):
    """One store at a time, straight from the definition."""
    out = {}
    for store in {r[0] for r in rows}:
        days = sorted({(d, v) for s, d, v in rows if s == store and v is not None and v >= 0})
        full = []
        for i, (day, visitors) in enumerate(days):
            same = [v for d, v in days[:i] if d.weekday() == day.weekday()]
            if i and same:
                full.append((day, visitors, np.log1p(days[i - 1][1]), np.log1p(same[-1])))
        train = [r for r in full if r[0] <= last]
        usual = np.median([r[1] for r in train]) if train else 0
        sides = [np.array([r[2:] for r in train if (r[1] > usual) == busy]) for busy in (True, False)]
        if min(map(len, sides)) < 2:
            continue
        for day, visitors, *x in (r for r in full if r[0] > last):
            density = []
            for side in sides:
                spread = np.cov(side.T) + 0.01 * np.eye(2)
                away = np.array(x) - side.mean(axis=0)
                density.append(np.exp(-away @ np.linalg.solve(spread, away) / 2) / np.sqrt(np.linalg.det(spread)))
            out[store, day] = (visitors > usual, density[0] / sum(density))
    return out


def test_busy_days_equal_one_model_at_a_time(spark, small):
    rows = [tuple(r) for r in load(spark, small, "store_visits").collect()]
    # Made up for the test: a store with too few days, a missing and a negative count.
    day = datetime.date(2025, 3, 1)
    rows += [("new", day + datetime.timedelta(i), 5) for i in range(20)] + [("odd", day, None), ("odd", day, -3)]
    visits = spark.createDataFrame(rows, "air_store_id string, visit_date date, visitors int")
    got = {(r.air_store_id, r.visit_date): (r.busy, r.probability) for r in store_alerts.busy_days_of(visits).collect()}
    want = plain_busy_days(rows, store_alerts.LAST_TRAINING_DAY)
    assert got.keys() == want.keys() and len(want) > 100
    assert all(got[k][0] == want[k][0] and abs(got[k][1] - want[k][1]) < 1e-9 for k in want)
