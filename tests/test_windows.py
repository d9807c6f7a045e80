import random

from pyspark.sql import functions as F

from cairn.operators.windows import running_totals, top_k_per_group


def _rows():
    rng = random.Random(7)
    rows = []
    for i in range(600):
        # one group holds most rows, as a hot key would
        group = "hot" if i % 3 else rng.choice(["a", "b", "c", None])
        rows.append((group, i, rng.randint(-5, 9)))
    return rows


def test_running_totals_match_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, pos long, v long")
    out = running_totals(
        df,
        ["g"],
        ["pos"],
        {"before": ("sum", F.col("v")), "best": ("max", F.struct(F.col("v"), F.col("pos")))},
        chunks=7,
    ).collect()
    got = {(r.g, r.pos): (r.before, None if r.best is None else (r.best.v, r.best.pos)) for r in out}
    assert len(got) == len(rows)
    for g, pos, _ in rows:
        earlier = [(v, p) for gg, p, v in rows if gg == g and p < pos]
        expected_sum = sum(v for v, _ in earlier)
        expected_max = max(earlier) if earlier else None
        assert got[(g, pos)] == (expected_sum, expected_max)


def test_running_totals_inclusive(spark):
    df = spark.createDataFrame([("x", i, 1) for i in range(50)], "g string, pos long, v long")
    out = running_totals(df, ["g"], ["pos"], {"n": ("sum", F.col("v"))}, inclusive=True, chunks=5)
    assert sorted(r.n for r in out.collect()) == list(range(1, 51))


def test_top_k_per_group_is_exact(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, pos long, v long")
    out = top_k_per_group(df, ["g"], [F.col("v").desc(), F.col("pos")], 4, salt_buckets=5).collect()
    got = {(r.g, r.rank): r.pos for r in out}
    for g in {r[0] for r in rows}:
        members = sorted([(-v, p) for gg, p, v in rows if gg == g])[:4]
        for rank, (_, p) in enumerate(members, start=1):
            assert got[(g, rank)] == p
