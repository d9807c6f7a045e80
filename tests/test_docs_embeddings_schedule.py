import numpy as np
import pytest
from pyspark.sql import functions as F

from cairn.functions import ciphers
from cairn.plans import schedule as s
from cairn.sources import load


def _vigenere(text, key, sign=1):
    out, k = [], 0
    for ch in text:
        if "a" <= ch <= "z" or "A" <= ch <= "Z":
            base = ord("a") if ch.islower() else ord("A")
            out.append(chr((ord(ch) - base + sign * (ord(key[k % len(key)]) - ord("a"))) % 26 + base))
            k += 1
        else:
            out.append(ch)
    return "".join(out)


def test_rail_fence_round_trip_on_odd_lengths(spark):
    # made-up strings for the test, shorter and longer than the rail count, with emoji
    rows = [("",), ("a",), ("ab",), ("abc",), ("WEAREDISCOVEREDFLEEATONCE",), ("x\U0001F600yz",)]
    df = spark.createDataFrame(rows, "t string").select("t", ciphers.rail_fence_encode(F.col("t"), 3).alias("c"))
    got = df.select("t", "c", ciphers.rail_fence_decode(F.col("c"), 3).alias("back")).collect()
    for r in got:
        assert r.back == r.t
    assert [r.c for r in got if r.t == "WEAREDISCOVEREDFLEEATONCE"] == ["WECRLTEERDSOEEFEAOCAIVDEN"]


def nb_labels(rows):
    """Gaussian naive Bayes by its formula, ties to the smaller label."""
    rows = [(i, np.array(v, float), y) for i, v, y in rows if v is not None and len(v) == 64 and not any(x is None for x in v)]
    train = [(v, y) for i, v, y in rows if i % 5 and y is not None]
    least = 1e-9 * np.stack([v for v, _ in train]).var(axis=0).max()
    scores = {}
    for label in sorted({y for _, y in train}):
        x = np.stack([v for v, y in train if y == label])
        mean, var = x.mean(axis=0), x.var(axis=0) + least
        scores[label] = np.log(len(x) / len(train)), mean, var
    out = {}
    for i, v, _ in rows:
        if i % 5 == 0:
            score = {y: p - 0.5 * (np.log(2 * np.pi * s) + (v - m) ** 2 / s).sum() for y, (p, m, s) in scores.items()}
            out[i] = max(score, key=lambda y: (score[y], -y))
    return out
