"""The vocabulary audit against plain counting with a regular expression."""

import random
import re
from collections import Counter, defaultdict

import pytest

from cairn.llm import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, lang string, source string, text string, count long"


def plain_audit(rows, least):
    counts, found_in = defaultdict(Counter), defaultdict(Counter)
    for _, lang, source, text, _ in rows:
        terms = TERM.findall((text or "").translate(_LOWER))
        counts[lang or "", source or ""].update(terms)
        found_in[lang or ""].update(set(terms))
    out = []
    for lang, frequency in found_in.items():
        kept = [t for t, n in frequency.items() if n >= least]
        groups = {s: c for (g, s), c in counts.items() if g == lang}
        groups[None] = sum(groups.values(), Counter())
        total = {s: sum(c[t] for t in kept) for s, c in groups.items()}
        p = {s: {t: 1 + 10**9 * (c[t] + 5) // (total[s] + 5 * len(kept)) for t in kept} for s, c in groups.items()}
        for s in groups.keys() - {None}:
            pairs = [(-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode(), o) for o in groups.keys() - {None, s}]
            terms = [(p[None][t] - p[s][t], t.encode(), t) for t in kept if groups[s][t] and p[s][t] > p[None][t]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:50])):
                out += [(lang, s, part, item, -v, i) for i, (v, _, item) in enumerate(ranked, 1)]
    return sorted(out)


@pytest.mark.parametrize("size", [40, 1 << 23])
def test_equals_plain_counts(spark, monkeypatch, size):
    # Made up for the test: words with shared beginnings of up to 40 bytes, marks inside words, odd and repeated rows.
    monkeypatch.setattr(divergence, "SLICE", size)
    monkeypatch.setattr(divergence, "LEAST_DOCUMENTS", 5)
    monkeypatch.setattr(divergence, "TERM_BLOCK", 32)
    r = random.Random(3)
    words = ["a" * n for n in range(1, 42)] + ["a" * n + "É" for n in (6, 7, 8, 15, 31, 36)] + [f"Wort{i}x{i % 7}" for i in range(60)]
    rows = [
        (i, r.choice(["en", "de"]), f"s{min(r.randrange(8), 4)}", " ".join(r.choices(words, k=r.randint(0, 60))), 1) for i in range(300)
    ]
    rows += [(1, None, None, None, 1), (1, "en", None, "", 1), (2, "fr", "s1", "seul", 1), (2, "fr", "s2", "1 2 3", 1)] * 2
    got = divergence.source_divergence(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got)) == plain_audit(rows, 5)


def test_empty_table(spark):
    assert divergence.source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []
