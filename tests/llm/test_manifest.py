"""The Merkle manifest against a plain version that holds all rows."""

import zlib
from hashlib import sha256

import pytest

from cairn.llm import manifest


def join_hash(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """The top of a tree and for each leaf the hashes before and after its way up."""
    paths, level = [[] for _ in leaves], [(h, [i]) for i, h in enumerate(leaves)]
    while len(level) > 1:
        above = []
        for at in range(0, len(level), manifest.ARITY):
            run = level[at : at + manifest.ARITY]
            for k, (_, members) in enumerate(run):
                for i in members:
                    paths[i].append(("".join(h for h, _ in run[:k]), "".join(h for h, _ in run[k + 1 :])))
            above.append((join_hash(*(h for h, _ in run)), [i for _, members in run for i in members]))
        level = above
    return level[0][0], paths


def plain_manifest(rows):
    def leaf(row):
        doc_id, text, lang, source, n = row
        fields = [None if x is None else str(x) for x in (doc_id, source, lang, n, text)]
        return join_hash(*("-" if x is None else f"{len(x.encode())}:{x}" for x in fields))

    key = lambda row: (row[0] is not None, row[0] or 0, leaf(row))
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    groups = [sorted((r for r in rows if r[2] == lang), key=key) for lang in langs]
    trees = [plain_tree([leaf(r) for r in g]) for g in groups]
    root, above = plain_tree([top for top, _ in trees])
    out = []
    for group, (top, paths), rest in zip(groups, trees, above):
        for row, path in zip(group, paths):
            path = path + rest
            changed = row
            if row[0] is not None and row[4] is not None and zlib.crc32(str(row[0]).encode()) % 7 == 0:
                changed = (*row[:4], row[4] + 1)
            own = leaf(changed)
            for before, after in path:
                own = join_hash(before, own, after)
            out.append((row[0], leaf(row), top, root, join_hash(*(b + a for b, a in path)), own, own == root))
    return sorted(out, key=str)


def rows_of(sizes):
    """Made up for the test: ids out of order, repeated and null, null and empty fields."""
    rows = [(i * 37 % 1009, f"text {i} é", lang, f"s{i % 3}", i) for lang, n in sizes.items() for i in range(n)]
    odd = [(5, None, None, None, None), (None, "", "en", "", 0), (5, "x", None, "s", 2**63 - 1), (7, "twice", "en", "s", 4)]
    return rows + odd + odd[-1:]


@pytest.mark.parametrize("digits", [2, 10])
def test_equals_the_plain_tree(spark, tmp_path, monkeypatch, digits):
    # Small blocks make groups of one, several and many layers.
    monkeypatch.setattr(manifest, "DIGITS", digits)
    rows = rows_of({"en": 70, "de": 1, "fr": 4, "": 5, "é": 17})
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = manifest.document_manifest(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, got), key=str) == plain_manifest(rows)
    assert {r.verified for r in got} == {True, False}


def test_one_row_and_no_row(spark, tmp_path):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    for name, rows in {"one": [(3, "a", "en", "s", 1)], "none": []}.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}/documents.parquet")
        got = manifest.document_manifest(spark, f"{tmp_path}/{name}").collect()
        assert sorted(map(tuple, got), key=str) == (plain_manifest(rows) if rows else [])
