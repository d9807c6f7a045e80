"""How far the vocabularies of sources lie apart, from sorted pointers to word starts.

Each task takes slices of text as Arrow holds them, one buffer of bytes, and notes
where every term begins. It sorts these pointers by the text they point to, eight
bytes at a time, and refines only runs that are still equal. An equal run is one
term; its length is the term's count and its distinct documents their frequency.
Spark adds up the runs of all slices.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.operators.windows import top_k_per_group
from cairn.session import materialize
from cairn.sources.tables import load

#: A term is kept in a language from this many of its documents on.
LEAST_DOCUMENTS = 30
SMOOTHING = 5
SCALE = 1_000_000_000
TOP_TERMS = 50
#: Bytes of text sorted at once; longer texts are cut between two terms.
SLICE = 1 << 23
#: Kept terms compared at once for all sources of a language.
TERM_BLOCK = 4096

#: Each byte in lower case, or 0 where it belongs to no term: terms are ASCII letters and bytes from 0x80 on.
_FOLD = np.array([b | 32 if chr(b).isascii() and chr(b).isalpha() else b if b > 127 else 0 for b in range(256)], np.uint8)
#: Keeps the first 0 to 8 bytes of a big-endian 64-bit integer.
_HEAD = np.array([0, *(2**64 - 2 ** (64 - 8 * k) for k in range(1, 9))], np.uint64)


def sorted_terms(text: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order of the pointers that puts equal terms side by side, and a flag where a new term begins.

    Pointers to the same term keep their order. ``text`` ends in 8 spare bytes.
    """
    eight = np.ndarray(len(text) - 7, ">u8", text, strides=(1,))
    key = eight[starts].astype(np.uint64) & _HEAD[np.minimum(sizes, 8)]
    order = np.argsort(key, kind="stable")
    new = np.ones(len(order), bool)
    new[1:] = key[order][1:] != key[order][:-1]
    for depth in range(8, 33, 8):
        # Only runs with a longer member can still hold different terms.
        run = np.cumsum(new) - 1
        longer = np.zeros(run[-1] + 1 if len(run) else 0, bool)
        longer[run[sizes[order] > depth]] = True
        at = np.flatnonzero(longer[run])
        if not len(at):
            break
        rest = order[at]
        if depth < 32:
            left = np.clip(sizes[rest] - depth, 0, 8)
            key = eight[np.minimum(starts[rest] + depth, len(eight) - 1)].astype(np.uint64) & _HEAD[left]
        else:  # what few terms are left are compared whole
            names = [text[s : s + n].tobytes() for s, n in zip(starts[rest], sizes[rest])]
            key = np.unique(np.array(names, object), return_inverse=True)[1].astype(np.uint64)
        inner = np.lexsort((key, run[at]))
        order[at], key, run = rest[inner], key[inner], run[at][inner]
        new[at[1:]] = (key[1:] != key[:-1]) | (run[1:] != run[:-1])
        new[at[0]] = True
    return order, new


def slice_counts(text: np.ndarray, ends: np.ndarray, groups: np.ndarray) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
    """Terms of neighbouring documents that end at ``ends``: term, group, count and number of documents."""
    folded = np.append(_FOLD[text], np.zeros(8, np.uint8))
    inside = folded > 0
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    borders = ends[ends < len(text)]
    first[borders] = inside[borders]
    starts = np.flatnonzero(first)
    last = np.flatnonzero(inside[:-1] & (~inside[1:] | first[1:]))
    order, new = sorted_terms(folded, starts, last - starts + 1)
    document = np.searchsorted(ends, starts, "right")[order]
    run = np.cumsum(new) - 1
    # Pointers of a run keep their order, so its documents ascend.
    fresh = new.copy()
    fresh[1:] |= document[1:] != document[:-1]
    width = int(groups.max(initial=0)) + 1
    cells, cell = np.unique(run * width + groups[document], return_inverse=True)
    heads = order[new]
    names = [folded[starts[i] : last[i] + 1].tobytes() for i in heads]
    counts = np.bincount(cell, minlength=len(cells))
    documents = np.bincount(cell, fresh, minlength=len(cells)).astype(np.int64)
    return [names[i] for i in cells // width], cells % width, counts, documents


def _pieces(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, bytes, row ends)`` of neighbouring rows of about ``SLICE`` bytes in all, straight from the buffers."""
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        upto = max(int(np.searchsorted(at, at[row] + SLICE, "right")) - 1, row + 1)
        yield row, raw[at[row] : at[upto]], at[row + 1 : upto + 1] - at[row]
        row = upto


def _cut(text: np.ndarray) -> Iterator[np.ndarray]:
    """One long text in parts that never cut a term."""
    while len(text) > SLICE:
        gap = np.flatnonzero(_FOLD[text[SLICE:]] == 0)
        if not len(gap):
            break
        yield text[: SLICE + gap[0]]
        text = text[SLICE + gap[0] :]
    yield text


def _long_counts(text: np.ndarray) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
    """``slice_counts`` of a single text of any length."""
    total: Counter = Counter()
    for part in _cut(text):
        names, _, counts, _ = slice_counts(part, np.array([len(part)]), np.zeros(1, np.int64))
        total.update(dict(zip(names, counts.tolist())))
    one = np.ones(len(total), np.int64)
    return list(total), one - 1, np.array(list(total.values()), np.int64), one


def term_counts(docs: DataFrame) -> DataFrame:
    """``(lang, source, term, count, documents)``, several rows each where a term is met in several slices.

    Every lang and source also has rows with a null term and no counts. Nulls in
    the three columns count as empty.
    """
    schema = "lang string, source string, term string, count long, documents long"

    def table(names: list, groups: np.ndarray, terms: pa.Array, counts, documents) -> pa.RecordBatch:
        columns = [pa.array([n[k] for n in names], pa.string()).take(pa.array(groups)) for k in (0, 1)]
        columns += [terms.cast(pa.string()), pa.array(counts, pa.int64()), pa.array(documents, pa.int64())]
        return pa.RecordBatch.from_arrays(columns, names=["lang", "source", "term", "count", "documents"])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = list(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
            names = sorted(set(pairs))
            code = {pair: i for i, pair in enumerate(names)}
            groups, none = np.array([code[pair] for pair in pairs], np.int64), np.zeros(len(names), np.int64)
            yield table(names, np.arange(len(names)), pa.nulls(len(names)), none, none)
            for row, text, ends in _pieces(batch.column(2)):
                if len(ends) == 1 and len(text) > SLICE:
                    terms, own, counts, documents = _long_counts(text)
                    own = own + groups[row]
                else:
                    terms, own, counts, documents = slice_counts(text, ends, groups[row : row + len(ends)])
                yield table(names, own, pa.array(terms, pa.binary()), counts, documents)

    texts = [F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")]
    return docs.select(*texts).withColumn("text", F.col("text").cast("binary")).mapInArrow(rows, schema)


def share(count: str, total: str) -> Column:
    """A term's smoothed share of all kept terms in billionths, at least 1, in whole numbers of any size."""
    weight = f"cast({SCALE} as decimal(10,0)) * cast({count} + {SMOOTHING} as decimal(20,0))"
    return F.expr(f"1 + {weight} div nullif({total} + {SMOOTHING} * kept_terms, 0)")


def _pair_distances(shares: DataFrame, sources: DataFrame) -> DataFrame:
    """``(lang, source, item, value)``: summed differences of shares between every two sources of a language.

    ``shares`` has ``(lang, source, term, p)``, ``sources`` ``(lang, source, absent,
    kept_terms)`` with the share of a term that the source lacks. Terms are dealt
    to blocks; a task holds one block with all sources of a language.
    """
    blocks = f"greatest(1, cast(ceil(kept_terms / {TERM_BLOCK}) as int))"
    dealt = shares.select("lang", F.expr(f"pmod(xxhash64(term), {blocks})").cast("int").alias("block"), "source", "term", "p")
    # Aliases part these columns from those that ``shares`` has from the same table.
    named = [F.col(c).alias(c) for c in ("lang", "source", "absent")]
    every = sources.select(*named, F.explode(F.expr(f"sequence(0, {blocks} - 1)")).alias("block"))

    def compare(terms: pa.Table, names: pa.Table) -> pa.Table:
        sources = names.column("source").to_pylist()
        column = {name: i for i, name in enumerate(sources)}
        words = terms.column("term").combine_chunks().dictionary_encode()
        table = np.tile(names.column("absent").to_numpy().astype(np.int64), (len(words.dictionary), 1))
        table[words.indices.to_numpy(), [column[s] for s in terms.column("source").to_pylist()]] = terms.column("p").to_numpy()
        values = np.array([np.abs(table - table[:, [i]]).sum(axis=0) for i in range(len(sources))])
        one, other = np.nonzero(~np.eye(len(sources), dtype=bool))
        named, lang = pa.array(sources, pa.string()), names.column("lang")[0].as_py() if len(names) else None
        columns = [pa.array([lang] * len(one), pa.string()), named.take(pa.array(one)), named.take(pa.array(other))]
        return pa.table([*columns, pa.array(values[one, other], pa.int64())], names=["lang", "source", "item", "value"])

    keys = ["lang", "block"]
    parts = dealt.groupBy(*keys).cogroup(every.groupBy(*keys))
    found = parts.applyInArrow(compare, "lang string, source string, item string, value long")
    return found.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame) -> DataFrame:
    """``(lang, source, part, item, value, rank)`` for every source of every language.

    ``pair`` ranks the other sources of the language by how much their term
    shares differ; ``term`` lists the up to 50 terms that the source uses most
    beyond the language as a whole. Only terms in 30 or more of the language's
    documents count; without any, all sources of a language are at distance 0.
    Ties are settled by the item's bytes. An empty table has no rows.
    """
    counts = term_counts(docs).groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))
    of_term = Window.partitionBy("lang", "term")
    counts = counts.withColumns({"found_in": F.sum("documents").over(of_term), "overall": F.sum("count").over(of_term)})
    counts = materialize(counts.filter(f"term is null or found_in >= {LEAST_DOCUMENTS}").drop("documents", "found_in"))

    sources = counts.groupBy("lang", "source").agg(F.sum("count").alias("own_total"))
    terms = counts.groupBy("lang", "term").agg(F.first("overall").alias("overall"))
    langs = terms.groupBy("lang").agg(F.count("term").alias("kept_terms"), F.sum("overall").alias("lang_total"))
    sources = materialize(sources.join(langs, "lang").withColumn("absent", F.coalesce(share("0", "own_total"), F.lit(0))))

    present = counts.filter("term is not null").join(sources, ["lang", "source"])
    present = present.withColumns({"p": share("count", "own_total"), "q": share("overall", "lang_total")})
    pairs = _pair_distances(present, sources)
    # A language has as many rows here as pairs of sources, each source few enough for one task.
    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(ranked).alias("rank"))
    above = present.filter("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr("p - q as value"))
    return pairs.unionByName(top_k_per_group(above, ["lang", "source"], [F.desc("value"), "item"], TOP_TERMS))


def document_source_divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The vocabulary audit of all documents."""
    return source_divergence(load(spark, sf_dir, "documents"))
