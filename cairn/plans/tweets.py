"""Short posts with sentiment: span labels, cleaning, term statistics, token ids.

Term statistics aggregate (group, term) pairs with map-side combining; the
top-k per sentiment uses the salted two-pass ranking so that a large
vocabulary never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.functions import text as tx
from cairn.operators.windows import dense_codes, top_k_per_group, total_of
from cairn.sources import load

MAX_TOKENS = 32

# Common chat abbreviations and their full forms (a small, general-purpose list).
ABBREVIATIONS = {
    "afaik": "as far as i know",
    "afk": "away from keyboard",
    "asap": "as soon as possible",
    "atm": "at the moment",
    "b4": "before",
    "bc": "because",
    "brb": "be right back",
    "btw": "by the way",
    "cya": "see you",
    "dm": "direct message",
    "fyi": "for your information",
    "gr8": "great",
    "idk": "i do not know",
    "imho": "in my humble opinion",
    "imo": "in my opinion",
    "irl": "in real life",
    "jk": "just kidding",
    "l8r": "later",
    "lmk": "let me know",
    "lol": "laughing out loud",
    "nvm": "never mind",
    "omg": "oh my god",
    "pls": "please",
    "plz": "please",
    "ppl": "people",
    "rn": "right now",
    "smh": "shaking my head",
    "tbh": "to be honest",
    "thx": "thanks",
    "tmrw": "tomorrow",
    "ttyl": "talk to you later",
    "u": "you",
    "ur": "your",
    "w/": "with",
    "w/o": "without",
    "wtf": "what the heck",
    "ya": "you",
    "yr": "year",
}


def labelled(tweets: DataFrame) -> DataFrame:
    return tweets.filter(F.col("text").isNotNull() & F.col("selected_text").isNotNull())


# ----------------------------------------------------------------- operators


def value_shares_of(tweets: DataFrame) -> DataFrame:
    counts = tweets.groupBy("sentiment").agg(F.count(F.lit(1)).alias("posts"))
    # one row per sentiment value: a bounded vocabulary
    return counts.select("sentiment", "posts", (F.col("posts") / total_of(F.col("posts"))).alias("share"))


def span_offsets_of(tweets: DataFrame) -> DataFrame:
    pos = F.instr(F.col("text"), F.col("selected_text"))
    found = pos > 0
    return labelled(tweets).select(
        "text_id",
        F.when(found, pos - 1).otherwise(-1).cast("int").alias("start"),
        F.when(found, pos - 1 + F.length("selected_text")).otherwise(-1).cast("int").alias("end"),
    )


def span_jaccard_of(tweets: DataFrame) -> DataFrame:
    a, b = tx.lower_tokens(F.col("text")), tx.lower_tokens(F.col("selected_text"))
    return labelled(tweets).select(
        "text_id",
        tx.token_jaccard(a, b).alias("jaccard"),
        F.size(a).alias("words_text"),
        F.size(b).alias("words_span"),
        (F.size(a) - F.size(b)).alias("word_gap"),
    )


def clean_text_of(tweets: DataFrame) -> DataFrame:
    return tweets.filter(F.col("text").isNotNull()).select("text_id", tx.clean_post(F.col("text")).alias("clean"))


def space_punctuation_of(tweets: DataFrame) -> DataFrame:
    return tweets.filter(F.col("text").isNotNull()).select("text_id", tx.space_punctuation(F.col("text")).alias("spaced"))


def _term_counts(tweets: DataFrame, column: str) -> DataFrame:
    terms = tweets.select("sentiment", F.explode(tx.lower_tokens(F.col(column))).alias("term"))
    return terms.groupBy("sentiment", "term").agg(F.count(F.lit(1)).alias("count"))


def top_terms_of(tweets: DataFrame, k: int = 20) -> DataFrame:
    counts = _term_counts(labelled(tweets), "selected_text")
    ranked = top_k_per_group(counts, ["sentiment"], [F.col("count").desc(), F.col("term")], k)
    return ranked.select("sentiment", F.col("rank").cast("int").alias("rank"), "term", "count")


def exclusive_terms_of(tweets: DataFrame, k: int = 10) -> DataFrame:
    counts = _term_counts(tweets.filter(F.col("text").isNotNull()), "text")
    owners = counts.groupBy("term").agg(F.count(F.lit(1)).alias("groups"))
    exclusive = counts.join(owners.filter(F.col("groups") == 1).select("term"), "term")
    ranked = top_k_per_group(exclusive, ["sentiment"], [F.col("count").desc(), F.col("term")], k)
    return ranked.select("sentiment", F.col("rank").cast("int").alias("rank"), "term", "count")


def char_frequencies_of(tweets: DataFrame) -> DataFrame:
    chars = tweets.filter(F.col("text").isNotNull()).select("sentiment", F.explode(tx.code_points(F.col("text"))).alias("ch"))
    counts = chars.groupBy("sentiment", "ch").agg(F.count(F.lit(1)).alias("count"))
    totals = counts.groupBy("sentiment").agg(F.sum("count").alias("total"))
    return counts.join(totals, "sentiment").select("sentiment", "ch", "count", (F.col("count") / F.col("total")).alias("share"))


def expand_abbreviations_of(tweets: DataFrame, table: dict[str, str] | None = None) -> DataFrame:
    table = table or ABBREVIATIONS
    lookup = F.create_map(*[x for k, v in table.items() for x in (F.lit(k), F.lit(v))])
    tokens = tx.whitespace_tokens(F.col("text"))
    expanded = F.transform(tokens, lambda t: F.coalesce(lookup[F.lower(t)], t))
    return tweets.filter(F.col("text").isNotNull()).select(
        "text_id", F.array_join(expanded, " ").alias("expanded")
    )


def token_ids_of(tweets: DataFrame, max_len: int = MAX_TOKENS) -> DataFrame:
    posts = tweets.filter(F.col("text").isNotNull()).select("text_id", tx.lower_tokens(F.col("text")).alias("tokens"))
    vocab = posts.select(F.explode("tokens").alias("token")).groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    ids = dense_codes(vocab, [], [F.col("n").desc(), F.col("token")], "code").select(
        "token", (F.col("code") + 1).cast("int").alias("tid")
    )
    positions = posts.select("text_id", F.posexplode("tokens").alias("pos", "token"))
    coded = positions.join(ids, "token").groupBy("text_id").agg(
        F.sort_array(F.collect_list(F.struct("pos", "tid"))).alias("seq")
    )
    joined = posts.select("text_id").join(coded, "text_id", "left")
    seq = F.coalesce(F.transform("seq", lambda s: s["tid"]), F.array().cast("array<int>"))
    n = F.size(seq)
    tail = F.when(n > max_len, F.slice(seq, n - max_len + 1, max_len)).otherwise(seq)
    pad = F.array_repeat(F.lit(0), F.greatest(F.lit(max_len) - F.size(tail), F.lit(0)))
    ids_col = F.concat(pad, tail)
    return joined.select(
        "text_id",
        ids_col.alias("ids"),
        F.transform(ids_col, lambda x: F.when(x > 0, 1).otherwise(0)).alias("mask"),
    )


def top_bigrams_of(tweets: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` commonest pairs of neighbouring words of two or more word characters."""
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"([\p{L}\p{N}_]{2,})"), F.lit(1))
    posts = tweets.filter(F.col("text").isNotNull()).select(words.alias("w"))
    # the last word has no follower, which makes its pair null
    pairs = F.zip_with("w", F.slice("w", 2, F.size("w")), lambda a, b: F.concat(a, F.lit(" "), b))
    counts = posts.select(F.explode(pairs).alias("bigram")).filter("bigram is not null").groupBy("bigram").agg(F.count(F.lit(1)).alias("count"))
    ranked = top_k_per_group(counts, [], [F.col("count").desc(), F.col("bigram")], k)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "bigram", "count")


# ---------------------------------------------------------------------- jobs


def _tweets(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "tweets")


def value_shares(spark: SparkSession, root: str) -> DataFrame:
    """Share of posts per sentiment."""
    return value_shares_of(_tweets(spark, root))


def span_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Character offsets of the labelled span inside each post."""
    return span_offsets_of(_tweets(spark, root))


def span_jaccard(spark: SparkSession, root: str) -> DataFrame:
    """Word-set Jaccard between each post and its labelled span."""
    return span_jaccard_of(_tweets(spark, root))


def clean_text(spark: SparkSession, root: str) -> DataFrame:
    """Normalised post text."""
    return clean_text_of(_tweets(spark, root))


def space_punctuation(spark: SparkSession, root: str) -> DataFrame:
    """Posts with every punctuation mark made its own token."""
    return space_punctuation_of(_tweets(spark, root))


def top_terms(spark: SparkSession, root: str) -> DataFrame:
    """The twenty commonest words of labelled spans per sentiment."""
    return top_terms_of(_tweets(spark, root))


def exclusive_terms(spark: SparkSession, root: str) -> DataFrame:
    """Words used by one sentiment only, ten commonest per sentiment."""
    return exclusive_terms_of(_tweets(spark, root))


def char_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Character counts and shares per sentiment."""
    return char_frequencies_of(_tweets(spark, root))


def expand_abbreviations(spark: SparkSession, root: str) -> DataFrame:
    """Posts with chat abbreviations replaced by their full forms."""
    return expand_abbreviations_of(_tweets(spark, root))


def token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Frequency-ranked token ids per post, cut and front-padded to 32 with a mask."""
    return token_ids_of(_tweets(spark, root))


def top_bigrams(spark: SparkSession, root: str) -> DataFrame:
    """The ten commonest pairs of neighbouring words in all posts."""
    return top_bigrams_of(_tweets(spark, root))


# ------------------------------------------------------------ reference SQL

TOP_BIGRAMS_SQL = """
WITH p AS (SELECT regexp_extract_all(lower(text), '[\\p{L}\\p{N}_]{2,}') AS w FROM tweets WHERE text IS NOT NULL),
b AS (SELECT unnest(list_transform(range(1, len(w)), lambda i: w[i] || ' ' || w[i + 1])) AS bigram FROM p),
c AS (SELECT bigram, count(*) AS count FROM b GROUP BY 1),
r AS (SELECT row_number() OVER (ORDER BY count DESC, bigram) AS rank, bigram, count FROM c)
SELECT rank::INTEGER AS rank, bigram, count FROM r WHERE rank <= 10
"""

_TOKENS = "list_filter(string_split_regex(lower({c}), '\\s+'), lambda t: t <> '')"

VALUE_SHARES_SQL = """
SELECT sentiment, count(*) AS posts, count(*) / sum(count(*)) OVER () AS share FROM tweets GROUP BY 1
"""

SPAN_OFFSETS_SQL = """
SELECT text_id,
  CASE WHEN instr(text, selected_text) > 0 THEN instr(text, selected_text) - 1 ELSE -1 END::INTEGER AS start,
  CASE WHEN instr(text, selected_text) > 0 THEN instr(text, selected_text) - 1 + length(selected_text) ELSE -1 END::INTEGER
    AS "end"
FROM tweets WHERE text IS NOT NULL AND selected_text IS NOT NULL
"""

SPAN_JACCARD_SQL = f"""
WITH t AS (SELECT text_id, {_TOKENS.format(c='text')} AS a, {_TOKENS.format(c='selected_text')} AS b
           FROM tweets WHERE text IS NOT NULL AND selected_text IS NOT NULL)
SELECT text_id,
  CASE WHEN len(list_distinct(list_concat(a, b))) = 0 THEN 0.5
       ELSE len(list_intersect(list_distinct(a), list_distinct(b))) / len(list_distinct(list_concat(a, b))) END
    AS jaccard,
  len(a)::INTEGER AS words_text, len(b)::INTEGER AS words_span, (len(a) - len(b))::INTEGER AS word_gap
FROM t
"""

CLEAN_TEXT_SQL = r"""
SELECT text_id,
  trim(regexp_replace(
    regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
      lower(text), '\[.*?\]', '', 'gs'),
      '(^|\s)(?:https?://|www\.)\S*', '\1', 'g'),
      '<.*?>', '', 'gs'),
      '[!-/:-@\[-`{-~]', '', 'g'),
      '[\x{10000}-\x{10FFFF}\x{2600}-\x{27BF}\x{FE0F}]', '', 'g'),
      '\S*\d\S*', '', 'g'),
    '\s+', ' ', 'g')) AS clean
FROM tweets WHERE text IS NOT NULL
"""

SPACE_PUNCTUATION_SQL = r"""
SELECT text_id, trim(regexp_replace(regexp_replace(text, '([!-/:-@\[-`{-~])', ' \1 ', 'g'), '\s+', ' ', 'g')) AS spaced
FROM tweets WHERE text IS NOT NULL
"""

TOP_TERMS_SQL = f"""
WITH t AS (SELECT sentiment, unnest({_TOKENS.format(c='selected_text')}) AS term
           FROM tweets WHERE text IS NOT NULL AND selected_text IS NOT NULL),
c AS (SELECT sentiment, term, count(*) AS count FROM t GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY sentiment ORDER BY count DESC, term) AS rank FROM c)
SELECT sentiment, rank::INTEGER AS rank, term, count FROM r WHERE rank <= 20
"""

EXCLUSIVE_TERMS_SQL = f"""
WITH t AS (SELECT sentiment, unnest({_TOKENS.format(c='text')}) AS term FROM tweets WHERE text IS NOT NULL),
c AS (SELECT sentiment, term, count(*) AS count FROM t GROUP BY 1, 2),
x AS (SELECT * FROM c WHERE term IN (SELECT term FROM c GROUP BY term HAVING count(*) = 1)),
r AS (SELECT *, row_number() OVER (PARTITION BY sentiment ORDER BY count DESC, term) AS rank FROM x)
SELECT sentiment, rank::INTEGER AS rank, term, count FROM r WHERE rank <= 10
"""

CHAR_FREQUENCIES_SQL = """
WITH t AS (SELECT sentiment, unnest(regexp_extract_all(text, '(?s).')) AS ch FROM tweets WHERE text IS NOT NULL),
c AS (SELECT sentiment, ch, count(*) AS count FROM t GROUP BY 1, 2)
SELECT sentiment, ch, count, count / sum(count) OVER (PARTITION BY sentiment) AS share FROM c
"""

TOKEN_IDS_SQL = f"""
WITH p AS (SELECT text_id, {_TOKENS.format(c='text')} AS tokens FROM tweets WHERE text IS NOT NULL),
u AS (SELECT text_id, unnest(tokens) AS token, unnest(generate_series(1, len(tokens))) AS pos FROM p),
c AS (SELECT token, row_number() OVER (ORDER BY count(*) DESC, token) AS tid FROM u GROUP BY token),
s AS (SELECT u.text_id, list(c.tid::INTEGER ORDER BY u.pos) AS seq FROM u JOIN c USING (token) GROUP BY 1),
t AS (SELECT p.text_id, coalesce(s.seq, []::INTEGER[]) AS seq FROM p LEFT JOIN s USING (text_id)),
w AS (SELECT text_id, CASE WHEN len(seq) > 32 THEN seq[len(seq) - 31:] ELSE seq END AS tail FROM t)
SELECT text_id,
  list_concat(list_transform(range(32 - len(tail)), lambda x: 0), tail)::INTEGER[] AS ids,
  list_concat(list_transform(range(32 - len(tail)), lambda x: 0), list_transform(tail, lambda x: 1))::INTEGER[] AS mask
FROM w
"""
