import pytest

from cairn.plans import tweets as tw
from tests.oracle import check_against_sql

CASES = [
    (tw.value_shares, tw.VALUE_SHARES_SQL, ["sentiment"]),
    (tw.span_offsets, tw.SPAN_OFFSETS_SQL, ["text_id"]),
    (tw.span_jaccard, tw.SPAN_JACCARD_SQL, ["text_id"]),
    (tw.clean_text, tw.CLEAN_TEXT_SQL, ["text_id"]),
    (tw.space_punctuation, tw.SPACE_PUNCTUATION_SQL, ["text_id"]),
    (tw.top_terms, tw.TOP_TERMS_SQL, ["sentiment", "rank"]),
    (tw.exclusive_terms, tw.EXCLUSIVE_TERMS_SQL, ["sentiment", "rank"]),
    (tw.char_frequencies, tw.CHAR_FREQUENCIES_SQL, ["sentiment", "ch"]),
    (tw.token_ids, tw.TOKEN_IDS_SQL, ["text_id"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["odd", "small"])
def test_tweet_queries_match_sql(spark, request, job, sql, key, which):
    root = request.getfixturevalue(which)
    check_against_sql(job(spark, root), root, sql, key)


def test_clean_text_edge_cases(spark):
    # made-up posts for the test, covering every cleaning step
    rows = [
        ("a", "Check [this] out http://x.co/1 NOW!!"),
        ("b", "<b>bold</b> and www.site.org stuff"),
        ("c", "emoji \U0001F600 and ❤️ heart, r2d2 beep"),
        ("d", "   "),
    ]
    df = spark.createDataFrame(rows, "text_id string, text string").withColumn("selected_text", tw.F.lit(None).cast("string")).withColumn("sentiment", tw.F.lit("neutral"))
    got = {r.text_id: r.clean for r in tw.clean_text_of(df).collect()}
    assert got == {"a": "check out now", "b": "bold and stuff", "c": "emoji and heart beep", "d": ""}


def test_expand_abbreviations_replaces_whole_tokens(spark):
    # made-up posts for the test
    df = spark.createDataFrame([("a", "brb u rock"), ("b", "bus ur")], "text_id string, text string")
    got = {r.text_id: r.expanded for r in tw.expand_abbreviations_of(df).collect()}
    assert got == {"a": "be right back you rock", "b": "bus your"}
