"""URL lists, quotation links and source mixing on made-up rows."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tally.llm import quotations, raking, url_lists


def day(n):
    return datetime(2024, 1, n)


def test_captures_meet_the_entries_of_their_time(spark):
    changes = spark.createDataFrame(
        [("bad", "example.com", "block", day(5)), ("bad", "example.com", "remove", day(10)),
         ("bad", "example.com", "block", day(20)), ("good", "news.example.com", "allow", day(1)),
         ("bad", "news.example.com/spam", "block", day(1)), ("bad", "tie.org", "allow", day(1)),
         ("bad", "tie.org", "block", day(1)), ("bad", None, "block", day(1)), ("bad", "x.org", "block", None)],
        "list_name string, pattern string, action string, changed_at timestamp",
    )
    cases = [
        ("http://example.com/a", 4, True), ("http://example.com/a", 5, False), ("https://WWW.Example.com:8080/", 9, False),
        ("http://example.com", 10, True), ("http://example.com/x?q=1#f", 25, False), ("http://news.example.com/ok", 25, True),
        ("http://news.example.com/spam/1", 25, False), ("http://notexample.com/", 25, True), ("http://tie.org/", 3, False),
        ("http://x.org/", 3, True), (None, 3, True), ("", 3, True), ("no url", 3, True), ("http://example.com/a", 5, False),
    ]
    captures = spark.createDataFrame([(i, u, day(d), "old") for i, (u, d, _) in enumerate(cases)],
                                     "page_id long, url string, fetched_at timestamp, pattern string")
    got = {r.page_id: r.allowed for r in url_lists.judge(captures, changes).collect()}
    assert got == {i: allowed for i, (_, _, allowed) in enumerate(cases)}
    assert all(r.allowed for r in url_lists.judge(captures, changes.limit(0)).collect())
    assert url_lists.judge(captures.limit(0), changes).collect() == []


def test_case_counts_in_paths_only(spark):
    changes = spark.createDataFrame([("bad", "Example.com/Casino", "block", day(1))],
                                    "list_name string, pattern string, action string, changed_at timestamp")
    urls = ["http://EXAMPLE.com/Casino/1", "http://example.com/Casino", "http://example.com/casino", "http://example.com/"]
    captures = spark.createDataFrame([(u, day(2)) for u in urls], "url string, fetched_at timestamp")
    got = {r.url: r.allowed for r in url_lists.judge(captures, changes).collect()}
    assert got == dict(zip(urls, [False, False, True, True]))


def test_replies_find_the_messages_they_quote(spark):
    first = "Shall we meet at the old harbour on Friday?"
    second = "Friday is fine, but not before noon please."
    messages = [
        ("a", 1, "ann", first), ("b", 2, "bob", f"> {first}\n{second}"),
        ("c", 3, "cid", f"> > Shall we meet at the\n> > old harbour on FRIDAY?\n> {second}\nI will bring the boat then."),
        ("d", 4, "dan", "> nobody ever wrote these words\nWhat was that about?"), ("e", 5, "eve", None), ("f", 6, "fay", ""),
        ("g", 7, "gus", f"> {second}\n\n>> {first}\nSee you there at noon, both of you."), ("b", 2, "bob", f"> {first}\n{second}"),
        (None, 8, "hal", first),
    ]
    table = spark.createDataFrame(messages, "message_id string, sent_at long, author string, text string")
    rows = {r.message_id: r for r in quotations.conversations(table).collect()}
    assert {k: (r.conversation_id, r.parent_id, r.depth) for k, r in rows.items()} == {
        "a": ("a", None, 0), "b": ("a", "a", 1), "c": ("a", "b", 2), "d": ("d", None, 0), "e": ("e", None, 0),
        "f": ("f", None, 0), "g": ("a", "b", 2),
    }
    assert rows["b"].text == second and rows["c"].text == "I will bring the boat then." and rows["e"].text == ""
    assert quotations.conversations(table.limit(0)).collect() == []


def test_the_same_words_in_several_conversations(spark):
    # Made-up messages: every conversation has the same greeting and the same second answer.
    hello, fine, help_ = "Hello there, how are you today?", "I am fine, thank you very much.", "Could you help me with this?"
    rows = []
    for c in range(200):
        rows += [(f"{c}a", 10 * c, hello), (f"{c}b", 10 * c + 1, f"> {hello}\nI have question number {c} for you."),
                 (f"{c}c", 5000 + c, f"> > {hello}\n> I have question number {c} for you.\n{fine}"),
                 (f"{c}d", 9000 + c, f"> > I have question number {c} for you.\n> {fine}\n{help_}")]
    table = spark.createDataFrame(rows, "message_id string, sent_at long, text string").withColumn("author", F.lit("x"))
    got = {(r.message_id, r.conversation_id, r.depth) for r in quotations.conversations(table).collect()}
    assert got == {(f"{c}{m}", f"{c}a", i) for c in range(200) for i, m in enumerate("abcd")}


def test_replies_that_quote_a_part(spark):
    # Made-up messages.
    long = "The boat leaves at nine. Please bring warm clothes and\nsome food for the day.\n\nnote on parking near the harbour\nOK?"
    rows = [
        ("a", 1, long), ("line", 2, "> note on parking near the harbour\nThanks, good to know."),
        ("sentence", 3, "> Please bring warm clothes and some\n> food for the day.\nI will."),
        ("paragraph", 4, "> The boat leaves at nine. Please bring warm clothes and some food for the day.\nFine."),
        ("short", 5, "> I will.\nGreat!"), ("deeper", 6, "> > note on parking near the harbour\n> Thanks, good to know.\nSure."),
        ("other", 7, "OK?"), ("piece", 8, "> > Please bring warm clothes and some food for the day.\n> I will.\nMe too."),
    ]
    table = spark.createDataFrame(rows, "message_id string, sent_at long, text string").withColumn("author", F.lit("x"))
    assert {r.message_id: r.parent_id for r in quotations.conversations(table).collect()} == {
        "a": None, "line": "a", "sentence": "a", "paragraph": "a", "short": "sentence", "deeper": "line", "other": None,
        "piece": "sentence",
    }


def test_replies_that_quote_only_deeper_levels(spark):
    # Made-up messages.
    rows = [("a", 1, "The boat leaves at nine tomorrow."), ("b", 2, "> > The boat leaves at nine tomorrow.\nI will be there."),
            ("c", 3, ">>> The boat leaves at nine tomorrow.\n>> I will be there.\nMe too.")]
    table = spark.createDataFrame(rows, "message_id string, sent_at long, text string").withColumn("author", F.lit("x"))
    assert {r.message_id: r.parent_id for r in quotations.conversations(table).collect()} == {"a": None, "b": "a", "c": "b"}


def test_depth_of_a_long_chain(spark):
    said = lambda i: f"message number {i} says something of its own"
    rows = [(f"m{i}", i, (f"> {said(i - 1)}\n" if i else "") + said(i)) for i in range(40)]
    table = spark.createDataFrame(rows, "message_id string, sent_at long, text string").withColumn("author", F.lit("x"))
    got = quotations.conversations(table).collect()
    assert {(r.message_id, r.conversation_id, r.depth) for r in got} == {(f"m{i}", "m0", i) for i in range(40)}


def test_mix_reaches_target_shares(spark):
    docs = spark.range(40_000).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("text "), F.col("id").cast("string")).alias("text"),
        F.when(F.col("id") % 3 > 0, "big").otherwise(F.when(F.col("id") % 5 > 0, "mid")).alias("source"),
        F.when(F.col("id") % 7 > 1, "en").otherwise("de").alias("lang"), F.lit(9).alias("weight"),
    )
    shares = spark.createDataFrame([("big", 0.4), ("mid", 0.4), (None, 0.2)], "source string, share double")
    mixed = raking.mix(docs, targets={"source": shares})
    weight = F.sum(raking.token_weight(F.col("text")))
    total = mixed.agg(weight).first()[0]
    got = {r.source: r.w / total for r in mixed.groupBy("source").agg(weight.alias("w")).collect()}
    assert got == {"big": pytest.approx(0.4, abs=0.02), "mid": pytest.approx(0.4, abs=0.02), None: pytest.approx(0.2, abs=0.02)}
    assert mixed.agg(F.sum(raking.token_weight(F.col("text")) * F.col("weight"))).first()[0] == pytest.approx(
        docs.agg(weight).first()[0], rel=0.03
    )


def test_a_stray_source_does_not_shrink_the_mix(spark):
    docs = spark.range(40_000).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("some words of text "), F.col("id").cast("string")).alias("text"),
        F.when(F.col("id") == 5, "stray").when(F.col("id") % 4 > 0, "big").otherwise("mid").alias("source"),
        F.when(F.col("id") % 7 > 1, "en").otherwise("de").alias("lang"),
    )
    weight = F.sum(raking.token_weight(F.col("text")))
    mixed = raking.mix(docs)
    share = lambda rows, by: {r[0]: r.w for r in rows.groupBy(by).agg(weight.alias("w")).collect()}
    have, got = share(docs, "source"), share(mixed, "source")
    total = sum(got.values())
    assert total == pytest.approx(0.7 * sum(have.values()), rel=0.02)
    assert got["stray"] == have["stray"]
    assert got["mid"] / got["big"] == pytest.approx((have["mid"] / have["big"]) ** raking.TEMPER, rel=0.05)
    langs, kept = share(docs, "lang"), share(mixed, "lang")
    assert kept["de"] / kept["en"] == pytest.approx((langs["de"] / langs["en"]) ** raking.TEMPER, rel=0.05)


def test_mix_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, None, None), (1, None, None, None), (2, "", "a", "en")],
                                 "doc_id long, text string, source string, lang string")
    assert raking.mix(docs).count() <= 3
    assert raking.mix(docs.limit(0)).collect() == []
