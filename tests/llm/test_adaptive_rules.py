import collections
import re

from pyspark.sql import functions as F

from tally.llm.adaptive_rules import adaptive_quality, measured

WORD = r"[^\x20\x09-\x0D]+"


def plain_measures(text):
    text = text or ""
    words = re.findall(WORD, text)
    windows = list(zip(words, words[1:], words[2:]))
    counts, inside = collections.Counter(windows), set()
    for i, w in enumerate(windows):
        if counts[w] > 1:
            inside |= {i, i + 1, i + 2}
    lines = [x for x in text.split("\n") if re.search(WORD, x)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)), len(inside),
    )


def test_measures_match_a_plain_count(spark):
    texts = [
        None, "", "\n \t\n", "one", "a b", "a b c", "a b c a b c", "x x x x x", "é # | ü\x0b<b>\n\n# |\n# |",
        "a b c d a b c e a b", "w " * 3000, " ".join(str(i % 700) for i in range(5000)), "nb sp a b",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in measured(docs).select("text", "measures.*").collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_measures(r.text)


def test_outliers_of_a_group_go_and_odd_rows_have_a_verdict(spark):
    plain = [(i, " ".join(f"word{(i * 37 + k) % 911}" for k in range(120)), "en", "a", "?") for i in range(60)]
    odd = [
        (100, plain[0][1].replace(" ", "%$# "), "en", "a", "?"), (101, None, None, None, None), (102, "", "en", "a", "?"),
        (103, "same words here " * 60, "en", "a", "?"), (104, plain[1][1], None, None, None), (0, *plain[0][1:]),
    ]
    docs = spark.createDataFrame(plain + odd, "doc_id long, text string, lang string, source string, kept string")
    rows = adaptive_quality(measured(docs)).collect()
    assert len(rows) == len(plain) + len(odd)
    assert {r.doc_id for r in rows if not r.kept} == {100, 101, 102, 103}
    assert adaptive_quality(measured(docs.where(F.lit(False)))).collect() == []
