import itertools
import random

import pytest

import corpus_pipeline
from tally.llm.components import components
from tally.llm.jaccard_join import near_duplicates
from tally.llm.staging import Stage


def plain_components(docs, width, percent):
    sets = {}
    for i, text in docs:
        words = (text or "").encode().lower().split()
        n = min(width, len(words))
        sets[i] = {tuple(words[k : k + n]) for k in range(len(words) - n + 1)} if words else set()
    top = {i: i for i in sets}

    def find(i):
        while top[i] != i:
            i = top[i]
        return i

    for a, b in itertools.combinations(sorted(sets), 2):
        x, y = sets[a], sets[b]
        if x and y and 100 * len(x & y) >= percent * len(x | y):
            low, high = sorted((find(a), find(b)))
            top[high] = low
    return {i: (len(sets[i]), find(i)) for i in sets}


@pytest.mark.parametrize("width,percent", [(3, 90), (5, 80)])
def test_components_match_all_pairs(spark, width, percent):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    shared = " ".join(rng.choices(words, k=30))
    texts = [None, "", " \n", "one", "One", "one two", "ONE  two\n", "Ä ä", "ä ä"]
    for size in (12, 60, 150, 400):
        base = rng.choices(words, k=size)
        texts += [" ".join(base)] * 5
        for _ in range(25):  # near copies on both sides of the threshold
            copy = base[:]
            for _ in range(rng.randrange(1, 2 + size // 25)):
                copy[rng.randrange(size)] = rng.choice(words)
            texts.append(" ".join(copy))
    texts += [shared + " " + " ".join(rng.choices(words, k=40)) for _ in range(40)]
    docs = list(enumerate(texts))
    rng.shuffle(docs)
    table = spark.createDataFrame([(i, t, 0, "x") for i, t in docs], "doc_id long, text string, n long, component_id string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(table, width, percent).collect()}
    assert got == plain_components(docs, width, percent)


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(7, "a b c d e f"), (7, "a b c d e f"), (None, "x y z"), (3, "A b c d e f")], "doc_id long, text string")
    rows = sorted(((r.doc_id or 0, r.component_id) for r in near_duplicates(docs).collect()), key=str)
    assert rows == [(0, None), (3, 3), (7, 3), (7, 3)]
    assert near_duplicates(docs.limit(0)).collect() == []


def test_components_follow_long_chains(spark):
    rng = random.Random(1)
    names = rng.sample(range(10**9), 60)
    edges = spark.createDataFrame(list(zip(names, names[1:40])) + [(names[50], names[51])], "a long, b long")
    got = {r.node: r.label for r in components(edges, Stage(spark, "test"), "chain").collect()}
    assert got == dict.fromkeys(names[:40], min(names[:40])) | dict.fromkeys(names[50:52], min(names[50:52]))


def test_one_document_stays_of_every_group(spark):
    # Made-up documents with missing and repeated ids.
    base = [f"w{i}" for i in range(60)]
    near = [" ".join(base[:-1] + [f"end{i}"]) for i in range(4)]
    other = [" ".join(f"v{i}" for i in range(30)) + end for end in (" x", " y")]
    rows = [(None, near[0]), (None, near[1]), (None, other[0]), (None, other[1]), (4, "a b c d e f g"), (4, "a b c d e f g"),
            (5, "p " + near[0].replace("w", "u")), (5, "q " + near[0].replace("w", "u")), (9, near[2]), (8, near[3])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.distinct_documents(spark, docs, "").collect()
    assert sorted(r.doc_id or 0 for r in kept) == [0, 4, 5, 8]
