from collections import Counter
from itertools import permutations

from tally.llm import filter_audit

WORD = "abcdefghij"


def brute_force(docs, labels):
    """Applies the filters one after another to lists of documents, for every order."""
    def fails(doc):
        i, text, _ = doc
        text = text or ""
        words = [w for w in text.replace("\t", " ").replace("\n", " ").split(" ") if w]
        out = set()
        out |= {"A"} if len(words) < 50 else set()
        out |= {"B"} if 100 * len(set(words)) < 65 * len(words) else set()
        out |= {"C"} if 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text) else set()
        out |= {"D"} if any(c in text for c in "#$%&*|") else set()
        earlier = [j for j, t, _ in docs if i is not None and j is not None and j < i and (t or "") == text]
        return out | ({"E"} if earlier else set())

    good = {i for i, q, _ in labels if q == 1 and i is not None}
    toxic = {i for i, _, t in labels if t == 1 and i is not None}
    failed = [(d, fails(d)) for d in docs]
    rows, everywhere = {}, Counter()
    for part in {d[2] or "" for d in docs}:
        own = [x for x in failed if (x[0][2] or "") == part]
        for order in permutations("ABCDE"):
            left = own
            for step, letter in enumerate(order, 1):
                gone = [x for x in left if letter in x[1]]
                left = [x for x in left if letter not in x[1]]
                everywhere[part, letter] += len(gone)
                rows[part, "".join(order), step] = [
                    len(left), len(gone), sum(letter in f for _, f in own) - len(gone),
                    sum(f == {letter} for _, f in own),
                    sum(d[0] in good for d, _ in gone), sum(d[0] in toxic for d, _ in gone),
                ]
    return {(*key, *row, everywhere[key[0], key[1][key[2] - 1]]) for key, row in rows.items()}


def test_every_order_equals_filtering_step_by_step(spark):
    long = " ".join(WORD[i % 10] + str(i) for i in range(60))
    texts = [None, "", long, long, long + " #", "x " * 60, "X " * 60, "Ab c", long.upper(), long, "x\ty\nz " * 20, "é" * 30, long + " # "]
    docs = [(i, t, ["web", None, "books"][i % 3]) for i, t in enumerate(texts * 2)]
    docs += [(None, long, "web"), (None, None, None), (3, long, "web"), (3, long, "web")]
    labels = [(i, i % 2, (i + 1) % 3 % 2) for i in range(20)] + [(4, 1, None), (None, 1, 1), (99, 1, 1)]
    table = spark.createDataFrame([(*d, 7) for d in docs], "doc_id long, text string, source string, part int")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = filter_audit.audit_filters(table, marks).collect()
    assert {tuple(r) for r in got} == brute_force(docs, labels)
    assert len(got) == 3 * 120 * 5


def test_orders_differ_by_one_exchange_and_empty_table(spark):
    for n in range(1, 6):
        order, seen = list(range(n)), set()
        seen.add(tuple(order))
        for place in filter_audit.exchanges(n):
            order[place], order[place + 1] = order[place + 1], order[place]
            seen.add(tuple(order))
        assert len(seen) == len(filter_audit.exchanges(n)) + 1 == len(list(permutations(range(n))))
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(docs, labels).collect() == []
