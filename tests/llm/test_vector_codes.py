import random
from collections import defaultdict

from tally.llm import vector_codes


def brute_force(rows, parts, entries, rounds):
    """Compares every part with every entry, in plain Python."""
    rows = sorted((r for r in rows if r[1] is not None and None not in r[1]), key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    width = len(rows[0][1]) // parts
    cut = lambda v: [v[i * width : (i + 1) * width] for i in range(parts)]
    books = [[cut(v)[p] for _, v in rows[:entries]] for p in range(parts)]

    def nearest(book, x):
        return min((sum((a - b) ** 2 for a, b in zip(x, e)), i) for i, e in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            groups = defaultdict(list)
            for _, v in rows:
                groups[nearest(books[p], cut(v)[p])[1]].append(cut(v)[p])
            books[p] = [[sum(c) // len(c) for c in zip(*groups[i])] if i in groups else e for i, e in enumerate(books[p])]
    found = [[nearest(books[p], cut(v)[p]) for p in range(parts)] for _, v in rows]
    return [(r[0], bytes(i for _, i in f), sum(d for d, _ in f)) for r, f in zip(rows, found)], books


def test_codes_and_codebooks_equal_a_full_comparison(spark):
    rng = random.Random(8)
    rows = [(i, [rng.choice([-300, 0, 250]) + rng.randrange(-40, 40) for _ in range(8)]) for i in range(400)]
    rows += [(500 + i, rows[7][1]) for i in range(60)] + [(3, rows[3][1]), (None, rows[5][1]), (900, [0] * 8), (901, [5] * 8)]
    odd = [(-5, None), (-4, [None] * 8)]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, vector array<long>, code string").repartition(5)
    for entries in (50, 256):
        coded, books = vector_codes.compress(table, parts=4, entries=entries, rounds=3)
        want, want_books = brute_force(rows, 4, entries, 3)
        got = [(r.vec_id, bytes(r.code), r.error) for r in coded.collect()]
        key = lambda r: (r[0] is None, r[0] or 0, r[1:])
        assert [b.tolist() for b in books] == want_books
        assert sorted(got, key=key) == sorted(want, key=key)


def test_few_rows_other_lengths_and_empty_table(spark):
    table = spark.createDataFrame([(1, [1, 2]), (2, [3, -4]), (3, [1])], "vec_id long, vector array<long>")
    coded, books = vector_codes.compress(table, parts=2)
    assert sorted((r.vec_id, bytes(r.code), r.error) for r in coded.collect()) == [(1, b"\0\0", 0), (2, b"\1\1", 0)]
    assert [b.tolist() for b in books] == [[[1], [3]], [[2], [-4]]]
    coded, books = vector_codes.compress(table.limit(0))
    assert coded.collect() == [] and all(len(b) == 0 for b in books)
