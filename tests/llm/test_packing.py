import os
import random
import struct
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from tally.llm import bpe, packing, word_tokens
from tally.llm.bin_completion import best_fit, bins, fewest, pack

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def fewest_by_trying_all(items, capacity):
    best = [len(items)]

    def place(i, rooms):
        if len(rooms) >= best[0]:
            return
        if i == len(items):
            best[0] = len(rooms)
            return
        for room in set(rooms):
            if room >= items[i]:
                rest = list(rooms)
                rest.remove(room)
                place(i + 1, [*rest, room - items[i]])
        place(i + 1, [*rooms, capacity - items[i]])

    place(0, [])
    return best[0]


def test_plans_need_the_fewest_bins():
    rng, better = random.Random(1), 0
    for _ in range(1500):
        capacity = rng.choice([10, 20, 37])
        sizes = lambda: rng.randint(1, capacity) if rng.random() < 0.3 else rng.randint(capacity // 5, capacity // 2 + 1)
        items = sorted((sizes() for _ in range(rng.randint(0, 11))), reverse=True)
        plan, used = pack(Counter(items), capacity), Counter()
        for filling, times in plan:
            assert times > 0 and sum(length * n for length, n in filling) <= capacity
            for length, n in filling:
                used[length] += n * times
        least = fewest_by_trying_all(items, capacity)
        assert used == Counter(items) and bins(plan) == least >= fewest(Counter(items), capacity)
        better += bins(best_fit(Counter(items), capacity)) > least
    assert better  # best fit alone would not do


def test_large_counts_stay_close_to_the_bound():
    rng = random.Random(2)
    counts = {min(4096, int(rng.lognormvariate(6, 1)) + 1): rng.randrange(1, 10**6) for _ in range(2000)}
    assert bins(pack(counts, 4096)) <= 1.001 * fewest(counts, 4096)


def test_pieces_fill_sequences_without_gaps(spark):
    rng = random.Random(3)
    lengths = [rng.choice([1, 7, 7, 7, 7, 30, 55, 64, 99, 100]) for _ in range(3000)]
    rows = [(i, i % 3, n, "x") for i, n in enumerate(lengths)] + [(None, None, 7, "y"), (5, 0, 7, "z"), (5, 0, 7, "z")]
    odd = [(1, 1, None, "null"), (2, 1, 0, "none"), (3, 1, 101, "long")]
    pieces = spark.createDataFrame(rows + odd, "doc_id long, piece int, length long, offset string").repartition(7)
    got = packing.pack_pieces(pieces, 100).collect()
    assert Counter((r.doc_id, r.piece, r.length) for r in got) == Counter(r[:3] for r in rows + odd)
    assert {r.length for r in got if r.sequence_id is None} == {None, 0, 101}
    sequences = defaultdict(list)
    for r in got:
        if r.sequence_id is not None:
            sequences[r.sequence_id].append((r.offset, r.length))
    for placed in sequences.values():
        ends = 0
        for offset, length in sorted(placed):
            assert offset == ends
            ends += length
        assert ends <= 100
    assert len(sequences) == fewest(Counter(r[2] for r in rows), 100)
    assert packing.pack_pieces(pieces.limit(0), 100).collect() == []


@pytest.mark.skipif(not os.path.isfile(FILE), reason="needs a tokenizer file")
def test_pieces_hold_the_ids_of_the_tokenizers_library(spark):
    rng = random.Random(4)
    pool = [chr(c) for c in [*range(0, 0x250), 0x300, 0x301, 0x85, 0xA0, 0x2003, 0x3A3, 0x4E2D, 0x1F600, 0xAC00]]
    pool += ["<|endoftext|>", " ", "'s", "\n", "Word, ", "übel!? ", "ΟΔΟΣ ", "it's. "] * 20
    texts = [None, "", " ", "a" * 20_000, "Some words. " * 4_000, "same", "same"]
    texts += ["".join(rng.choice(pool) for _ in range(rng.randrange(60))) for _ in range(2000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = word_tokens.token_pieces(docs, bpe.load_tokenizer(spark, FILE), 512, 1).orderBy("doc_id", "piece").collect()
    found = defaultdict(list)
    for r in rows:
        ids = struct.unpack(f"<{len(r.tokens) // 4}I", r.tokens)
        assert (r.start, r.length) == (len(found[r.doc_id]), len(ids)) and r.start == 512 * r.piece and 0 < r.length <= 512
        found[r.doc_id] += ids
    library = Tokenizer.from_file(FILE)
    for i, text in enumerate(texts):
        assert found[i] == [*library.encode(text or "", add_special_tokens=False).ids, 1]
    assert word_tokens.token_pieces(docs.limit(0), bpe.load_tokenizer(spark, FILE), 512, 1).collect() == []
