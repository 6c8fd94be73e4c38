import os
import random

import pytest
from tokenizers import Tokenizer

from tally.llm import bpe

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
pytestmark = pytest.mark.skipif(not os.path.isfile(FILE), reason="needs a tokenizer file")


def odd_texts():
    rng = random.Random(3)
    pool = [chr(c) for c in [*range(0, 0x250), 0x85, 0xA0, 0x2003, 0x3000, 0x4E2D, 0x1F600, 0x200B]] + ["<|endoftext|>", " ", "'s", "\n"] * 20
    return ["".join(rng.choice(pool) for _ in range(rng.randrange(60))) for _ in range(400)]


def test_ids_and_round_trip_equal_the_reference_library(spark):
    texts = [None, "", " ", "a" * 50_000, "word " * 20_000, *odd_texts(), "same", "same"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, token_ids string")
    got = {r.doc_id: r for r in bpe.encode(docs, bpe.load_tokenizer(spark, FILE), decoded="decoded").collect()}
    library = Tokenizer.from_file(FILE)
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        want = library.encode(text or "", add_special_tokens=False).ids
        assert got[i].token_ids == want
        assert got[i].decoded == library.decode(want, skip_special_tokens=False) == (text or "")


def test_decode_alone_and_empty_table(spark):
    tokenizer = bpe.load_tokenizer(spark, FILE)
    docs = spark.createDataFrame([(1, "Hello there"), (2, None)], "doc_id long, text string")
    back = bpe.decode(bpe.encode(docs, tokenizer).drop("text"), tokenizer).collect()
    assert {r.doc_id: r.decoded for r in back} == {1: "Hello there", 2: ""}
    assert bpe.encode(docs.limit(0), tokenizer).collect() == []
