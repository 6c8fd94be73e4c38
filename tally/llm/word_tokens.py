"""Token pieces of documents for a tokenizer that works on one word at a time.

The tokenizer file describes a byte-level BPE that lower-cases words, splits
them from punctuation and drops white space. So a text's ids are those of its
words in a row, and each word is only tokenized once per Python worker.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer

from tally.llm.bpe import byte_symbols

#: Latin letters, perhaps with punctuation after them. Other words take the whole tokenizer's way.
PLAIN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([-.,;:!?*#$%&)]*)")
#: Words that a Python worker remembers, and the longest one it keeps.
CACHE_WORDS, CACHE_BYTES = 1_000_000, 48
#: Bytes of ids after which an output batch is sent.
BATCH_BYTES = 16_000_000


class WordTokens(dict):
    """Ids by word, as unsigned little-endian 32-bit numbers in a row; a full table starts anew."""

    def __init__(self, tokenizer_json: str) -> None:
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.symbols = dict(enumerate(byte_symbols()))

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        plain = PLAIN.fullmatch(text)
        if plain is None:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            packed = struct.pack(f"<{len(ids)}I", *ids)
        elif (lower := plain[1].lower()) != text:
            packed = self[lower.encode()] + (self[plain[2].encode()] if plain[2] else b"")
        else:
            ids = [t.id for t in self.model.tokenize(word.decode("latin-1").translate(self.symbols))]
            packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(word) <= CACHE_BYTES:
            if len(self) >= CACHE_WORDS:
                self.clear()
            self[word] = packed
        return packed

    def encode(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))


_WORDS: dict[int, WordTokens] = {}


def _words(shared) -> WordTokens:
    """One table per Python worker, so that it outlives a task."""
    if shared.value[0] not in _WORDS:
        _WORDS.clear()
        _WORDS[shared.value[0]] = WordTokens(shared.value[1])
    return _WORDS[shared.value[0]]


def token_pieces(
    docs: DataFrame, tokenizer, capacity: int, end: int, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Every document's ids and the id ``end``, cut every ``capacity`` tokens.

    ``tokenizer`` is what :func:`tally.llm.bpe.load_tokenizer` returns.
    Returns ``key``, ``piece`` (from 0), ``start`` (tokens before it),
    ``length`` and ``tokens``, the ids as unsigned little-endian 32-bit
    numbers. A null text counts as empty: one piece that holds ``end``. Texts
    are processed whole; each input row gives pieces of its own, repeated rows
    and rows without a key included.
    """
    source = docs.select(docs[key], docs[text].cast("binary").alias("text"))
    fields = [T.StructField(n, t, False) for n, t in (
        ("piece", T.IntegerType()), ("start", T.LongType()), ("length", T.LongType()), ("tokens", T.BinaryType()))]
    schema = T.StructType([source.schema[0], *fields])
    last, size = struct.pack("<I", end), 4 * capacity

    def batch_of(keys: pa.Array, at: list[int], starts: list[int], tokens: list[bytes]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([
            keys.take(pa.array(at, pa.int64())),
            pa.array([s // size for s in starts], pa.int32()),
            pa.array([s // 4 for s in starts], pa.int64()),
            pa.array([len(t) // 4 for t in tokens], pa.int64()),
            pa.array(tokens, pa.binary()),
        ], names=schema.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _words(tokenizer)
        for batch in batches:
            at, starts, tokens, waiting = [], [], [], 0
            for i, value in enumerate(batch.column(1)):
                ids = words.encode(value.as_py() or b"") + last
                for start in range(0, len(ids), size):
                    at.append(i)
                    starts.append(start)
                    tokens.append(ids[start : start + size])
                waiting += len(ids)
                if waiting >= BATCH_BYTES:
                    yield batch_of(batch.column(0), at, starts, tokens)
                    at, starts, tokens, waiting = [], [], [], 0
            if at:
                yield batch_of(batch.column(0), at, starts, tokens)

    return source.mapInArrow(run, schema)
