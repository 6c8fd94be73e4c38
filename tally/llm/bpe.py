"""Byte-level BPE encoding and decoding with a public tokenizer file.

A word's symbols form a doubly linked list. A heap holds every adjacent pair
that has a merge rank; the lowest rank (leftmost on ties) is merged first, and
entries whose pair has changed meanwhile are skipped. Decoding concatenates
the vocabulary strings of the ids.

Defined cases: a null text is encoded like an empty one (no ids, decoded as
the empty string); texts are processed whole, whatever their length; every
input row gives one output row, repeated rows included; the output columns
replace input columns of the same names.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: How byte-level BPE splits a text into words before merging: ``L`` letters, ``N`` digits, ``S`` white space.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?[L]+| ?[N]+| ?[^SLN]+|[S]+(?![^S])|[S]+"
CLASSES = {"L": r"\p{L}", "N": r"\p{N}", "S": r"\s"}


def _word_pattern(member: Callable[[str], str]) -> str:
    return re.sub("[LNS]", lambda m: member(CLASSES[m[0]]), PATTERN)


def _ranges(member: str) -> str:
    """The characters below U+10000 of a Unicode class, spelled out for the standard library."""
    basic = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x10000)]))
    return "".join([rf"\u{ord(run[0]):04x}-\u{ord(run[-1]):04x}" for run in regex.findall(member + "+", basic)])


#: The same split for all texts, and a faster one for texts without characters from U+10000 on.
WORDS = regex.compile(_word_pattern(lambda member: member))
BASIC_WORDS = re.compile(_word_pattern(_ranges))
BEYOND_BASIC = re.compile("[\U00010000-\U0010ffff]")
#: Encoded words that a Python worker remembers, and the longest one it keeps.
CACHE_WORDS, CACHE_CHARS = 400_000, 48
#: Ids after which an output batch is sent, to bound a worker's memory.
BATCH_IDS = 2_000_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte value in the vocabulary."""
    printable = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    shifted = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(shifted)) for b in range(256)]


def words(text: str) -> list[str]:
    basic = text.isascii() or not BEYOND_BASIC.search(text)
    return (BASIC_WORDS if basic else WORDS).findall(text)


class WordIds(dict):
    """Ids by word, merged on first use; long words aren't kept, and a full table starts anew."""

    def __init__(self, merge: Callable[[str], tuple[int, ...]]) -> None:
        super().__init__()
        self.merge = merge

    def __missing__(self, word: str) -> tuple[int, ...]:
        ids = self.merge(word)
        if len(word) <= CACHE_CHARS:
            if len(self) >= CACHE_WORDS:
                self.clear()
            self[word] = ids
        return ids


class Codec:
    """Merge ranks and vocabulary of one tokenizer file."""

    def __init__(self, tokenizer_json: str) -> None:
        spec = json.loads(tokenizer_json)
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        ids, symbols = spec["model"]["vocab"], byte_symbols()
        # A pair of ids is one number, so that looking up its rank builds no strings.
        self.ranks = {ids[a] << 32 | ids[b]: rank for rank, (a, b) in enumerate(merges)}
        self.merged = [ids[a + b] for a, b in merges]
        self.of_byte = [ids[s] for s in symbols]
        of_symbol = {s: b for b, s in enumerate(symbols)}
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes = {i: bytes(of_symbol[c] for c in s) for s, i in ids.items() if s not in self.added}
        self.bytes |= {i: s.encode() for s, i in self.added.items()}
        names = sorted(self.added, key=len, reverse=True)
        self.special = regex.compile("(" + "|".join(map(regex.escape, names)) + ")") if names else None
        self.cache = WordIds(self.merge)

    def merge(self, word: str) -> tuple[int, ...]:
        """Ids of one word. A queue entry holds a pair's rank and, in its low 32 bits, its place."""
        part = [self.of_byte[b] for b in word.encode()]
        size, rank_of = len(part), self.ranks.get
        heap = [r << 32 | i for i in range(size - 1) if (r := rank_of(part[i] << 32 | part[i + 1])) is not None]
        if not heap:
            return tuple(part)
        heapq.heapify(heap)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        while heap:
            entry = heapq.heappop(heap)
            rank, i = entry >> 32, entry & 0xFFFFFFFF
            j = after[i]
            if j >= size or part[i] < 0 or rank_of(part[i] << 32 | part[j]) != rank:
                continue  # the pair has changed since it was queued
            part[i] = new = self.merged[rank]
            part[j] = -1
            after[i] = k = after[j]
            if k < size:
                before[k] = i
                if (r := rank_of(new << 32 | part[k])) is not None:
                    heapq.heappush(heap, r << 32 | i)
            if (h := before[i]) >= 0 and (r := rank_of(part[h] << 32 | new)) is not None:
                heapq.heappush(heap, r << 32 | h)
        return tuple([i for i in part if i >= 0])

    def encode(self, text: str) -> list[int]:
        out: list[int] = []
        for piece in self.special.split(text) if self.special else [text]:
            if piece in self.added:
                out.append(self.added[piece])
            else:
                out += chain.from_iterable(map(self.cache.__getitem__, words(piece)))
        return out

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")


_CODECS: dict[int, Codec] = {}


def _codec(shared) -> Codec:
    """One codec per Python worker, so its word cache outlives a task."""
    if shared.value[0] not in _CODECS:
        _CODECS.clear()
        _CODECS[shared.value[0]] = Codec(shared.value[1])
    return _CODECS[shared.value[0]]


def load_tokenizer(spark: SparkSession, path: str):
    """Broadcast the tokenizer file at the local ``path`` (its size is fixed, about 1.5 MB)."""
    with open(path, encoding="utf-8") as file:
        text = file.read()
    return spark.sparkContext.broadcast((hash(text), text))


def _extended(df: DataFrame, fields: list[T.StructField]) -> tuple[DataFrame, T.StructType]:
    kept = df.drop(*[f.name for f in fields])
    return kept, T.StructType([*kept.schema.fields, *fields])


def encode(
    docs: DataFrame, tokenizer, text: str = "text", ids: str = "token_ids", decoded: str | None = None
) -> DataFrame:
    """Add the token ids of ``text`` as ``ids``; with ``decoded``, also the text they decode to."""
    fields = [T.StructField(ids, T.ArrayType(T.IntegerType(), False), False)]
    fields += [T.StructField(decoded, T.StringType(), False)] if decoded else []
    source = docs.withColumn("__bpe_text", docs[text])
    kept, schema = _extended(source, fields)
    names = [c for c in kept.columns if c != "__bpe_text"]
    schema = T.StructType([f for f in schema.fields if f.name != "__bpe_text"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(tokenizer)
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("__bpe_text"))
            rows = batch.select(names)
            start, sizes, values, back, waiting = 0, [0], [], [], 0
            for i in range(len(texts)):
                found = codec.encode(texts[i].as_py() or "")
                values.append(np.array(found, np.int32))
                sizes.append(sizes[-1] + len(found))
                if decoded:
                    back.append(codec.decode(found))
                waiting += len(found)
                if waiting >= BATCH_IDS or i == len(texts) - 1:
                    lists = pa.ListArray.from_arrays(np.array(sizes, np.int32), np.concatenate(values))
                    columns = [*rows.slice(start, len(values)).columns, lists]
                    columns += [pa.array(back, pa.string())] if decoded else []
                    yield pa.RecordBatch.from_arrays(columns, names=schema.names)
                    start, sizes, values, back, waiting = i + 1, [0], [], [], 0

    return kept.mapInArrow(run, schema)


def decode(tokens: DataFrame, tokenizer, ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """Add the text that ``ids`` stand for; null ids give the empty string."""
    source = tokens.withColumn("__bpe_ids", tokens[ids])
    kept, schema = _extended(source, [T.StructField(decoded, T.StringType(), False)])
    names = [c for c in kept.columns if c != "__bpe_ids"]
    schema = T.StructType([f for f in schema.fields if f.name != "__bpe_ids"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(tokenizer)
        for batch in batches:
            lists = batch.column(batch.schema.get_field_index("__bpe_ids"))
            texts = pa.array([codec.decode(x.as_py() or []) for x in lists], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.select(names).columns, texts], names=schema.names)

    return kept.mapInArrow(run, schema)
