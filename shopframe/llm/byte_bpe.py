"""Byte-level BPE encoding and decoding with a published rank file.

A text is split by a pattern, and each distinct piece is encoded once: its
UTF-8 bytes are folded by merging, again and again, the adjacent pair whose
joined bytes have the lowest rank.  Decoding looks every id up in the same
table and concatenates the binary pieces.

The rank table has as many entries as the vocabulary and is the only thing
sent to every executor.  Encoded words are remembered per Python worker, up
to a fixed number of bytes, so memory does not grow with the corpus.

Defined results: a null or empty text has no ids and decodes to empty bytes;
special tokens in a text are ordinary text.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
import uuid
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.llm.corpus import read_corpus

# The split pattern published with the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# Memory of each Python worker for encoded words, and for pieces of other texts.
WORD_BYTES = 180_000_000
PIECE_BYTES = 60_000_000
# What an entry takes besides its characters and ids.
ENTRY_BYTES = 170
LONG_PIECE = 64
BLANK_RUN = re.compile(r" \s")


def load_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Token bytes to rank, from lines of base64 token and rank."""
    lines = spark.read.text(path).collect()
    return {base64.b64decode(token): int(rank) for token, rank in (r.value.split() for r in lines)}


def merge_short(piece: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """Merge the lowest-ranked pair, leftmost first, until no pair has a rank.

    Parts are kept as the places where they meet.
    """
    get, none, meet = ranks.get, len(ranks), list(range(len(piece) + 1))
    pairs = [get(piece[i:i + 2], none) for i in range(len(piece) - 1)]
    while pairs and (least := min(pairs)) < none:
        i = pairs.index(least)
        del meet[i + 1], pairs[i]
        if i:
            pairs[i - 1] = get(piece[meet[i - 1]:meet[i + 1]], none)
        if i < len(pairs):
            pairs[i] = get(piece[meet[i]:meet[i + 2]], none)
    return [piece[a:b] for a, b in zip(meet, meet[1:])]


def merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """The same merges from a queue of pairs, for pieces of any length.

    Parts are kept by start; ``ends`` tells where each ends and ``before``
    where the part on its left starts.  A queued pair that has changed since
    is passed over.
    """
    size = len(piece)
    ends, before = list(range(1, size + 1)), list(range(-1, size - 1))
    queue: list[tuple[int, int, int]] = []

    def offer(start: int) -> None:
        if start >= 0 and ends[start] < size:
            end = ends[ends[start]]
            rank = ranks.get(piece[start:end])
            if rank is not None:
                heapq.heappush(queue, (rank, start, end))

    for i in range(size - 1):
        offer(i)
    while queue:
        _, start, end = heapq.heappop(queue)
        middle = ends[start]
        if middle in (0, size) or ends[middle] != end:
            continue
        ends[start], ends[middle] = end, 0
        if end < size:
            before[end] = start
        offer(start)
        offer(before[start])
    out, at = [], 0
    while at < size:
        out.append(piece[at:ends[at]])
        at = ends[at]
    return out


class Remembered(dict):
    """Values computed when first asked for, within a bounded number of bytes.

    When the newest values fill their share, they become the older half, and
    of the former older half only what is asked for again lives on.  So
    frequent words stay while rare ones come and go.
    """

    def __init__(self, compute: Callable[[str], bytes], most_bytes: int):
        super().__init__()
        self.compute, self.most, self.held, self.older = compute, most_bytes // 2, 0, {}

    def __missing__(self, key: str) -> bytes:
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        if self.held > self.most:
            self.older, self.held = self.copy(), 0
            self.clear()
        self.held += len(key) + len(value) + ENTRY_BYTES
        self[key] = value
        return value


class Encoder:
    """Encodes texts to packed 32-bit ids, each distinct word once while it is remembered.

    The pattern always cuts before a space that a visible character follows,
    so a text without other runs of blanks is a list of words, each encoded
    with the space before it.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str):
        self.ranks, self.split = ranks, regex.compile(pattern).findall
        self.packed = {token: rank.to_bytes(4, "little") for token, rank in ranks.items()}
        self.pieces = Remembered(self.encode_piece, PIECE_BYTES)
        self.words = Remembered(self.encode_word, WORD_BYTES)

    def encode_piece(self, piece: str) -> bytes:
        raw = piece.encode("utf-8")
        if raw in self.packed:
            return self.packed[raw]
        merge = merge_short if len(raw) <= LONG_PIECE else merge_long
        return b"".join([self.packed[token] for token in merge(raw, self.ranks)])

    def encode_word(self, word: str) -> bytes:
        pieces = self.split(" " + word)
        # A word of one piece is remembered as a word only.
        return self.encode_piece(pieces[0]) if len(pieces) == 1 else b"".join(map(self.pieces.__getitem__, pieces))

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if BLANK_RUN.search(text):
            return b"".join(map(self.pieces.__getitem__, self.split(text)))
        first, *words = text.split(" ")
        return b"".join(map(self.pieces.__getitem__, self.split(first))) + b"".join(map(self.words.__getitem__, words))


_encoders: dict[str, Encoder] = {}


def _encoder(call: str, ranks: Broadcast, pattern: str) -> Encoder:
    """The encoder that one call of ``encode`` keeps in this Python worker, over all its tasks."""
    if call not in _encoders:
        _encoders.clear()
        _encoders[call] = Encoder(ranks.value, pattern)
    return _encoders[call]


def encode(docs: DataFrame, rank_file: str, pattern: str = PATTERN, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the token ids of ``text`` as an array column."""
    shared = docs.sparkSession.sparkContext.broadcast(load_ranks(docs.sparkSession, rank_file))
    call = uuid.uuid4().hex

    def encoded(texts: pa.Array) -> pa.Array:
        encoder = _encoder(call, shared, pattern)
        rows = [encoder.encode(t.as_py()) for t in texts]
        offsets = np.concatenate([[0], np.cumsum([len(r) // 4 for r in rows])]).astype("int32")
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(rows), dtype="<i4")))

    return docs.withColumn(ids, F.arrow_udf(encoded, "array<int>")(docs[text]))


def decode(docs: DataFrame, rank_file: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add the bytes that an array of token ids stands for; a null array gives null."""
    ranks = load_ranks(docs.sparkSession, rank_file)
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    shared = docs.sparkSession.sparkContext.broadcast(tokens)

    def joined(rows: pa.Array) -> pa.Array:
        # Looked-up pieces lie end to end in one buffer; a row is a stretch of it.
        pieces = pa.array(shared.value, pa.large_binary()).take(rows.flatten())
        ends = np.concatenate([[0], np.cumsum(pa.compute.binary_length(pieces).to_numpy())])
        sizes = np.asarray(pa.compute.list_value_length(rows).fill_null(0))
        bounds = ends[np.concatenate([[0], np.cumsum(sizes)])].astype("int64")
        data = pieces.buffers()[2] or pa.py_buffer(b"")
        joined = pa.Array.from_buffers(pa.large_binary(), len(rows), [None, pa.py_buffer(bounds), data])
        return pa.compute.if_else(rows.is_valid(), joined, None).cast(pa.binary())

    return docs.withColumn(decoded, F.arrow_udf(joined, "binary")(docs[ids]))


def default_rank_file() -> str:
    """The multilingual rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def _listed(ids: Column) -> Column:
    return F.array_join(ids.cast("array<string>"), ",")


def tokenize_documents(spark: SparkSession, data_dir: str, rank_file: str | None = None) -> DataFrame:
    """Encode every document, decode the ids again, and report both as digests."""
    rank_file = rank_file or default_rank_file()
    docs = encode(read_corpus(spark, data_dir, "documents", "doc_id", "text"), rank_file)
    return decode(docs, rank_file).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(_listed(F.col("ids")), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
