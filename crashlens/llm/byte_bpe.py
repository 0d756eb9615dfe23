"""Byte-level BPE encoding and decoding of whole texts.

Texts are cut into pieces before pairs are merged: contractions, runs of
letters, digits or other signs with one leading space, and white space. Here
an automaton finds the cuts instead of a regular expression. Each character's
class stands for a function from state to state; such functions compose
associatively, so the state before every character of a batch comes from a
blocked prefix scan over small lookup tables, in array operations.

Pieces then go through pair merging once each: a cache remembers their ids.
Token ends are kept beside the ids, which lets decoding place all bytes at
once and maps any token back to its span of the text.
"""

from __future__ import annotations

import base64
import heapq
import os
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.llm.arrays import pieces, text_bytes
from crashlens.sources import table_path

RANKS_FILE = "byte_bpe_50k.tiktoken"

#: Pieces one task's cache holds before it starts afresh.
CACHED_PIECES = 400_000

#: Beyond this many bytes a piece is merged through a heap.
SHORT_PIECE = 40

#: Unicode's White_Space property.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

# Character classes. A white-space character is "last" when a character that
# is not white space follows; an apostrophe opens a short contraction before
# s, t, m, d and a long one before re, ve, ll.
SPACE, BLANK, LETTER, NUMBER, OTHER, LAST_SPACE, LAST_BLANK, SHORT, LONG, BREAK = range(10)

# States: nothing open; in a run of letters, numbers, other signs or white
# space; after a space that the next run takes in; one or two letters of a
# contraction to come.
NONE, IN_LETTERS, IN_NUMBERS, IN_OTHERS, IN_BLANKS, AFTER_SPACE, ONE_MORE, TWO_MORE = range(8)


def _automaton() -> tuple[np.ndarray, np.ndarray]:
    """Next state, and whether the character begins a piece, by class and state."""
    step = np.zeros((10, 8), dtype=np.uint8)
    begins = np.ones((10, 8), dtype=bool)
    for kind, run in ((LETTER, IN_LETTERS), (NUMBER, IN_NUMBERS), (OTHER, IN_OTHERS)):
        step[kind] = run
        begins[kind, [run, AFTER_SPACE]] = False
    step[LETTER, [ONE_MORE, TWO_MORE]] = NONE, ONE_MORE
    begins[LETTER, [ONE_MORE, TWO_MORE]] = False
    for kind in (SPACE, BLANK):
        step[kind] = IN_BLANKS
        begins[kind, IN_BLANKS] = False
    step[LAST_SPACE], step[LAST_BLANK], step[BREAK] = AFTER_SPACE, NONE, NONE
    for kind, opened in ((SHORT, ONE_MORE), (LONG, TWO_MORE)):
        step[kind] = opened
        step[kind, [IN_OTHERS, AFTER_SPACE]] = IN_OTHERS
        begins[kind, [IN_OTHERS, AFTER_SPACE]] = False
    return step, begins


@cache
def _compositions() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All functions that sequences of classes amount to.

    Returns each class's function, the table of compositions, the state that
    each function leads to from each state, and ``begins``.
    """
    step, begins = _automaton()
    functions = list(dict.fromkeys(tuple(int(x) for x in f) for f in step))
    known = {f: i for i, f in enumerate(functions)}
    i = 0
    while i < len(functions):
        for g in step:
            both = tuple(int(g[x]) for x in functions[i])
            if both not in known:
                known[both] = len(functions)
                functions.append(both)
        i += 1
    after = np.array(functions, dtype=np.uint8)
    table = np.array([[known[tuple(int(g[x]) for x in f)] for g in functions] for f in functions], dtype=np.uint16)
    own = np.array([known[tuple(int(x) for x in f)] for f in step], dtype=np.uint16)
    return own, table, after, begins


def _scan(functions: np.ndarray, table: np.ndarray, width: int = 128) -> np.ndarray:
    """Inclusive prefix compositions: within blocks, then over the blocks."""
    n = len(functions)
    if n <= width:
        out = functions.copy()
        for i in range(1, n):
            out[i] = table[out[i - 1], out[i]]
        return out
    blocks = -(-n // width)
    grid = np.zeros((blocks, width), dtype=np.uint16)
    grid.reshape(-1)[:n] = functions
    grid = np.ascontiguousarray(grid.T)
    flat, size = table.reshape(-1), np.uint32(len(table))
    for i in range(1, width):
        grid[i] = flat[grid[i - 1] * size + grid[i]]
    before = _scan(grid[-1], table, width)[:-1]
    grid[:, 1:] = flat[before * size + grid[:, 1:]]
    return grid.T.reshape(-1)[:n]


@cache
def _classes() -> np.ndarray:
    """Class of every code point, by general category."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.array([kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)], dtype=np.uint8)
    table[WHITE_SPACE] = BLANK
    table[0x20] = SPACE
    return table


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the pieces of each text begin, and each text's offsets in that list."""
    rows = len(offsets) - 1
    # one break between texts, so that no piece crosses from one to the next
    joined = np.full(len(data) + rows, 0xFF, dtype=np.uint8)
    inside = np.ones(len(joined), dtype=bool)
    inside[offsets[1:] + np.arange(rows)] = False
    joined[inside] = data
    at = np.flatnonzero((joined & 0xC0) != 0x80)
    lead = joined[at]
    code = lead.astype(np.uint32)
    wide = np.flatnonzero((lead >= 0xC0) & (lead < 0xFF))
    if len(wide):
        first, extra = lead[wide], 1 + (lead[wide] >= 0xE0) + (lead[wide] >= 0xF0)
        value = first & (0x3F >> extra).astype(np.uint8)
        value = value.astype(np.uint32)
        for i in (1, 2, 3):
            more = extra >= i
            value[more] = value[more] << 6 | joined[np.minimum(at[wide[more]] + i, len(joined) - 1)] & 0x3F
        code[wide] = np.minimum(value, 0x10FFFF)
    kinds = _classes()[code]
    kinds[lead == 0xFF] = BREAK
    solid = (kinds >= LETTER) & (kinds != BREAK)
    ahead = np.append(solid[1:], False)
    kinds[(kinds == SPACE) & ahead] = LAST_SPACE
    kinds[(kinds == BLANK) & ahead] = LAST_BLANK
    quotes = np.flatnonzero(lead == 0x27)
    if len(quotes):
        padded = np.append(lead, np.array([0xFF, 0xFF], np.uint8))
        one, two = padded[quotes + 1], padded[quotes + 2]
        kinds[quotes[np.isin(one, np.frombuffer(b"stmd", np.uint8))]] = SHORT
        pairs = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
        kinds[quotes[pairs]] = LONG
    own, table, after, begins = _compositions()
    states = after[_scan(own[kinds], table), NONE]
    before = np.append(np.uint8(NONE), states[:-1])
    starts = at[begins[kinds, before] & (kinds != BREAK)]
    rows_before = np.cumsum(~inside)[starts] if rows else np.zeros(0, np.int64)
    starts = starts - rows_before
    return starts, np.searchsorted(starts, offsets)


class PairMerger(dict):
    """Ids of pieces, by merging the adjacent pair of lowest rank until none is left.

    A dictionary that works out what it lacks: looking up a piece gives its
    ids as little-endian unsigned 32-bit integers.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks

    def __missing__(self, piece: bytes) -> bytes:
        whole = self.ranks.get(piece)
        if whole is not None:
            ids = [whole]
        else:
            ids = self.merge_short(piece) if len(piece) <= SHORT_PIECE else self.merge_long(piece)
        found = np.array(ids, dtype="<u4").tobytes()
        if len(piece) <= 4 * SHORT_PIECE:
            if len(self) >= CACHED_PIECES:
                self.clear()
            self[piece] = found
        return found

    def merge_short(self, piece: bytes) -> list[int]:
        rank, none = self.ranks.get, len(self.ranks)
        ends = list(range(len(piece) + 1))
        pairs = [rank(piece[i : i + 2], none) for i in range(len(piece) - 1)]
        while pairs:
            low = min(pairs)
            if low == none:
                break
            i = pairs.index(low)
            del ends[i + 1], pairs[i]
            if i < len(pairs):
                pairs[i] = rank(piece[ends[i] : ends[i + 2]], none)
            if i:
                pairs[i - 1] = rank(piece[ends[i - 1] : ends[i + 1]], none)
        return [self.ranks[piece[a:b]] for a, b in zip(ends[:-1], ends[1:], strict=True)]

    def merge_long(self, piece: bytes) -> list[int]:
        rank, n = self.ranks.get, len(piece)
        after, prior = list(range(1, n + 2)), list(range(-1, n))
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := rank(piece[i : i + 2])) is not None]
        heapq.heapify(heap)
        alive = bytearray(b"\1") * (n + 1)
        while heap:
            _, i, end = heapq.heappop(heap)
            middle = after[i]
            if not alive[i] or middle >= n or after[middle] != end:
                continue
            alive[middle] = 0
            after[i], prior[end] = end, i
            for a in (i, prior[i]):
                if a >= 0 and after[a] < n:
                    b = after[after[a]]
                    if (r := rank(piece[a:b])) is not None:
                        heapq.heappush(heap, (r, a, b))
        out, i = [], 0
        while i < n:
            out.append(self.ranks[piece[i : after[i]]])
            i = after[i]
        return out


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks: per line the token in base64 and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


@cache
def _merger(content: bytes) -> PairMerger:
    return PairMerger(read_ranks(content))


@cache
def _vocabulary(content: bytes) -> tuple[np.ndarray, np.ndarray]:
    tokens = [t for t, _ in sorted(read_ranks(content).items(), key=lambda x: x[1])]
    return np.frombuffer(b"".join(tokens), np.uint8), np.cumsum([0, *map(len, tokens)])


def encode_batch(batch: pa.RecordBatch, text: str, content: bytes) -> list[pa.Array]:
    """Token count, ids and token ends of each row."""
    data, offsets = text_bytes(batch.column(text))
    starts, parts = piece_starts(data, offsets)
    raw, merge = data.tobytes(), _merger(content)
    cuts = [*starts.tolist(), len(raw)]
    coded = [merge[raw[a:b]] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    ids = np.frombuffer(b"".join(coded), "<u4")
    sizes = np.fromiter(map(len, coded), np.int64, len(coded)) // 4
    tokens = np.append(0, np.cumsum(sizes))[parts]
    _, places = _vocabulary(content)
    ends = np.cumsum(np.diff(places)[ids])
    ends = (ends - np.repeat(offsets[:-1], np.diff(tokens))).astype("<u4")
    bounds = pa.py_buffer((tokens * 4).astype(np.int32))
    blobs = [pa.Array.from_buffers(pa.binary(), len(batch), [None, bounds, pa.py_buffer(x)]) for x in (ids, ends)]
    return [pa.array(np.diff(tokens)), *blobs]


def _ranks_content(spark: SparkSession, ranks_path: str | None) -> bytes:
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    with open(path, "rb") as f:
        return f.read()


def encode(docs: DataFrame, text_column: str = "text", ranks_path: str | None = None) -> DataFrame:
    """Add ``n_tokens``, ``token_ids`` and ``token_ends`` to each row.

    Ids and ends (in bytes of the text) are binary, little-endian unsigned
    32-bit integers. A null or empty text has no tokens. All other columns
    stay, except that a column with one of these three names is replaced.
    ``ranks_path`` names a file of token ranks on the driver's disk; without
    it, the 50k byte-level file in the folder ``TOKENIZER_DIR`` is used.
    """
    added = ["n_tokens", "token_ids", "token_ends"]
    docs = docs.drop(*(c for c in added if c != text_column))
    shared = docs.sparkSession.sparkContext.broadcast(_ranks_content(docs.sparkSession, ranks_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, text_column):
                columns = [part.column(i) for i in range(part.num_columns)]
                yield pa.RecordBatch.from_arrays([*columns, *encode_batch(part, text_column, shared.value)], [*part.schema.names, *added])

    kinds = (T.LongType(), T.BinaryType(), T.BinaryType())
    return docs.mapInArrow(run, T.StructType([*docs.schema, *map(T.StructField, added, kinds)]))


def decode(encoded: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Add ``decoded`` (binary), the bytes that ``token_ids`` stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast(_ranks_content(encoded.sparkSession, ranks_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "token_ids"):
                data, bounds = text_bytes(part.column("token_ids"))
                ids = np.frombuffer(data.tobytes(), "<u4")
                letters, places = _vocabulary(shared.value)
                sizes = np.diff(places)[ids]
                ends = np.append(0, np.cumsum(sizes))
                shift = np.repeat(places[ids] - ends[:-1], sizes)
                out = letters[shift + np.arange(len(shift))]
                cuts = pa.py_buffer(ends[bounds // 4].astype(np.int32))
                blob = pa.Array.from_buffers(pa.binary(), len(part), [None, cuts, pa.py_buffer(out)])
                yield pa.RecordBatch.from_arrays([*part.columns, blob], [*part.schema.names, "decoded"])

    encoded = encoded.drop("decoded")
    return encoded.mapInArrow(run, T.StructType([*encoded.schema, T.StructField("decoded", T.BinaryType())]))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids, and of the ids decoded again."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    coded = encode(docs).select("doc_id", "n_tokens", "token_ids")
    return decode(coded).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
