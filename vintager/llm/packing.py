"""Packing tokenized documents into training windows of several lengths.

Each task packs the documents of its own partition as they stream by, so nothing is
shuffled and memory is bounded by one buffer of tokens. Documents longer than the
longest window are cut into full windows first. What is left of each is routed to the
shortest tier that holds it; the longest pieces open windows of their tier, and gaps are
filled with the longest pieces of shorter tiers that fit. Only where none fits is a
piece cut, so every window but the last of a partition is exactly full.

Full windows are dealt to step groups of equal token counts, the longest first to the
emptiest group, so that each training step sees a like mix of window lengths.
"""

from __future__ import annotations

import base64
import heapq
import json
import os
from collections import defaultdict, deque
from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# How the vocabulary's tokenizer splits text into pieces before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
COLUMNS = ["start", "length", "ids", "doc_tokens", "sequence_id", "offset", "window", "step_group"]
SCHEMA = (
    "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, window int, step_group long"
)


class Piece(NamedTuple):
    """A run of one document's tokens."""

    doc: object
    start: int
    ids: np.ndarray
    doc_tokens: int


class Shelf:
    """Pieces by length; finds the longest one up to a limit without a search over pieces."""

    def __init__(self) -> None:
        self.by_length: dict[int, deque[Piece]] = defaultdict(deque)
        self.lengths = 0  # bit n is set if there is a piece of n tokens
        self.tokens = 0

    def put(self, piece: Piece) -> None:
        n = len(piece.ids)
        self.by_length[n].append(piece)
        self.lengths |= 1 << n
        self.tokens += n

    def longest(self, limit: int | None = None) -> int:
        """Length of the longest piece of at most ``limit`` tokens; 0 if there is none."""
        fits = self.lengths if limit is None else self.lengths & ((2 << limit) - 1)
        return max(fits.bit_length() - 1, 0)

    def take(self, length: int) -> Piece:
        found = self.by_length[length]
        piece = found.popleft()
        if not found:
            self.lengths &= ~(1 << length)
        self.tokens -= length
        return piece


def fill_window(shelf: Shelf, size: int) -> list[Piece]:
    """Take exactly ``size`` tokens off the shelf, which must hold as many."""
    window, gap = [], size
    while gap:
        if fits := shelf.longest(gap):
            window.append(shelf.take(fits))
        else:
            piece = shelf.take(shelf.longest())
            window.append(piece._replace(ids=piece.ids[:gap]))
            shelf.put(piece._replace(start=piece.start + gap, ids=piece.ids[gap:]))
        gap -= len(window[-1].ids)
    return window


def pack_shelf(shelf: Shelf, tiers: list[int]) -> Iterator[tuple[int, list[Piece]]]:
    """Full windows, longest pieces first, while the shelf can fill one of the longest tier."""
    while shelf.tokens >= tiers[-1]:
        longest = shelf.longest()
        size = next(t for t in tiers if t >= longest)
        yield size, fill_window(shelf, size)


def deal_steps(sizes: list[int], step_tokens: int) -> list[int]:
    """A step group for each window, with token counts as even as the windows allow."""
    groups = [(0, g) for g in range(-(-sum(sizes) // step_tokens))]
    dealt = [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        tokens, group = groups[0]
        heapq.heapreplace(groups, (tokens + sizes[i], group))
        dealt[i] = group
    return dealt


def added_tokens(tokenizer: str) -> dict[str, int]:
    """Tokens that stand for a whole string, such as ``<|endoftext|>``."""
    with open(tokenizer, encoding="utf-8") as file:
        return {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}


def read_vocabulary(path: str, added: dict[str, int]) -> tiktoken.Encoding:
    """The tokenizer of a file of base64 tokens and their ids, and of tokens added to them."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("packing", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)


class Coder:
    """Encodes texts with the fast reader of a vocabulary, or with the tokenizer itself where that gives up."""

    def __init__(self, vocabulary: str, tokenizer: str | None = None) -> None:
        self.tokenizer = tokenizer
        self.fast = read_vocabulary(vocabulary, added_tokens(tokenizer) if tokenizer else {})

    @cached_property
    def whole(self) -> Tokenizer:
        return Tokenizer.from_file(self.tokenizer)

    def encode(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # its pattern cannot match about a million white-space characters in a row
            if not self.tokenizer:
                raise
            return np.array(self.whole.encode(text, add_special_tokens=False).ids, dtype=np.uint32)


def pack_documents(
    docs: DataFrame,
    vocabulary: str,
    key: str = "doc_id",
    text: str = "text",
    tiers: tuple[int, ...] = (256, 512, 1024),
    end_id: int = 0,
    step_tokens: int = 65_536,
    buffer_tokens: int = 2_000_000,
) -> DataFrame:
    """Pack the tokens of all documents into windows; one row for each piece.

    A document is the ids of its whole text followed by ``end_id``; null texts count as
    empty. ``vocabulary`` is a driver-side file of byte-pair ranks, which Spark hands to the
    executors together with the tokenizer's JSON file of the same name, if there is one. That
    file's added tokens count wherever a text holds them, and texts with a million white-space
    characters in a row can only be encoded with it. Returns ``key`` and

    - ``start``, ``length``, ``ids``: the piece's place in its document and its ids as
      little-endian unsigned 32-bit integers; ``doc_tokens``: the document's length;
    - ``sequence_id``, ``offset``: its window and place there, without gaps from 0;
    - ``window``: the tier; ``step_group``: windows to train on in one step.

    Only the last window of a partition may be part empty. Repeated keys are packed as
    documents of their own, other columns are ignored, and an empty table gives no rows.
    ``docs`` should be read from files, so that a task that runs again sees the same rows.
    """
    tokenizer = os.path.splitext(vocabulary)[0] + ".json"
    files = [vocabulary, tokenizer] if os.path.exists(tokenizer) else [vocabulary]
    for file in files:
        docs.sparkSession.sparkContext.addFile(file)
    names, sizes = [os.path.basename(file) for file in files], sorted(tiers)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(*[SparkFiles.get(name) for name in names])
        shelf, full = Shelf(), []
        first = TaskContext.get().partitionId() << 33
        sequences = groups = first
        kind, held = pa.int64(), 0

        def packed(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal sequences, groups, full, held
            windows = full + list(pack_shelf(shelf, sizes))
            if last and shelf.tokens:
                windows.append((sizes[-1], fill_window(shelf, shelf.tokens)))
            full, held = [], 0
            steps = deal_steps([size for size, _ in windows], step_tokens)
            rows: list[tuple] = []
            for i, (size, pieces) in enumerate(windows):
                offset = 0
                for p in pieces:
                    n = len(p.ids)
                    rows.append(
                        (p.doc, p.start, n, p.ids.tobytes(), p.doc_tokens, sequences + i, offset, size, groups + steps[i])
                    )
                    offset += n
            sequences += len(windows)
            groups += max(steps, default=-1) + 1
            types = [kind, *[pa.int64()] * 2, pa.binary(), *[pa.int64()] * 3, pa.int32(), pa.int64()]
            for at in range(0, len(rows), 4096):
                columns = zip(*rows[at : at + 4096], strict=True)
                arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, names=[key, *COLUMNS])

        for batch in batches:
            kind = batch.schema.types[0]
            for doc, words in zip(batch.column(0), batch.column(1), strict=True):
                ids = np.append(coder.encode(words.as_py() or ""), end_id).astype("<u4")
                n, doc, at = len(ids), doc.as_py(), 0
                for at in range(0, n - sizes[-1] + 1, sizes[-1]):
                    full.append((sizes[-1], [Piece(doc, at, ids[at : at + sizes[-1]], n)]))
                if rest := n % sizes[-1]:
                    shelf.put(Piece(doc, n - rest, ids[n - rest :], n))
                held += n
                if held >= buffer_tokens:
                    yield from packed(last=False)
        yield from packed(last=True)

    rows = docs.select(key, F.col(text).cast("string"))
    return rows.mapInArrow(pack, f"`{key}` {docs.schema[key].dataType.simpleString()}, {SCHEMA}")
