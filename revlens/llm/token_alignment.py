"""Alignment of two tokenizers' tokens: where both end a token, and which ones end together."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding

from revlens.llm.byte_bpe import SPLIT_PATTERN

_BYTES_AT_ONCE, _ROWS = 1 << 18, 256
#: Bytes of a packed token: its id, and one bit that says whether it is the last of its group.
_WIDTH = 3


def byte_of_character() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary.

    Bytes that are printable in Latin-1 stand for themselves; the others, in
    order, are written as the characters from U+0100 on.
    """
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}


class TokenizerPair:
    """A byte-level tokenizer (a) and a piece tokenizer (b), with the bytes of all their tokens."""

    def __init__(self, byte_definition: str, piece_model: bytes):
        definition = json.loads(byte_definition)
        special = {token["content"] for token in definition["added_tokens"]}  # in a text they are ordinary text
        vocabulary = {token: i for token, i in definition["model"]["vocab"].items() if token not in special}
        merged = [vocabulary["".join(pair.split(" ") if isinstance(pair, str) else pair)] for pair in definition["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError("the byte-level vocabulary is not in the order of its merges")
        characters = byte_of_character()
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.a_bytes[i] = bytes(map(characters.__getitem__, token))
        self.a = Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks={token: i for i, token in enumerate(self.a_bytes) if token}, special_tokens={})
        self.b = SentencePieceProcessor(model_proto=piece_model)
        self.b_bytes = [self._piece_bytes(self.b.id_to_piece(i)) for i in range(self.b.get_piece_size())]
        self.a_lengths, self.b_lengths = (np.array([len(x) for x in tokens]) for tokens in (self.a_bytes, self.b_bytes))

    @staticmethod
    def _piece_bytes(piece: str) -> bytes:
        byte = re.fullmatch("<0x([0-9A-F]{2})>", piece)
        return bytes.fromhex(byte[1]) if byte else piece.replace("▁", " ").encode()

    def encode(self, texts: list[str]) -> list[tuple[list[int], list[int]]]:
        """Both tokenizers' ids of a space and each text; none where the tokens do not spell it out."""
        spaced = [f" {text}" for text in texts]
        a = [self.a.encode_ordinary(text) for text in spaced]
        b = self.b.encode(texts, num_threads=1)
        found = []
        for text, own, other in zip(spaced, a, b):
            whole = text.encode()
            same = len(whole) > 1 and b"".join(map(self.b_bytes.__getitem__, other)) == whole  # bytes never change in a
            found.append((own, other) if same else ([], []))
        return found


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut two rising lists with the same last entry after every entry that both hold.

    Returns how many entries of each lie before each cut.  As long as tokens
    match one to one, entries are equal at a constant shift between the lists:
    such a stretch is jumped over in steps that double while they hold and
    halve once they do not.  Where it ends, the shorter side moves on until
    both meet again, which sets the new shift.
    """
    a_bytes, b_bytes = a.astype("<i4").tobytes(), b.astype("<i4").tobytes()
    a_ends, b_ends = memoryview(a_bytes).cast("i"), memoryview(b_bytes).cast("i")
    i = j = 0
    stretches: list[tuple[int, int, int]] = []  # where a stretch of cuts starts on both sides, and its length
    while i < len(a):
        start, shift, step = i, j - i, 32
        left, right, end = 4 * i, 4 * j, len(a_bytes)
        while left + step <= end and a_bytes[left:left + step] == b_bytes[right:right + step]:
            left, right, step = left + step, right + step, 2 * step
        while step > 4:
            step //= 2
            if left + step <= end and a_bytes[left:left + step] == b_bytes[right:right + step]:
                left, right = left + step, right + step
        i = left // 4
        j = i + shift
        if i > start:
            stretches.append((start, start + shift, i - start))
        if i < len(a):
            x, y = a_ends[i], b_ends[j]
            while x != y:
                if x < y:
                    i += 1
                    x = a_ends[i]
                else:
                    j += 1
                    y = b_ends[j]
            stretches.append((i, j, 1))
            i, j = i + 1, j + 1
    starts, others, lengths = np.array(stretches, np.int64).reshape(-1, 3).T
    within = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths) + 1
    return np.repeat(starts, lengths) + within, np.repeat(others, lengths) + within


def _packed(ids: np.ndarray, cuts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Each text's tokens as bytes, from all ids end to end and how many lie before each cut."""
    tokens = ids << 1
    tokens[cuts - 1] += 1
    data = np.ascontiguousarray(tokens.astype("<u4").view("u1").reshape(-1, 4)[:, :_WIDTH])
    offsets = _WIDTH * np.concatenate([[0], np.cumsum(lengths)])
    return pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(offsets.astype("i4")), pa.py_buffer(data)])


def unpacked(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ids of packed tokens end to end, which of them are the last of their group, and how many each row has."""
    texts = column.to_pylist()
    tokens = np.zeros((sum(map(len, texts)) // _WIDTH, 4), "u1")
    tokens[:, :_WIDTH] = np.frombuffer(b"".join(texts), "u1").reshape(-1, _WIDTH)
    tokens = tokens.view("<u4")[:, 0].astype(np.int64)
    return tokens >> 1, tokens & 1 == 1, np.array([len(text) // _WIDTH for text in texts], np.int64)


def align(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text with both tokenizers and group the tokens between common ends.

    ``byte_tokenizer`` and ``piece_tokenizer`` are files that the driver
    reads.  Returns one row per input row: the id column and the packed tokens
    ``a`` and ``b``, which ``unpacked`` reads: each token's id and whether a
    group ends with it.  Texts that are null, empty, or changed by a tokenizer
    have no tokens.  Other columns are ignored.
    """
    context = docs.sparkSession.sparkContext
    with open(byte_tokenizer, encoding="utf-8") as definition, open(piece_tokenizer, "rb") as model:
        files = context.broadcast((definition.read(), model.read()))  # their size does not depend on the data

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = TokenizerPair(*files.value)  # not kept: later tasks of the worker need its memory
        for batch in (whole.slice(start, _ROWS) for whole in batches for start in range(0, whole.num_rows, _ROWS)):
            start = size = 0
            texts = batch.column(1).to_pylist()
            for stop, text in enumerate(texts, 1):
                size += len(text or "")
                if size >= _BYTES_AT_ONCE or stop == len(texts):
                    found = tokenizers.encode([text or "" for text in texts[start:stop]])
                    ids, lengths, ends = [], [], []
                    for side, width in ((0, tokenizers.a_lengths), (1, tokenizers.b_lengths)):
                        ids.append(np.array(list(chain.from_iterable(row[side] for row in found)), np.int64))
                        lengths.append(np.array([len(row[side]) for row in found]))
                        ends.append(np.cumsum(width[ids[-1]]))
                    tokens = map(_packed, ids, common_ends(*ends), lengths)
                    yield pa.RecordBatch.from_arrays([batch.column(0)[start:stop], *tokens], [id_col, "a", "b"])
                    start, size = stop, 0

    rows = docs.select(id_col, F.col(text_col).alias("_text"))
    return rows.mapInArrow(run, f"`{id_col}` {rows.dtypes[0][1]}, a binary, b binary")


@lru_cache(maxsize=2)
def _names(ids: int) -> list[str]:
    """Every id below ``ids`` with each of the three marks after it."""
    return [f"{i}{mark}" for i in range(ids) for mark in ",|;"]


class Groups:
    """The groups of a batch of packed tokens."""

    def __init__(self, batch: pa.RecordBatch):
        self.a, self.a_last, self.a_rows = unpacked(batch["a"])
        self.b, self.b_last, self.b_rows = unpacked(batch["b"])
        self.rows = self.per_row(self.a_last, self.a_rows)

    @staticmethod
    def per_row(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Sums over consecutive stretches of ``sizes`` values."""
        return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[np.concatenate([[0], np.cumsum(sizes)])])

    def links(self) -> np.ndarray:
        """The tokens that end together, as a's id above b's in one number."""
        return self.a[self.a_last] << 32 | self.b[self.b_last]

    def written(self) -> list[str]:
        """Each row's groups as text."""
        names = _names(1 << int(max(self.a.max(initial=0), self.b.max(initial=0))).bit_length())
        # a group's tokens of a come after all tokens of the groups before it, its tokens of b after those
        a_ends, b_ends = np.flatnonzero(self.a_last) + 1, np.flatnonzero(self.b_last) + 1
        order = np.empty(len(a_ends) and a_ends[-1] + b_ends[-1], np.int64)
        order[np.arange(len(self.a)) + np.repeat(np.concatenate([[0], b_ends])[:-1], np.diff(a_ends, prepend=0))] = 3 * self.a + self.a_last
        order[np.arange(len(self.b)) + np.repeat(a_ends, np.diff(b_ends, prepend=0))] = 3 * self.b + 2 * self.b_last
        written, ends = order.tolist(), np.cumsum(self.a_rows + self.b_rows).tolist()
        return ["".join(map(names.__getitem__, written[start:stop]))[:-1] for start, stop in zip([0, *ends], ends)]


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each pair of tokens ends together: ``a_id``, ``b_id``, ``n`` and ``best``, true for b's most frequent partners.

    Of two tokens that end together one ends with the other, so there are no
    more pairs than the tokens of both vocabularies have bytes.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS):
                pairs, n = np.unique(Groups(batch.slice(start, _ROWS)).links(), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], ["pair", "n"])

    counts = aligned.select("a", "b").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    counts = counts.select(F.shiftright("pair", 32).cast("int").alias("a_id"), F.col("pair").bitwiseAND(0xFFFFFFFF).cast("int").alias("b_id"), "n")
    most = counts.groupBy("b_id").agg(F.max("n").alias("most"))
    return counts.join(most, "b_id").select("a_id", "b_id", "n", (F.col("n") == F.col("most")).alias("best"))


def with_link_totals(aligned: DataFrame, counts: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """What each text's tokens and links add up to.

    Returns the id column, ``n_a`` and ``n_b`` (tokens), ``n_links`` (one for
    each group), ``count_sum`` (of its links' counts), ``n_best`` (links that
    are b's most frequent) and ``groups``.
    ``groups`` lists the ids as ``a1,a2|b1;a3|b2,b3``.  The counts are shared
    with all tasks; see ``link_counts`` for their bound.
    """
    table = counts.select((F.shiftleft(F.col("a_id").cast("long"), 32) + F.col("b_id")).alias("pair"), "n", "best").orderBy("pair").toPandas()
    shared = aligned.sparkSession.sparkContext.broadcast(tuple(table[name].to_numpy() for name in ("pair", "n", "best")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, n, best = shared.value
        for whole in batches:
            for start in range(0, whole.num_rows, _ROWS):
                batch = whole.slice(start, _ROWS)
                groups = Groups(batch)
                at = np.searchsorted(pairs, groups.links())
                sums = [groups.per_row(x[at], groups.rows) for x in (n, best)]
                counts = [pa.array(x.astype(np.int64)) for x in (groups.a_rows, groups.b_rows, groups.rows, *sums)]
                yield pa.RecordBatch.from_arrays([batch.column(0), *counts, pa.array(groups.written(), pa.string())],
                                                 [id_col, "n_a", "n_b", "n_links", "count_sum", "n_best", "groups"])

    rows = aligned.select(id_col, "a", "b")
    return rows.mapInArrow(run, f"`{id_col}` {rows.dtypes[0][1]}, n_a long, n_b long, n_links long, count_sum long, n_best long, groups string")
