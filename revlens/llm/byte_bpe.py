"""Byte-level BPE encoding in linear time, and decoding."""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the vocabulary's texts are cut before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Single spaces between other characters: a match of the pattern always starts there.
_BETWEEN_WORDS = re.compile(r"(?<=\S)(?= \S)")
_CACHED_WORDS = 250_000
_CACHED_PAIRS = 500_000
_NEVER = 1 << 40
_ROWS = 256


class ByteBpe:
    """An encoder for one file of ranks.

    Bytes are handled as Latin-1 characters.  A trie of the tokens bounds the
    longest one that starts at a place; the encoder takes the longest, and
    steps back to a shorter one when two neighbours could not stand side by
    side in a merged text.  A sequence is what merging gives exactly if all
    its neighbours can, so the answer equals merging by rank.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.split = regex.compile(pattern).findall
        self.halves: dict[str, tuple[str, ...]] = {}
        self.automaton = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            last = self._last_merge(token)
            if last is not None:
                self.halves[token] = last
                self.automaton.add_word(token, rank)
        self.longest = max(map(len, self.halves))
        #: For each beginning of a token, the longest token that it starts with.
        self.within = {"": ""}
        for token in sorted(self.halves):
            for length in range(1, len(token) + 1):
                start = token[:length]
                if start not in self.within:
                    self.within[start] = start if start in self.halves else self.within[start[:-1]]
        self.edges: dict[tuple[int, int], list] = {}
        self.fits: dict[tuple[int, int], bool] = {}
        self.pieces: dict[str, tuple[int, ...]] = {}
        self.words: dict[str, bytes] = {}
        #: All tokens' bytes end to end, where each one starts, and its length.
        every = [self.tokens.get(rank, "") for rank in range(max(self.tokens) + 1)]
        self.bytes = np.frombuffer("".join(every).encode("latin-1"), np.uint8)
        self.lengths = np.array([len(token) for token in every])
        self.starts = np.cumsum(self.lengths) - self.lengths

    def _last_merge(self, token: str) -> tuple[str, ...] | None:
        """The two parts that merging by rank joins last, none for a byte; None if merging never makes the token."""
        parts, last = list(token), ()
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, _NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == _NEVER:
                return None
            last = (parts[at], parts[at + 1])
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return last

    def _edge(self, rank: int, side: int) -> list[tuple[str, int]]:
        """What lies at the token's left (0) or right (-1) end while it is merged: each part, and the rank that ends it."""
        known = self.edges.get((rank, side))
        if known is None:
            part, until, known = self.tokens[rank], _NEVER, []
            while part:
                known.append((part, until))
                until, part = self.ranks[part], (self.halves[part] or ("",))[side]
            known = self.edges[rank, side] = known[::-1]
        return known

    def _can_follow(self, left: int, right: int) -> bool:
        """Whether merging the two tokens' text leaves them apart.

        The parts at their common border grow by rank; the tokens stay apart
        if at no time the two parts there would be merged first.
        """
        known = self.fits.get((left, right))
        if known is None:
            a, b, i, j = self._edge(left, -1), self._edge(right, 0), 0, 0
            while True:
                (x, x_until), (y, y_until) = a[i], b[j]
                across = self.ranks.get(x + y, _NEVER)
                if across < x_until and across <= y_until and across != _NEVER:
                    known = False
                    break
                if x_until == y_until == _NEVER:
                    known = True
                    break
                if x_until <= y_until:
                    i += 1
                else:
                    j += 1
            if len(self.fits) >= _CACHED_PAIRS:
                self.fits.clear()
            self.fits[left, right] = known
        return known

    def _piece(self, piece: str) -> list[int]:
        text = piece.encode("utf-8", "surrogatepass").decode("latin-1")
        ranks, fits, within, depth = self.ranks, self.fits, self.within, self.automaton.longest_prefix
        if text in ranks:
            return [ranks[text]]
        path: list[int] = []
        dead: set[int] = set()  # places from which no token goes on
        at, end = 0, len(text)
        token = within[text[:depth(text[:self.longest])]]
        while at < end:
            if not token:
                dead.add(at)
                token = self.tokens[path.pop()]
                at -= len(token)
                token = within[token[:-1]]
                continue
            rank = ranks[token]
            if at + len(token) not in dead:
                fit = not path or fits.get((path[-1], rank))
                if fit is None:
                    fit = self._can_follow(path[-1], rank)
                if fit:
                    path.append(rank)
                    at += len(token)
                    token = within[text[at:at + depth(text[at:at + self.longest])]]
                    continue
            token = within[token[:-1]]
        return path

    def _word(self, word: str) -> bytes:
        ids: tuple[int, ...] = ()
        for piece in self.split(word):
            found = self.pieces.get(piece)
            if found is None:
                found = tuple(self._piece(piece))
                if len(piece) < 64:
                    if len(self.pieces) >= _CACHED_WORDS:
                        self.pieces.clear()
                    self.pieces[piece] = found
            ids += found
        encoded = array("i", ids).tobytes()
        if len(word) < 64:
            if len(self.words) >= _CACHED_WORDS:
                self.words.clear()
            self.words[word] = encoded
        return encoded

    def encode(self, text: str) -> bytes:
        """The text's ids as 32-bit integers."""
        known = self.words.get
        return b"".join([known(word) or self._word(word) for word in _BETWEEN_WORDS.split(text)])

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of the ids' tokens, one after the other."""
        lengths = self.lengths[ids]
        places = np.arange(lengths.sum())
        places += np.repeat(self.starts[ids] - np.cumsum(lengths) + lengths, lengths)
        return self.bytes[places]


def parse_ranks(lines: str) -> dict[bytes, int]:
    """Ranks from lines of a base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, lines.splitlines())}


@lru_cache(maxsize=2)
def _encoder(lines: str, pattern: str) -> ByteBpe:
    """One encoder per Python worker."""
    return ByteBpe(parse_ranks(lines), pattern)


def _rank_file(spark, ranks_path: str):
    """The vocabulary file's text, sent to each executor once: its size does not depend on the data."""
    with open(ranks_path, encoding="ascii") as file:
        return spark.sparkContext.broadcast(file.read())


def encode(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text",
           pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Token ids of every whole text: the id column and ``ids``, one row per input row.

    ``ranks_path`` is read by the driver.  Null and empty texts have no ids.
    Strings that look like special tokens are ordinary text.  Other columns
    are ignored.
    """
    lines = _rank_file(docs.sparkSession, ranks_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(lines.value, pattern)
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS):
                part = batch.slice(start, _ROWS)
                found = [encoder.encode(text) if text else b"" for text in part.column(1).to_pylist()]
                offsets = np.cumsum([0, *map(len, found)]) // 4
                ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))
                yield pa.RecordBatch.from_arrays([part.column(0), ids], [id_col, "ids"])

    rows = docs.select(id_col, F.col(text_col).alias("_text"))
    return rows.mapInArrow(run, f"`{id_col}` {rows.dtypes[0][1]}, ids array<int>")


def decode(encoded: DataFrame, ranks_path: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """Bytes of every row's token ids: the id column, the ids and ``decoded``, one row per input row."""
    lines = _rank_file(encoded.sparkSession, ranks_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = _encoder(lines.value, SPLIT_PATTERN)
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS):
                part = batch.slice(start, _ROWS)
                ids = part.column(1).flatten().to_numpy()
                ends = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(part.column(1)), 0))])
                cuts = np.concatenate([[0], np.cumsum(decoder.lengths[ids])])[ends]
                texts = pa.Array.from_buffers(pa.binary(), part.num_rows, [None, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(decoder.decode(ids))])
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), texts], [id_col, ids_col, "decoded"])

    rows = encoded.select(id_col, ids_col)
    return rows.mapInArrow(run, f"`{id_col}` {rows.dtypes[0][1]}, `{ids_col}` array<int>, decoded binary")
