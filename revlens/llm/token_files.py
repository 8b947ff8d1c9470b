"""Token-id files: encoded documents as ORC, for parallel and pruned reads."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.tables import running_totals, saved, shuffle_partitions
from revlens.llm.token_alignment import byte_of_character

_CACHED_WORDS = 300_000
#: Bytes of text cut into words together; each distinct word among them is looked up once.
_TEXT_AT_ONCE = 8 << 20

#: Letters before this one are lower-cased and cut alike by all libraries.
_COMMON_LETTERS = "\u0530"
_TEXT_END = b"\xff"  # never occurs in UTF-8
_WHITE_SPACE = b" \t\n\r"
_LOWER = bytes(range(256)).lower()
#: First bytes of the accents that join the letter before them.
_ACCENTS = b"\xcc", b"\xcd"

_OTHER, _SPACE, _END, _LETTER, _DIGIT, _MARK, _APOSTROPHE, _NOT_ASCII = range(8)


def _kind(byte: int) -> int:
    character = bytes([byte])
    if character == _TEXT_END:
        return _END
    if byte >= 128:
        return _NOT_ASCII
    if character in _WHITE_SPACE:
        return _SPACE
    if character.isalnum():
        return _LETTER if character.isalpha() else _DIGIT
    if character == b"'":
        return _APOSTROPHE
    return _MARK if 32 < byte < 127 else _OTHER


def _starts_word(before: int, kind: int) -> bool:
    """Whether a token always ends between two such bytes; an apostrophe may belong to the letters after it."""
    if before in (_SPACE, _END) or kind == _END:
        return True
    return (before in (_LETTER, _DIGIT, _MARK) and kind in (_LETTER, _DIGIT, _MARK, _APOSTROPHE)
            and (before != kind or kind == _DIGIT) and (before, kind) != (_MARK, _APOSTROPHE))


_KINDS = bytes(map(_kind, range(256)))
#: By 8 * kind of the byte before + kind of the byte.
_STARTS = bytes(_starts_word(*divmod(pair, 8)) for pair in range(64)).ljust(256, b"\0")
_AT_SPACE = bytes(range(_SPACE, 64, 8))
#: Which characters of two bytes are letters, also in lower case.
_IS_LETTER = np.array([chr(c).isalpha() and chr(c).lower().isalpha() and chr(c) < _COMMON_LETTERS for c in range(1 << 11)])


class WordEncoder:
    """Encodes texts with a lower-casing byte-level tokenizer that drops white space and keeps letters, digits and marks apart.

    Many texts are cut into words together, and only distinct words that a cache does not hold are encoded.
    """

    def __init__(self, definition: str, end_id: int):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.letters_only = Tokenizer.from_str(definition)  # for words that the steps before the merges leave as they are
        self.letters_only.normalizer = self.letters_only.pre_tokenizer = None
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.characters = {byte: character for character, byte in byte_of_character().items()}
        self.end = np.array([end_id], "<i4").tobytes()
        self.words: dict[bytes, bytes] = {_TEXT_END: self.end}
        self.older: dict[bytes, bytes] = {}  # words cached before; what is used again moves back

    def _simple(self, word: bytes) -> str | None:
        """A word of common letters as the merges expect it; None for other words."""
        if word.isalpha():
            return word.lower().decode()
        text = word.decode()
        if not text.isalpha() or max(text) >= _COMMON_LETTERS or not is_normalized("NFC", text):
            return None
        lower = "".join(map(str.lower, text))
        return lower.encode().decode("latin-1").translate(self.characters) if lower.isalpha() else None

    def _learn(self, words: list[bytes]) -> None:
        simple = {word: letters for word in words if (letters := self._simple(word)) is not None}
        if simple:
            found = self.letters_only.encode_batch_fast([list(simple.values())], is_pretokenized=True, add_special_tokens=False)
            ids = np.array(found[0].ids, "<i4")
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            if len(ends) == len(simple):  # else the vocabulary lacks a letter, and each word is encoded alone
                data = ids.tobytes()
                cuts = [0, *(ends * 4).tolist()]
                self.words.update((word, data[a:b]) for word, a, b in zip(simple, cuts, cuts[1:]))
        for word in words:
            if word not in self.words:
                self.words[word] = np.array(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids, "<i4").tobytes()

    def _ids_of(self, words: list[bytes]) -> list[bytes]:
        """Each word's ids as little-endian 32-bit integers."""
        if len(self.words) > _CACHED_WORDS:
            self.older, self.words = self.words, {_TEXT_END: self.end}
        ids = list(map(self.words.get, words))
        new = [word for word, known in zip(words, ids) if known is None]
        if new:
            self.words.update((word, self.older[word]) for word in new if word in self.older)
            self._learn([word for word in new if word not in self.words])
            learned = map(self.words.__getitem__, new)
            ids = [next(learned) if known is None else known for known in ids]
        return ids

    def encode(self, texts: list[bytes | None]) -> pa.ListArray:
        """The ids of each UTF-8 text, with the end id after them."""
        words = _words(texts).dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = pa.array(self._ids_of(distinct), pa.large_binary()).take(words.indices)
        _, offsets, data = ids.buffers()
        last = np.flatnonzero(words.indices.to_numpy() == distinct.index(_TEXT_END))
        ends = np.frombuffer(offsets, "<i8")[last + 1] // 4
        return pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype("i4")), pa.array(np.frombuffer(data, "<i4")[:ends[-1]]))


def _words(texts: list[bytes | None]) -> pa.BinaryArray:
    """The parts of the texts that can be encoded apart, without white space; ``_TEXT_END`` follows each text."""
    data = _TEXT_END.join([*(text or b"" for text in texts), b""])
    kinds = np.frombuffer(data.translate(_KINDS), np.uint8)
    pairs = kinds + 8 * np.append(np.uint8(_END), kinds[:-1])
    codes = np.frombuffer(data, np.uint8)
    marks = np.flatnonzero(pairs == 8 * _NOT_ASCII + _MARK)
    first, second = codes[marks - 2].astype(int), codes[marks - 1]
    after_letter = (first >= 0xC0) & (first < 0xE0) & _IS_LETTER[(first & 0x1F) << 6 | second & 0x3F]
    pairs[marks[after_letter]] = 8 * _LETTER + _MARK
    starts = np.flatnonzero(np.frombuffer(pairs.tobytes().translate(_STARTS, _AT_SPACE), bool))
    # An accent may join a small letter but not its capital, so case is then left to the tokenizer.
    letters = data.translate(None if any(accent in data for accent in _ACCENTS) else _LOWER, _WHITE_SPACE)
    offsets = np.append(starts, len(letters)).astype("i4")
    return pa.BinaryArray.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])


@lru_cache(maxsize=2)
def _encoder(definition: str, end_id: int) -> WordEncoder:
    """One encoder per Python worker."""
    return WordEncoder(definition, end_id)


def write_token_files(docs: DataFrame, tokenizer_path: str, path: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Encode every whole text, end it with ``end_id`` and write the ids as ORC files under ``path``.

    Files, and rows within them, are in ascending order of the id column,
    nulls first.  ORC keeps the ids run-length encoded in stripes that tasks
    read in parallel; row indexes and a Bloom filter on the id column let a
    reader skip what it does not look for.  Columns: the id column and ``ids``.
    A null or empty text holds only the end id.  Other columns are ignored.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())  # its size does not depend on the data

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition.value, end_id)
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            filled = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(), dtype="i8") // _TEXT_AT_ONCE
            cuts = np.unique([0, *(np.flatnonzero(np.diff(filled)) + 1), batch.num_rows]).tolist()
            for a, b in zip(cuts, cuts[1:]):
                yield pa.RecordBatch.from_arrays([batch.column(0)[a:b], encoder.encode(texts[a:b].to_pylist())], [id_col, "ids"])

    rows = docs.select(id_col, F.col(text_col).alias("_text"))
    ranged = rows.repartitionByRange(shuffle_partitions(spark), id_col).sortWithinPartitions(id_col, "_text")
    (ranged.mapInArrow(run, f"`{id_col}` {rows.dtypes[0][1]}, ids array<int>")
     .write.option("compression", "zstd").option("orc.bloom.filter.columns", id_col)
     .option("orc.row.index.stride", 1000).option("orc.stripe.size", 64 << 20).orc(path))


def token_positions(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """Where each document's ids lie in the whole sequence of token files.

    Returns the id column, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids_crc32`` (of its ids as little-endian unsigned
    32-bit integers), one row per document in the files.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = [row.values.to_numpy().astype("<u4") for row in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(x) for x in lists], pa.int64()), pa.array([zlib.crc32(x.tobytes()) for x in lists], pa.int64())],
                [id_col, "n_tokens", "ids_crc32"])

    rows = spark.read.orc(path).select(id_col, "ids")
    counts = saved(rows.mapInArrow(run, f"`{id_col}` {rows.dtypes[0][1]}, n_tokens long, ids_crc32 long"), "token-counts")
    return running_totals(counts, [id_col, "ids_crc32"], "n_tokens", "start").select(id_col, "start", "n_tokens", "ids_crc32")
