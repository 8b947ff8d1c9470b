"""Log probability of texts under a word language model kept in log-frequency Bloom filters."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.shingles import mix, word_hashes
from revlens.llm.tables import saved

#: Bytes of text that are looked up together, and bytes of training text behind one segment of the model.
BLOCK, SEGMENT = 8 << 20, 16 << 20
#: What is found more than once in this share of the training text's bytes is common: at most half as many entries.
COMMON = 100_000
#: Weight of the single word's probability, in occurrences of the word before it.
PRIOR = 500
#: Bits that each entry sets, and the filter's bits for each of them: one false answer in a thousand.
_HASHES, _BITS = 10, 14.4
_BYTES_AT_ONCE = 1 << 20
#: The token that ends a text; it also stands before the first word.
_END = np.uint64(0x9E3779B97F4A7C15)
#: Levels up to this one stand for one count each; later ones start a fifth above the level before.
_EXACT, _GROWTH = 6, 1.2


def level_of(counts: np.ndarray) -> np.ndarray:
    """The level, from 1, that stands for each count."""
    return np.where(counts < _EXACT, counts, _EXACT + np.floor(np.log(np.maximum(counts, _EXACT) / _EXACT) / np.log(_GROWTH) + 1e-9)).astype(np.uint8)


def count_of(levels: np.ndarray) -> np.ndarray:
    """The smallest count that each level stands for; 0 for level 0."""
    return np.where(levels <= _EXACT, levels, np.ceil(_EXACT * _GROWTH ** (levels.astype(float) - _EXACT) - 1e-6))


def _probes(keys: np.ndarray, level: int, size: int) -> Iterator[np.ndarray]:
    """The places in a filter of ``size`` bits that hold the keys at a level."""
    mixed = mix(keys.astype(np.uint64) + np.uint64(level << 32))
    first, step = mixed & np.uint64(0xFFFFFFFF), mixed >> np.uint64(32) | np.uint64(1)
    for i in range(_HASHES):
        yield ((first + step * np.uint64(i)) & np.uint64(0xFFFFFFFF)) * np.uint64(size) >> np.uint64(32)


def filter_of(keys: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """A Bloom filter that holds every 32-bit key once for each level up to its own."""
    size = 8 * (1 + int(levels.sum(dtype=np.int64) * _BITS / 8))
    bits = np.zeros(size, bool)
    for level in range(1, int(levels.max(initial=0)) + 1):
        for places in _probes(keys[levels >= level], level, size):
            bits[places] = True
    return bits


def levels_in(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The keys' levels: membership is probed from level 1 on until it fails."""
    levels, left = np.zeros(len(keys), np.uint8), np.arange(len(keys))
    for level in range(1, 256):
        found = np.ones(len(left), bool)
        for i, places in enumerate(_probes(keys[left], level, len(bits))):
            found &= bits[places]
            if i == 1 and not found.any():
                break
        left = left[found]
        if not len(left):
            break
        levels[left] = level
    return levels


def tokens(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all texts' tokens, each text ended by the end token, and how many each text has."""
    found, lengths, part, size = [], [], [], 0
    for i, text in enumerate(texts):
        part.append(text or b"")
        size += len(part[-1])
        if size >= _BYTES_AT_ONCE or i == len(texts) - 1:
            words, ends = word_hashes(np.frombuffer(b"".join(part), np.uint8), np.cumsum([len(x) for x in part]))
            found.append(np.insert(words, ends, _END))
            lengths.append(np.diff(ends, prepend=0) + 1)
            part, size = [], 0
    return np.concatenate(found), np.concatenate(lengths)


def pairs(words: np.ndarray) -> np.ndarray:
    """Keys of each token together with the one before it."""
    return mix(np.concatenate([[_END], words[:-1]]) * np.uint64(0xD1342543DE82EF95) + words)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Join a partition's batches into tables of about ``BLOCK`` bytes."""
    held, size = [], 0
    for batch in batches:
        for row in range(0, batch.num_rows, 256):
            held.append(batch.slice(row, 256))
            size += held[-1].column(0).nbytes
            if size >= BLOCK:
                yield pa.Table.from_batches(held)
                held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _cut(keys: np.ndarray, bits: int) -> Iterator[tuple[int, slice]]:
    """Where each segment lies in sorted keys; a segment shares its first bits."""
    segments = keys >> np.uint64(64 - bits)
    starts = np.flatnonzero(np.diff(segments, prepend=segments[:1] + np.uint64(1))) if len(keys) else []
    for start, stop in zip(starts, [*starts[1:], len(keys)]):
        yield int(segments[start]), slice(start, stop)


def _sent(keys: np.ndarray, is_pair: bool) -> bytes:
    """Keys as they travel: a filter needs only the last 32 bits of a pair's."""
    return (keys.astype("<u4") if is_pair else keys).tobytes()


def _received(keys: pa.ChunkedArray | list[bytes], is_pair: bool) -> np.ndarray:
    return np.frombuffer(b"".join(keys.to_pylist() if isinstance(keys, pa.ChunkedArray) else keys), "<u4" if is_pair else "<u8")


@dataclass
class WordModel:
    """Counts of a corpus: exact ones of words, and filters with those of word pairs.

    ``segments`` holds both, cut by the first ``bits`` bits of their keys.
    ``common`` is what every block of text asks for: the most frequent words
    and a filter with the most frequent pairs, whose levels start at ``least``.
    """

    segments: DataFrame
    bits: int
    tokens: int
    distinct: int
    common: Broadcast
    least: int


def _size(texts: DataFrame) -> int:
    return texts.agg(F.sum(F.octet_length("text") + 2)).first()[0] or 0


def train(docs: DataFrame, text_col: str = "text") -> WordModel:
    """Count all words and word pairs of all texts; null texts are empty.

    Tasks count their own texts and send the counts to the segment that they
    belong to.  Only the common entries, at most ``COMMON / 2`` words and as
    many pairs, pass through the driver; the segments grow with the corpus.
    """
    texts = docs.select(F.col(text_col).cast("binary").alias("text"))
    size = _size(texts)
    bits = max(1, int(np.ceil(np.log2(max(1, size / SEGMENT)))))
    often = size // COMMON + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            words, _ = tokens(block.column(0).to_pylist())
            for is_pair, found in ((False, words), (True, pairs(words))):
                keys, n = np.unique(found, return_counts=True)
                rows = [(is_pair, segment, _sent(keys[at], is_pair), n[at].astype("<u4").tobytes()) for segment, at in _cut(keys, bits)]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], ["pair", "segment", "keys", "counts"])

    def merge(part: pa.Table) -> pa.Table:
        is_pair, segment = part["pair"][0].as_py(), part["segment"][0].as_py()
        keys, at = np.unique(_received(part["keys"], is_pair), return_inverse=True)
        n = np.bincount(at, np.frombuffer(b"".join(part["counts"].to_pylist()), "<u4")).astype(np.int64)
        common = n >= often
        bits_set = np.packbits(filter_of(keys, level_of(n))).tobytes() if is_pair else None
        return pa.table({
            "pair": [is_pair], "segment": pa.array([segment], pa.int64()), "filter": pa.array([bits_set], pa.binary()),
            "keys": pa.array([None if is_pair else keys.tobytes()], pa.binary()), "counts": pa.array([None if is_pair else n.tobytes()], pa.binary()),
            "common_keys": [keys[common].tobytes()], "common_counts": [n[common].tobytes()], "total": [int(n.sum())], "distinct": [len(keys)]})

    segments = saved(texts.mapInArrow(count, "pair boolean, segment long, keys binary, counts binary").groupBy("pair", "segment").applyInArrow(
        merge, "pair boolean, segment long, filter binary, keys binary, counts binary, common_keys binary, common_counts binary, total long, distinct long"), "word-model")
    total, distinct = segments.where("NOT pair").agg(F.coalesce(F.sum("total"), F.lit(0)), F.coalesce(F.sum("distinct"), F.lit(0))).first()
    common = {False: ([], []), True: ([], [])}
    for row in segments.where("length(common_keys) > 0").orderBy("pair", "segment").select("pair", "common_keys", "common_counts").toLocalIterator():
        common[row[0]][0].append(bytes(row[1]))
        common[row[0]][1].append(bytes(row[2]))
    words, frequent = (_received(common[is_pair][0], is_pair) for is_pair in (False, True))
    word_counts, frequent_counts = (np.frombuffer(b"".join(common[is_pair][1]), "<i8") for is_pair in (False, True))
    shared = (words, word_counts, np.packbits(filter_of(frequent, level_of(frequent_counts))))
    return WordModel(segments, bits, total, distinct, docs.sparkSession.sparkContext.broadcast(shared), int(level_of(np.array([often]))[0]))


def _lookup(keys: np.ndarray, counts: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Counts of the wanted keys in a sorted list, 0 where it lacks them."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, counts[at], 0)


def _known(shared: tuple, least: int, is_pair: bool, keys: np.ndarray) -> np.ndarray:
    """What the common part of the model says of the keys: a word's count or a pair's level, 0 if it is not common."""
    words, counts, packed = shared
    if not is_pair:
        return _lookup(words, counts, keys)
    levels = levels_in(np.unpackbits(packed).view(bool), keys & np.uint64(0xFFFFFFFF)).astype(np.int64)
    return np.where(levels >= least, levels, 0)


def score(docs: DataFrame, model: WordModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The log10 probability of every whole text.

    Words are runs of characters other than space, tab and line ends, with A-Z
    in lower case; each text ends with an end token.  A token's probability
    mixes how often it follows the token before it with how often it occurs at
    all.  Texts are handled in blocks.  A block asks each segment of the model
    once for the words and pairs that are not common, so neither the model nor
    the uses of a word are ever gathered in one place.

    Returns the id column, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (from single words' counts
    alone, half a count added to each) and ``score``, one row per input row.
    Null and empty texts hold only the end token.  Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    blocks = _size(rows) // BLOCK + 1
    rows = rows.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(blocks)))
    id_type, bits, least, common, total, distinct = rows.dtypes[0][1], model.bits, model.least, model.common, model.tokens, model.distinct

    def ask(block: pa.Table) -> pa.Table:
        words, _ = tokens(block["text"].to_pylist())
        asked = []
        for is_pair, found in ((False, words), (True, pairs(words))):
            keys = np.unique(found)
            keys = keys[_known(common.value, least, is_pair, keys) == 0]
            asked += [(block["block"][0].as_py(), is_pair, segment, _sent(keys[at], is_pair)) for segment, at in _cut(keys, bits)]
        return pa.table([pa.array(x, t) for x, t in zip(list(zip(*asked)) or [[]] * 4, (pa.int64(), pa.bool_(), pa.int64(), pa.binary()))], ["block", "pair", "segment", "keys"])

    def answer(asked: pa.Table, segment: pa.Table) -> pa.Table:
        if not asked.num_rows:
            return pa.table({"block": pa.array([], pa.int64()), "pair": pa.array([], pa.bool_()), "segment": pa.array([], pa.int64()), "found": pa.array([], pa.binary())})
        is_pair, wanted = asked["pair"][0].as_py(), asked["keys"].to_pylist()
        keys = _received(wanted, is_pair)
        if not segment.num_rows:
            found = np.zeros(len(keys), np.uint8 if is_pair else np.int64)
        elif is_pair:
            found = levels_in(np.unpackbits(np.frombuffer(segment["filter"][0].as_py(), np.uint8)).view(bool), keys)
        else:
            found = _lookup(*(np.frombuffer(segment[name][0].as_py(), t) for name, t in (("keys", "<u8"), ("counts", "<i8"))), keys)
        data, width = found.tobytes(), found.itemsize
        ends = np.cumsum([len(x) // keys.itemsize for x in wanted]) * width
        answers = [data[a:b] for a, b in zip([0, *ends[:-1]], ends)]
        return pa.table({"block": asked["block"], "pair": asked["pair"], "segment": asked["segment"], "found": pa.array(answers, pa.binary())})

    def judge(block: pa.Table, answers: pa.Table) -> pa.Table:
        words, lengths = tokens(block["text"].to_pylist())
        answers = answers.sort_by("segment")
        values = []
        for is_pair, found in ((False, words), (True, pairs(words))):
            keys, at = np.unique(found, return_inverse=True)
            value = _known(common.value, least, is_pair, keys)
            mine = answers.filter(pa.compute.equal(answers["pair"], is_pair))["found"].to_pylist()
            value[value == 0] = np.frombuffer(b"".join(mine), np.uint8 if is_pair else np.int64)
            values.append((count_of(value) if is_pair else value)[at])
        count, together = values
        before = np.concatenate([[count[lengths[0] - 1]], count[:-1]])
        alone = (count + 0.5) / (total + 0.5 * (distinct + 1))
        chance = (together + PRIOR * alone) / (before + PRIOR)
        starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
        return pa.table({"id": block["id"], "n_tokens": lengths.astype(np.int64), "n_known": np.add.reduceat((count > 0).astype(np.int64), starts),
                         "base_score": np.add.reduceat(np.log10(alone), starts), "score": np.add.reduceat(np.log10(chance), starts)})

    answers = (rows.groupBy("block").applyInArrow(ask, "block long, pair boolean, segment long, keys binary").groupBy("pair", "segment")
               .cogroup(model.segments.select("pair", "segment", "filter", "keys", "counts").groupBy("pair", "segment"))
               .applyInArrow(answer, "block long, pair boolean, segment long, found binary"))
    judged = (rows.groupBy("block").cogroup(answers.groupBy("block"))
              .applyInArrow(judge, f"id {id_type}, n_tokens long, n_known long, base_score double, score double"))
    return judged.select(F.col("id").alias(id_col), "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
