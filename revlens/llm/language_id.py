"""Language identification with character language models."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from revlens.llm.tables import saved

#: Characters in an n-gram; four 16-bit characters fill a 64-bit key exactly.
ORDER = 4
#: N-grams times languages that are fitted and shared at a time; larger models are applied part by part.
PART_COSTS = 2_000_000
UNKNOWN = "und"
_DISCOUNT = 0.75
_CHARACTERS, _ROWS = 1 << 19, 512


def _letter_table() -> np.ndarray:
    """Lower-case code of every letter; a space for all other characters; rare planes share one code."""
    codes = np.full(0x110000, 32, np.uint64)
    for c in range(0x110000):
        if not 0xD800 <= c < 0xE000 and chr(c).isalpha():
            codes[c] = min(ord(chr(c).lower()[0]), 0xFFFF)
    return codes


_LETTERS: list[np.ndarray] = []


def ngram_keys(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of texts laid end to end, and where each text's n-grams end.

    Everything but letters becomes one space; each text starts after spaces.
    An n-gram's key holds its characters, the last one lowest.
    """
    if not _LETTERS:
        _LETTERS.append(_letter_table())
    spaces = " " * ORDER
    rows = [(text or "") + spaces for text in texts]
    joined = np.frombuffer((spaces + "".join(rows)).encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = np.cumsum([len(row) for row in rows]) + ORDER
    codes = _LETTERS[0][joined]
    key = codes.copy()
    for back in range(1, ORDER):
        key[back:] |= codes[:-back] << np.uint64(16 * back)
    keep = codes != 32  # a space counts only as the end of a word
    keep[1:] |= codes[:-1] != 32
    keep[:ORDER] = False
    return key[keep], np.cumsum(keep)[ends - 1]


def ngram_counts(labelled: DataFrame, text_col: str, lang_col: str) -> DataFrame:
    """Count every n-gram of every labelled text: ``lang``, ``key``, ``n``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}

        def merged(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
            keys, place = np.unique(np.concatenate([k for k, _ in found]), return_inverse=True)
            return keys, np.bincount(place, np.concatenate([n for _, n in found])).astype(np.int64)

        for batch in batches:
            texts: dict[str, list[str]] = {}
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                texts.setdefault(lang, []).append(text)
            for lang, own in texts.items():
                for part in _parts(own):
                    mine = totals.setdefault(lang, [])
                    mine.append(np.unique(ngram_keys(own[part])[0], return_counts=True))
                    if len(mine) > 20:
                        totals[lang] = [merged(mine)]
        for lang, mine in totals.items():
            keys, counts = merged(mine)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(keys)), pa.array(keys.view(np.int64)), pa.array(counts)], ["lang", "key", "n"])

    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    return rows.mapInArrow(run, "lang string, key long, n long").groupBy("lang", "key").agg(F.sum("n").alias("n"))


def _parts(texts: list[str | None]) -> Iterator[slice]:
    """Cut a list of texts into runs of bounded length; a very long text stands alone."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= _CHARACTERS or i == len(texts) - 1:
            yield slice(start, i + 1)
            start, size = i + 1, 0


@dataclass
class ModelPart:
    """Interpolated Kneser-Ney models of several languages in sorted arrays.

    ``keys[k]`` are the (k + 1)-grams seen in any language, ``costs[k]`` their
    negative log probability in each language; ``contexts[k]`` and
    ``steps[k]`` hold what it costs to fall back from a context to a shorter
    one.  A part judges the n-grams whose last character but one is from
    ``first`` to ``last``: all that they fall back to has that character too,
    except for single characters, which every part holds.
    """

    first: int
    last: int
    keys: list[np.ndarray]
    costs: list[np.ndarray]
    contexts: list[np.ndarray]
    steps: list[np.ndarray]

    def character_costs(self, keys: np.ndarray) -> np.ndarray:
        """Negative log probability of each n-gram's last character, one column per language."""
        cost = np.zeros((len(keys), self.costs[0].shape[1]), np.float32)
        left = np.arange(len(keys))
        for k in range(len(self.keys) - 1, -1, -1):
            mine = keys[left] & np.uint64((1 << 16 * (k + 1)) - 1)
            at = np.minimum(np.searchsorted(self.keys[k], mine), len(self.keys[k]) - 1)
            found = self.keys[k][at] == mine
            cost[left[found]] += self.costs[k][at[found]]
            left, mine = left[~found], mine[~found] >> np.uint64(16)
            if not len(left):
                return cost
            at = np.minimum(np.searchsorted(self.contexts[k], mine), len(self.contexts[k]) - 1)
            seen = self.contexts[k][at] == mine
            cost[left[seen]] += self.steps[k][at[seen]]
        cost[left] += np.log(0x10000)
        return cost


@dataclass
class CharacterModels:
    """The shared parts of the languages' models.

    ``usual`` and ``spread`` are the mean cost of a character in each
    language's labelled texts and its deviation, as if that place in the text
    had not been learned from.
    """

    langs: list[str]
    parts: list[Broadcast]
    usual: np.ndarray
    spread: np.ndarray


def _by_language(rows: pd.DataFrame, langs: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys of ``lang``, ``key``, ``n`` rows, and their counts with one column per language."""
    keys, place = np.unique(rows["key"].to_numpy().view(np.uint64), return_inverse=True)
    n = np.zeros((len(keys), len(langs)))
    n[place, np.searchsorted(langs, rows["lang"].to_numpy().astype(str))] = rows["n"]
    return keys, n


def fit_part(first: int, last: int, grams: tuple[np.ndarray, np.ndarray], letters: tuple[np.ndarray, np.ndarray]) -> tuple[ModelPart, np.ndarray]:
    """Fit a part from its n-grams' counts and, for all single characters, how many different ones come before them.

    Also returns what each n-gram would cost with one of its occurrences left out.
    """
    levels = [grams]
    for k in range(ORDER - 1, 1, -1):  # shorter n-grams count the different characters seen before them
        keys, place = np.unique(levels[0][0] & np.uint64((1 << 16 * k) - 1), return_inverse=True)
        before = np.zeros((len(keys), grams[1].shape[1]))
        np.add.at(before, place, levels[0][1] > 0)
        levels.insert(0, (keys, before))
    levels.insert(0, letters)
    chance = without = np.full((1, grams[1].shape[1]), 1 / 0x10000)
    shorter = np.zeros(1, np.uint64)
    costs, contexts, steps = [], [], []
    for k, (keys, seen) in enumerate(levels):
        context, place = np.unique(keys >> np.uint64(16), return_inverse=True)
        total, kinds = np.zeros((2, len(context), seen.shape[1]))
        np.add.at(total, place, seen)
        np.add.at(kinds, place, seen > 0)
        step = np.where(total > 0, _DISCOUNT * kinds / np.maximum(total, 1), 1.0)
        at = np.searchsorted(shorter, keys & np.uint64((1 << 16 * k) - 1))
        below = step[place] * chance[at]
        without = np.where(seen > 1, np.maximum(seen - 1 - _DISCOUNT, 0) / np.maximum(total - 1, 1)[place] + below,
                           np.where(total > 1, step, 1.0)[place] * without[at])
        chance = np.maximum(seen - _DISCOUNT, 0) / np.maximum(total, 1)[place] + below
        shorter = keys
        costs.append(-np.log(chance).astype(np.float32))
        contexts.append(context)
        steps.append(-np.log(step).astype(np.float32))
    return ModelPart(first, last, [k for k, _ in levels], costs, contexts, steps), -np.log(without)


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> CharacterModels | None:
    """Learn one model per language from all n-grams of all labelled texts; None if there are none.

    The models grow with the texts.  They are fitted and shared in parts of
    about ``PART_COSTS``, so the driver holds one part at a time.
    """
    counts = saved(ngram_counts(labelled, text_col, lang_col), "ngrams").withColumn("middle", F.expr("shiftrightunsigned(key, 16) & 65535"))
    pairs = counts.select("lang", F.expr("key & 4294967295").alias("pair")).distinct()
    letters = pairs.groupBy("lang", F.expr("pair & 65535").alias("key")).agg(F.count("*").alias("n")).toPandas()
    if not len(letters):
        return None
    langs = sorted(set(letters["lang"]))
    ranges: list[list[int]] = []
    size = 0
    for middle, n in counts.groupBy("middle").agg(F.count("*")).orderBy("middle").collect():  # one row per character
        size += n * len(langs)
        if not ranges or size > PART_COSTS:
            ranges.append([middle, middle])
            size = n * len(langs)
        ranges[-1][1] = middle
    ranges[0][0], ranges[-1][1] = 0, 0xFFFF
    for one, following in zip(ranges, ranges[1:]):
        one[1] = following[0] - 1
    parts, sums = [], np.zeros((3, len(langs)))
    for first, last in ranges:
        grams = _by_language(counts.where(F.col("middle").between(first, last)).select("lang", "key", "n").toPandas(), langs)
        part, cost = fit_part(first, last, grams, _by_language(letters, langs))
        sums += [(grams[1] * cost ** power).sum(axis=0) for power in range(3)]
        parts.append(labelled.sparkSession.sparkContext.broadcast(part))
    usual = sums[1] / sums[0]
    return CharacterModels(langs, parts, usual, np.sqrt(np.maximum(sums[2] / sums[0] - usual ** 2, 0)))


def identify(docs: DataFrame, models: CharacterModels | None, id_col: str = "doc_id", text_col: str = "text",
             tolerance: float = 0.5, deviations: float = 4.0, carry: tuple[str, ...] = ()) -> DataFrame:
    """The most likely language of every whole text.

    The language with the lowest cost per character wins.  ``score`` is its
    share of the likelihood when a text weighs as much as the square root of
    its length.  A text is not ``accepted`` if it has no letter or costs more
    than the language's own text does, by ``tolerance`` of that cost plus
    ``deviations`` standard errors for its length.

    Returns the id column, ``lang_pred`` (``und`` with score 0 for null texts,
    texts without a letter, or when nothing was learned), ``score`` and
    ``accepted``, one row per input row.  The columns named in ``carry`` come
    back in the struct ``carried``, so that no join has to fetch them; other
    columns are ignored.
    """
    carried = [F.struct(*[F.col(f"`{column}`") for column in carry]).alias("carried")] if carry else []
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), *carried)
    if models is None:
        return rows.select(F.col("id").alias(id_col), F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"),
                           *["carried" for _ in carried])
    langs, usual, spread = models.langs, models.usual, models.spread
    kept = StructType([StructField(id_col, rows.schema["id"].dataType), *[rows.schema["carried"] for _ in carried]])
    result = StructType([*kept, *StructType.fromDDL("lang_pred string, score double, accepted boolean")])
    names = [id_col, *["carried" for _ in carried], "lang_pred", "score", "accepted"]

    def verdict(n: np.ndarray, costs: np.ndarray) -> list[pa.Array]:
        mean = costs / np.maximum(n, 1)[:, None]
        best = mean.argmin(axis=1)
        lowest = mean[np.arange(len(best)), best]
        score = 1 / np.exp((lowest[:, None] - mean) * np.sqrt(n)[:, None]).sum(axis=1)
        limit = usual[best] * (1 + tolerance) + deviations * spread[best] / np.sqrt(np.maximum(n, 1))
        return [pa.array([langs[b] if some else UNKNOWN for b, some in zip(best, n > 0)], pa.string()),
                pa.array(np.where(n > 0, score, 0.0)), pa.array((n > 0) & (lowest <= limit))]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, n, costs in _judged(batches, models.parts[0]):
            yield pa.RecordBatch.from_arrays([batch.column(0), *batch.columns[2:], *verdict(n, costs)], names)

    def judge_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            costs = batch.column(1).flatten().to_numpy().reshape(-1, len(langs))
            yield pa.RecordBatch.from_arrays([batch.column(2), *batch.columns[3:], *verdict(batch.column(0).to_numpy(), costs)], names)

    if len(models.parts) == 1:
        found = rows.mapInArrow(judge, result)
    else:
        rows = saved(rows.withColumn("row", F.monotonically_increasing_id()), "texts")  # every part reads the same row numbers
        costs = reduce(DataFrame.unionByName, [_text_costs(rows.select("row", "text"), part) for part in models.parts])
        sums = F.array(*[F.sum(F.get("costs", F.lit(j))) for j in range(len(langs))])
        costs = costs.groupBy("row").agg(F.sum("n").alias("n"), sums.alias("costs"))
        found = costs.join(rows, "row").select("n", "costs", "id", *["carried" for _ in carried]).mapInArrow(judge_sums, result)
    return found.select(id_col, "lang_pred", "score", "accepted", *["carried" for _ in carried])


def _judged(batches: Iterator[pa.RecordBatch], shared: Broadcast) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Parts of batches; for their second column's texts, how many n-grams a part of the models judges and their cost in each language."""
    for whole in batches:
        for start in range(0, whole.num_rows, _ROWS):
            batch = whole.slice(start, _ROWS)
            texts = batch.column(1).to_pylist()
            for part in _parts(texts):
                yield batch.slice(part.start, part.stop - part.start), *_summed(shared.value, texts[part])


def _text_costs(rows: DataFrame, shared: Broadcast) -> DataFrame:
    """Per row number: what a part of the models finds in the row's text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, n, sums in _judged(batches, shared):
            costs = pa.ListArray.from_arrays(pa.array(np.arange(len(n) + 1) * sums.shape[1], pa.int32()), pa.array(sums.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n), costs], ["row", "n", "costs"])

    return rows.mapInArrow(run, "row long, n long, costs array<double>")


def _summed(model: ModelPart, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    keys, ends = ngram_keys(texts)
    middle = keys >> np.uint64(16) & np.uint64(0xFFFF)
    mine = (middle >= model.first) & (middle <= model.last)
    keys, ends = keys[mine], np.concatenate([[0], np.cumsum(mine)])[np.concatenate([[0], ends])]
    sums = np.zeros((len(ends), model.costs[0].shape[1]))
    for start in range(0, len(keys), _CHARACTERS):  # one long text may fill several rounds
        different, place = np.unique(keys[start:start + _CHARACTERS], return_inverse=True)
        part = model.character_costs(different)[place]
        cuts = np.clip(ends - start, 0, len(part))
        running = np.concatenate([np.zeros((1, part.shape[1])), np.cumsum(part, axis=0, dtype=np.float64)])
        sums[1:] += running[cuts[1:]] - running[cuts[:-1]]
    return np.diff(ends), sums[1:]
