"""Search for credentials in texts, with a trained filter against false alarms."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.pipeline import Pipeline
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.tables import saved

_SEPARATORS = r"[\x20\x09-\x0D]+"
_NAMES_A_SECRET = "secret|token|passw|pwd|credential|auth|bearer|private|api_?-?key|access_?-?key"
_KEY = "[A-Za-z0-9+/_-]"
_NAME = rf"(?<!{_KEY})(?i:{_KEY}*?(?:{_NAMES_A_SECRET}){_KEY}*+)[\"'`\])]*+"
_ASSIGNED = rf"{_NAME}\s*+[=:]++>?\s*+(?i:(?:bearer|basic)\s++)?[\"'`(\[]*+"
#: What follows a name of a secret and = or :, up to the closing quote, the next such name or the end of the word.
_VALUE = rf"(?!(?i:bearer|basic)(?:\s|$))(?!{_NAME}[=:])(?:(?<=\")[^\s\"]+(?=\")|(?<=')[^\s']+(?=')|\S+?(?=[\"'`)\],;.]*+(?:\s|$)|[&;,?][\"'{{]*+{_NAME}[=:]))"
#: A value given to a secret, a run of 12 or more key characters that holds a digit, or a key with a known beginning.
CANDIDATE = (rf"{_ASSIGNED}{_VALUE}|(?<!{_KEY})(?=[A-Za-z+/_-]*[0-9]){_KEY}{{12,}}"
             rf"|(?<!{_KEY})(?:A[KS]IA[A-Z0-9]{{16}}|gh[pousr]_[A-Za-z0-9]{{36}}|xox[abprs]-[A-Za-z0-9-]{{10,}}|AIza[A-Za-z0-9_-]{{35}})(?!{_KEY})")
#: Words that end with the name of a secret and = or :, so that the next word is its value.
_ASSIGNS_NEXT = rf"{_NAME}\s*+[=:]++>?(?i:\s++(?:bearer|basic))?$"
_NAMES_A_NUMBER = "commit|sha|md5|hash|digest|checksum|uuid|build|version|order|invoice|ticket|session|path|file"
#: Labelled findings to learn from, and words in the dictionary that comes with them.
TRAINING_ROWS, DICTIONARY_WORDS = 20_000, 1_000
FEATURES = ["length", "transitions", "digits", "capitals", "different", "dictionary", "path", "names_secret", "names_number", "assigned", "marks"]


def candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *columns: str) -> DataFrame:
    """Every candidate in the whole texts: id, ``word`` (its place), ``value``, and the text just before it."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), *columns).where(F.col("text").rlike(CANDIDATE))
    words = rows.select("id", *columns, F.split("text", _SEPARATORS).alias("words"))
    near = lambda i: F.concat_ws(" ", F.get("words", i - 2), F.get("words", i - 1))
    own = lambda i: F.get("words", i)

    def complete(i: Column) -> Column:
        """The word, after a name of a secret if the words before give it to one."""
        ends = F.get("words", i - 1).rlike(r"(?i)[=:]>?$|^(?:bearer|basic)$") & near(i).rlike(_ASSIGNS_NEXT)
        starts = own(i).rlike("^[=:]+>?[^=:>]") & F.get("words", i - 1).rlike(_NAME + "$")
        return F.when(ends, F.concat(F.lit("secret="), own(i))).when(starts, F.concat(F.lit("secret"), own(i))).otherwise(own(i))

    places = F.filter(F.sequence(F.lit(0), F.size("words") - 1), lambda i: complete(i).rlike(CANDIDATE))
    found = words.select("id", *columns, "words", F.explode(places).alias("word"))
    word = F.col("word")
    values = found.select("id", *columns, word.cast("long").alias("word"), own(word).alias("own"), near(word).alias("near"),
                          F.posexplode(F.regexp_extract_all(complete(word), F.lit(CANDIDATE), F.lit(0))).alias("part", "value"))
    values = values.withColumn("value", F.regexp_replace("value", "^" + _ASSIGNED, ""))
    return values.withColumn("near", F.lower(F.concat_ws(" ", "near", F.expr("substring_index(own, value, 1)")))).drop("own")


def _share(part: Column) -> Column:
    return part / F.length("value")


def _features(found: DataFrame, dictionary: list[str]) -> DataFrame:
    """Numbers that tell a credential from other long strings."""
    classes = F.col("value")
    for run, letter in (("[a-z]+", "a"), ("[A-Z]+", "A"), ("[0-9]+", "0")):
        classes = F.regexp_replace(classes, run, letter)
    known = F.array(*map(F.lit, dictionary)) if dictionary else F.array().cast("array<string>")
    words = F.split(F.lower("value"), "[^a-z]+")
    covered = F.aggregate(words, F.lit(0), lambda total, word: total + F.when(F.array_contains(known, word), F.length(word)).otherwise(0))
    values = {
        "length": F.length("value"), "transitions": _share(F.length(classes)), "digits": _share(F.regexp_count("value", F.lit("[0-9]"))),
        "capitals": _share(F.regexp_count("value", F.lit("[A-Z]"))), "different": _share(F.size(F.array_distinct(F.split("value", "")))),
        "dictionary": _share(covered), "path": F.regexp_count("value", F.lit("[/_-]")),
        "names_secret": F.col("near").rlike(_NAMES_A_SECRET), "names_number": F.col("near").rlike(_NAMES_A_NUMBER),
        "assigned": F.col("near").rlike(r"(?:secret|token|passw|pwd|credential|private|key)[a-z0-9_-]*[\"'`\])]*\s*[=:]"),
        "marks": _share(F.regexp_count("value", F.lit("[^A-Za-z0-9]"))),
    }
    return found.withColumns({name: values[name].cast("double") for name in FEATURES})


class SecretFilter:
    """A random forest over candidates, and the dictionary its features use."""

    def __init__(self, model: PipelineModel, dictionary: list[str]):
        self.model, self.dictionary = model, dictionary

    def probability(self, found: DataFrame) -> DataFrame:
        scored = self.model.transform(_features(found, self.dictionary))
        secret = F.coalesce(F.get(vector_to_array("probability"), F.lit(1)), F.lit(0.0))  # absent if no credential was learned
        return scored.withColumn("probability", secret).select(*found.columns, "probability")


def train_filter(labelled: DataFrame, text_col: str = "text", label_col: str = "is_secret", seed: int = 0) -> SecretFilter | None:
    """Learn from labelled findings: texts with one candidate each and whether it is a credential.

    At most ``TRAINING_ROWS`` rows are used, chosen by a hash of their text, so
    that a rerun learns the same.  The dictionary holds the most frequent
    words of those texts.  Without any candidate there is nothing to learn and
    the result is None.
    """
    rows = saved(labelled.select(F.xxhash64(text_col).alias("row"), F.col(text_col).alias("text"), F.col(label_col).cast("double").alias("label"))
                 .where("text IS NOT NULL AND label IS NOT NULL").orderBy("row", "text", "label").limit(TRAINING_ROWS), "findings")
    words = rows.select(F.explode(F.split(F.lower("text"), "[^a-z]+")).alias("w")).where("length(w) > 3")
    dictionary = [r["w"] for r in words.groupBy("w").count().orderBy(F.desc("count"), "w").limit(DICTIONARY_WORDS).collect()]
    found = saved(_features(candidates(rows, "row", "text", "label"), dictionary), "findings")
    if found.isEmpty():
        return None
    forest = RandomForestClassifier(numTrees=40, maxDepth=8, seed=seed)
    model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(found)
    return SecretFilter(model, dictionary)


def find_secrets(docs: DataFrame, secret_filter: SecretFilter | None, id_col: str = "doc_id", text_col: str = "text", least: float = 0.5) -> DataFrame:
    """Credentials in every whole text.

    Returns one row per finding that the filter gives at least ``least``: the
    id column, ``word`` (the place of its word, from 0), ``part`` (its place
    in that word), ``value_sha256`` (not the credential itself), ``length``
    and ``probability``.  Null and empty texts have no findings; repeated rows
    are reported each.  Without a filter every candidate is a finding, of
    probability NULL.  Other columns are ignored.
    """
    found = candidates(docs, id_col, text_col)
    if secret_filter is None:
        scored = found.withColumn("probability", F.lit(None).cast("double"))
    else:
        scored = secret_filter.probability(found).where(F.col("probability") >= least)
    return scored.select(
        F.col("id").alias(id_col), "word", "part", F.sha2("value", 256).alias("value_sha256"), F.length("value").alias("length"), "probability")
