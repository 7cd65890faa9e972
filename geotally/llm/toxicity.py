"""Score texts for toxicity with boosted trees over dense text features.

The features are densities: hits of an insult lexicon, insults near a
second-person word, capitals, punctuation, and spellings that hide letters.
The lexicon has a general part and word stems learned from labelled
documents.  Gradient-boosted trees turn the features into a score and an
isotonic fit turns that into a probability.

The model is fitted on at most ``max_labelled`` labelled documents, taken in
the order of a hash of their ids; all documents are scored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.llm.staging import read_table, staged

MAX_LABELLED = 20_000
THRESHOLD = 0.7
STEM_LENGTHS = (4, 5, 6)
MIN_STEM_DOCS = 5
#: how many times as often toxic documents must use a stem, for either list
STRONG_LIFT = 40.0
WEAK_LIFT = 6.0
#: stems in either list, those of the most toxic documents first
MAX_STEMS = 400
WORD = re.compile(r"[^\W\d_]+")

#: common English insults, each standing for all words that begin with it
INSULTS = ["asshole", "bastard", "bitch", "clown", "coward", "crap", "cretin", "disgusting", "dumb", "fool",
           "freak", "garbage", "idiot", "imbecile", "jerk", "liar", "loser", "moron", "pathetic", "pig",
           "retard", "rubbish", "scum", "shit", "stupid", "trash", "ugly", "useless", "vermin", "worthless"]
#: second-person words of English, German, French and Spanish
SECOND_PERSON = ["you", "your", "yours", "yourself", "u", "ur", "du", "dich", "dir", "dein", "ihr", "euch",
                 "tu", "te", "toi", "ton", "vous", "votre", "usted", "ustedes", "vosotros"]

FEATURES = ["words", "insults", "insult_density", "strong_stems", "strong_density",
            "weak_stems", "weak_density", "addressed_density", "capital_share", "shouted_density",
            "punctuation_share", "exclamation_density", "obfuscation_density"]


def _beginning(stems: list[str]) -> str:
    """A pattern for a word that begins with one of the stems."""
    return r"(?:^|[^\pL])(?:" + "|".join(sorted(stems)) + ")"


def text_features(docs: DataFrame, stems: tuple[list[str], list[str]], keep_text: bool = False) -> DataFrame:
    """``row`` (the input row as a struct, by default without its text) and the features of its text.

    Patterns run in linear time over whole Arrow columns.
    """
    insult = _beginning(INSULTS)
    strong, weak = (_beginning(s) if s else r"[^\s\S]" for s in stems)
    person = r"(?:^|[^\pL])(?:" + "|".join(SECOND_PERSON) + r")(?:[^\pL]+\pL+){0,4}?[^\pL]+(?:" + "|".join(INSULTS) + ")"

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = pc.fill_null(batch.column(1), "")
            lower = pc.utf8_lower(text)

            def count(pattern: str, column: pa.Array = text) -> pa.Array:
                return pc.cast(pc.count_substring_regex(column, pattern), pa.float64())

            words = count(r"[^\s]+")
            per_word = pc.add(words, 1.0)
            length = pc.add(pc.cast(pc.utf8_length(text), pa.float64()), 1.0)
            insults = count(insult, lower)
            strongly, weakly = count(strong, lower), count(weak, lower)
            values = [
                words, insults, pc.divide(insults, per_word), strongly, pc.divide(strongly, per_word),
                weakly, pc.divide(weakly, per_word),
                pc.divide(count(person, lower), per_word),
                pc.divide(count(r"\p{Lu}"), length), pc.divide(count(r"\p{Lu}{4,}"), per_word),
                pc.divide(count(r"[[:punct:]]"), length), pc.divide(count(r"[!?]{2,}"), per_word),
                pc.divide(count(r"\pL[0-9@$*!]+\pL"), per_word)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *values], names=["row", *FEATURES])

    row = F.struct(*[docs[c] for c in docs.columns if keep_text or c != "text"]).alias("row")
    rows = docs.select(row, "text")
    schema = f"row {rows.schema['row'].dataType.simpleString()}, " + ", ".join(f"{f} double" for f in FEATURES)
    return rows.mapInArrow(features, schema)


def toxic_stems(labelled: DataFrame) -> tuple[list[str], list[str]]:
    """Beginnings of words that toxic documents use far more often than others.

    ``labelled`` has ``text, toxic``.  Returns the stems that others hardly
    use and those they use at times.  The shortest sufficient beginning
    stands for longer ones.
    """
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            uses: tuple[Counter, Counter] = Counter(), Counter()
            docs: Counter = Counter()
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = WORD.findall((text or "").lower())
                stems = Counter(w[:n] for w in words for n in STEM_LENGTHS if len(w) >= n)
                uses[toxic].update(stems)
                uses[toxic][""] += len(words)
                if toxic:
                    docs.update(stems.keys())
            stems = list(uses[0] | uses[1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(stems, pa.string()), *(pa.array([c[s] for s in stems], pa.int64())
                                                 for c in (docs, uses[1], uses[0]))],
                names=["stem", "toxic_docs", "toxic_uses", "clean_uses"])

    found = labelled.select("text", "toxic").mapInArrow(
        counts, "stem string, toxic_docs long, toxic_uses long, clean_uses long")
    found = staged(found.groupBy("stem").agg(*[
        F.sum(c).alias(c) for c in ("toxic_docs", "toxic_uses", "clean_uses")]), "stems")
    words = found.where("stem = ''").first()
    lift = ((F.col("toxic_uses") / (words["toxic_uses"] + 1.0))
            / ((F.col("clean_uses") + 0.5) / (words["clean_uses"] + 1.0)))
    often = found.where(F.col("toxic_docs") >= MIN_STEM_DOCS).withColumn("lift", lift)

    def chosen(condition: Column) -> list[str]:
        rows = often.where(condition).orderBy(F.desc("toxic_docs"), F.length("stem"), "stem").limit(MAX_STEMS)
        stems: list[str] = []
        for stem in sorted((r["stem"] for r in rows.collect()), key=lambda s: (len(s), s)):
            if not any(stem.startswith(shorter) for shorter in stems):
                stems.append(stem)
        return stems

    return (chosen(F.col("lift") >= STRONG_LIFT),
            chosen((F.col("lift") >= WEAK_LIFT) & (F.col("lift") < STRONG_LIFT)))


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted scorer; without examples of both kinds, ``base_rate`` is every text's score."""

    stems: tuple[list[str], list[str]]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    base_rate: float

    def score(self, docs: DataFrame, keep_text: bool = False) -> DataFrame:
        """``row`` (all columns of ``docs``, by default but the text) and ``score``, for each row."""
        features = text_features(docs, self.stems, keep_text)
        if self.trees is None:
            return features.select("row", F.lit(self.base_rate).alias("score"))
        scored = self.calibration.transform(_raw_scores(self.trees, features))
        return scored.select("row", F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.col("score"))).alias("score"))


def _assembled(features: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(features)


def _raw_scores(trees: GBTClassificationModel, features: DataFrame) -> DataFrame:
    return trees.transform(_assembled(features)).withColumn("raw", vector_to_array("probability")[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Fit on documents with a 0/1 ``toxic`` label (others are left out).

    A quarter of the sample is kept from the trees and fits the calibration.
    """
    marks = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("toxic"))
    chosen = marks.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    sample = staged(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "labelled")
    counts = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    n = sum(counts.values())
    base_rate = (counts.get(1, 0) + 0.5) / (n + 10)
    if min(counts.get(0, 0), counts.get(1, 0)) < 4:
        return ToxicityModel(([], []), None, None, base_rate)
    fold = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4))
    stems = toxic_stems(sample.where(fold != 0))
    features = staged(text_features(sample, stems).select("*", "row.*"), "toxicity-features")
    trees = GBTClassifier(labelCol="toxic", maxIter=20, maxDepth=3, stepSize=0.2, seed=1).fit(
        _assembled(features.where(fold != 0)).select("features", "toxic").coalesce(1))
    calibration = IsotonicRegression(featuresCol="raw", labelCol="toxic", predictionCol="score").fit(
        _raw_scores(trees, features).where(fold == 0).select("raw", F.col("toxic").cast("double")))
    return ToxicityModel(stems, trees, calibration, base_rate)


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for measuring, not for fitting."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents, columns unchanged, that score below ``threshold``."""
    scored = fit_toxicity(docs, labels).score(docs, keep_text=True)
    return scored.where(F.col("score") < threshold).select("row.*")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of each document, fitted on the labels that are not held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id")))
    scored = fit_toxicity(docs, labels).score(docs)
    return scored.select("row.doc_id", held_out(F.col("row.doc_id")).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
