"""Spot fingerprints against plain Python. All texts are made up for the tests."""

import random
import re

from pyspark.sql import functions as F

from geotally.llm.spots import COMMON_WORDS, alike_documents, fingerprint_text, likeness, with_fingerprint
from tests.llm.helpers import docs_of, odd_docs, odd_texts


def chains(text):
    """The words of each signature, or all words where there is none."""
    words = re.findall(r"[^\W_]+", (text or "").lower())
    content = [i for i, w in enumerate(words) if w not in COMMON_WORDS]
    found = {(words[i - 1], *(words[j] for j in content[k:k + 3])) for k, i in enumerate(content)
             if i and words[i - 1] in COMMON_WORDS}
    return found or {tuple(words)}


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(COMMON_WORDS) if rng.random() < 0.4 else f"w{rng.randrange(300)}" for _ in range(n))


def texts():
    out = odd_texts() + ["the", "The the, a HOUSE", "no common here"]
    for seed in range(8):
        text = prose(seed, 40 * (seed + 1))
        out += [text, text.upper(), text + " the end of it all", prose(seed + 100, 20) + " " + text]
    return out


def jaccard(a, b):
    return len(a & b) / len(a | b)


def test_fingerprints_match_plain_python(spark):
    all_texts = texts()
    rows = with_fingerprint(docs_of(spark, all_texts)).orderBy("doc_id").select(
        F.size("spots").alias("n"), fingerprint_text(F.col("spots")).alias("print")).collect()
    sets = [chains(t) for t in all_texts]
    assert [r["n"] for r in rows] == [len(s) for s in sets]
    assert all(len(r["print"]) == 8 * r["n"] for r in rows)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            assert (rows[i]["print"] == rows[j]["print"]) == (a == b)


def test_search_finds_all_alike_documents(spark):
    all_texts = texts()
    docs = docs_of(spark, all_texts, clashes=True)
    sets = [chains(t) for t in all_texts]
    for least in (0.5, 0.8, 1.0):
        got = {(r["asked_id"], r["doc_id"]): r["likeness"] for r in alike_documents(docs.where("doc_id % 2 = 0"), docs, least).collect()}
        want = {(i, j): jaccard(a, b) for i, a in enumerate(sets) for j, b in enumerate(sets)
                if i % 2 == 0 and i != j and jaccard(a, b) >= least}
        assert got.keys() == want.keys() and all(abs(got[k] - want[k]) < 1e-12 for k in want)


def test_odd_rows_and_long_texts(spark):
    docs = odd_docs(spark)
    prints = with_fingerprint(docs)
    assert prints.columns == [*docs.columns, "spots"] and prints.where("size(spots) = 0").count() == 0
    assert prints.count() == docs.count()
    assert alike_documents(docs, docs).where("asked_id is null or doc_id is null").count() == 0
    assert with_fingerprint(docs.limit(0)).count() == alike_documents(docs.limit(0), docs).count() == 0
    long = docs_of(spark, [prose(1, 400_000), "the " * 400_000, "x" * 2_000_000, " " * 2_000_000])
    same = with_fingerprint(long).select(likeness(F.col("spots"), F.col("spots")).alias("s"))
    assert [r["s"] for r in same.collect()] == [1.0] * 4
