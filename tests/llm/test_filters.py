"""Toxicity, benchmark passages, licence notices, mixing and the whole pipeline."""

import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from geotally.llm import licenses, mixing, tiling, toxicity
from geotally.llm.words import PUNCTUATION, text_bytes, word_hashes
from tests.llm.helpers import docs_of, documents, odd_docs, odd_texts, prose


def test_held_out_toxicity(spark, sf001):
    scores = {r["doc_id"]: r for r in toxicity.toxicity_scores(spark, sf001).collect()}
    labels = pq.read_table(f"{sf001}/labels.parquet").to_pydict()
    held = [(scores[i]["score"], t) for i, t in zip(labels["doc_id"], labels["toxic"]) if scores[i]["held_out"]]
    toxic, clean = ([s for s, t in held if t == y] for y in (1, 0))
    better = sum((a > b) + 0.5 * (a == b) for a in toxic for b in clean)
    assert better / len(toxic) / len(clean) > 0.85
    assert all(0 <= r["score"] <= 1 for r in scores.values())


def test_toxicity_of_odd_rows(spark):
    odd = odd_docs(spark)
    labels = spark.createDataFrame([(i, 1, i % 2) for i in range(9)], "doc_id long, quality int, toxic int")
    assert toxicity.without_toxic(odd, labels).columns == odd.columns
    assert toxicity.without_toxic(odd, labels.limit(0)).count() == odd.count()
    assert toxicity.without_toxic(odd.limit(0), labels).count() == 0


def test_benchmark_passages(spark):
    items = [prose(i + 50, n) for i, n in enumerate((40, 20, 3, 1))] + [None, ""]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    words = items[0].split()
    texts = [f"{prose(1, 30)} {items[0].upper()}. {prose(2, 30)}",
             " ".join([*words[20:], "between", *words[:20]]),             # halves swapped
             " ".join([*words[:20], prose(4, 300)]),                      # only half of it
             f"{prose(3, 50)}, {items[2]}", items[1], prose(6, 500), *odd_texts()]
    for block in (32 << 20, 100):
        found = tiling.benchmark_leaks(docs_of(spark, texts, clashes=True), benchmark, block_bytes=block)
        got = {(r["doc_id"], r["item_id"]): r["tiles"] for r in found.where("item_id <> 3").collect()}
        assert got == {(0, 0): 1, (1, 0): 2, (3, 2): 1, (4, 1): 1}
    assert tiling.without_leaks(odd_docs(spark), benchmark.limit(0)).count() == odd_docs(spark).count()


def test_an_opening_that_many_items_share():
    opening = prose(7, 12)
    index = tiling.PassageIndex(list(range(20_001)), [f"{opening} q{i} {prose(i, 20)}" for i in range(20_000)] + [opening], 5)
    words, first = word_hashes(*text_bytes(pa.array([f"{prose(30_000, 30)} {opening} {prose(30_001, 30)}"] * 3)), PUNCTUATION)
    start = time.monotonic()
    assert list(index.leaks(words, first, 0.8)) == [(row, 20_000, 12, 12, 1) for row in range(3)]
    assert time.monotonic() - start < 2


def test_verbatim_benchmark_items_are_found(spark, sf001):
    items = pq.read_table(f"{sf001}/benchmark.parquet")["text"].to_pylist()
    expected = {i for i, t in documents(sf001).items() if any(x in (t or "") for x in items)}
    got = {r["doc_id"] for r in tiling.contaminated_documents(spark, sf001).collect()}
    assert expected <= got and len(got - expected) <= 2


def test_license_notices(spark):
    notice = licenses.TEMPLATES["MIT text"]
    texts = [f"é {prose(1, 20)}\n{licenses.TEMPLATES['MIT']}\nend", notice.replace("free of charge", "free of any charge"),
             "released under a different name", *odd_texts()]
    got = [tuple(r) for r in licenses.license_notices(docs_of(spark, texts)).collect()]
    at = texts[0].index("Released")
    assert (0, "MIT", 1.0, at, at + len("Released under the MIT License")) in got
    assert {(r[0], r[1]) for r in got} == {(0, "MIT"), (1, "MIT text")}


def test_parts_and_versions_of_licenses(spark):
    gpl, agpl, bsd = (licenses.TEMPLATES[f"{x} text"] for x in ("GPL-3.0", "AGPL-3.0", "BSD-3-Clause"))
    texts = ["This work is licensed under the GNU General Public License, version 2.", gpl, agpl, gpl[len(gpl) // 2:],
             bsd, licenses.TEMPLATES["ISC text"], "This work is licensed under the GNU General Public License, version 7.",
             f"{prose(1, 30)} {bsd[-500:]}", "Licensed under CC BY-NC 4.0.",
             "What is this?\nLicensed under the Apache License, Version 2.0."]
    got = {}
    for r in licenses.license_notices(docs_of(spark, texts)).collect():
        got.setdefault(r["doc_id"], []).append((r["license"], r["coverage"]))
    assert got[0] == [("GPL-2.0", 1.0)] and got[8] == [("CC-BY-NC-4.0", 1.0)] and 6 not in got
    assert got[9] == [("Apache-2.0", 1.0)]
    assert [max(got[i], key=lambda x: x[1])[0] for i in (1, 2, 3, 4, 5)] == [
        "GPL-3.0 text", "AGPL-3.0 text", "GPL-3.0 text", "BSD-3-Clause text", "ISC text"]
    assert "BSD-3-Clause text" in got[7][0][0] and got[7][0][1] < 0.8


def filled(sizes, weights, most):
    """Targets by sharing again and again."""
    target, open_, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while True:
        share = left / sum(weights[i] for i in open_) if open_ else 0
        full = {i for i in open_ if share * weights[i] > most * sizes[i]}
        if not full:
            return [share * weights[i] if i in open_ else target[i] for i in range(len(sizes))]
        for i in full:
            target[i] = float(most * sizes[i])
            left -= target[i]
        open_ -= full


@pytest.mark.parametrize("sizes", [[1, 1000, 1000], [10, 2, 900, 5, 0, 7], [5], [0, 0]])
def test_source_targets(spark, sizes):
    rows = [(f"s{i}" if i else None, n) for i, n in enumerate(sizes)]
    got = {r["source"]: r["target"] for r in mixing.source_targets(
        spark.createDataFrame(rows, "source string, size long")).collect()}
    order = [*range(1, len(sizes)), 0]
    expected = filled([sizes[i] for i in order], [(5, 2, 1)[k % 3] for k in range(len(order))], 3)
    assert [got[rows[i][0]] for i in order] == pytest.approx(expected)


def test_mix_repeats_documents(spark):
    odd = odd_docs(spark)
    plan = {(r["document"]["doc_id"], r["copies"]) for r in mixing.mixing_plan(odd).collect()}
    mixed = mixing.mix_documents(odd)
    assert mixed.columns == odd.columns
    assert plan == {(r["document"]["doc_id"], r["copies"]) for r in mixing.mixing_plan(odd).collect()}
    assert all(copies <= 3 for _, copies in plan)
    assert mixing.mix_documents(odd.limit(0)).count() == 0


def test_pipeline_runs_through(spark, sf001):
    import corpus_pipeline

    documents_ = spark.read.parquet(f"{sf001}/documents.parquet")
    docs = documents_
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001)
        assert docs.columns == documents_.columns
    assert corpus_pipeline.run(spark, sf001).select("doc_id").distinct().count() > 500
