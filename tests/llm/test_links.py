"""Joins on similarity against comparing everything with everything."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from geotally.llm import embeddings, jaccard
from geotally.llm.components import connected_components
from geotally.llm.cuckoo import CuckooFilter
from geotally.llm.words import PUNCTUATION, word_hashes, text_bytes
from tests.llm.helpers import docs_of, documents, odd_docs, odd_texts, prose


def classes(n, links):
    label = list(range(n))
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != label[b]
            label[a] = label[b] = low
    return label


def shingles(text, n):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\r\x0b\x0c":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def expected_groups(texts, n, percent):
    sets = [shingles(t, n) for t in texts]
    links = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and sets[j]
             and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
    return [(i, len(s), c) for i, (s, c) in enumerate(zip(sets, classes(len(sets), links)))]


def edited(text, seed, n):
    rng = np.random.default_rng(seed)
    words = text.split()
    for at in rng.integers(0, len(words), n):
        words[at] = f"e{rng.integers(1000)}"
    return " ".join(words)


def test_similar_documents_match_brute_force(spark):
    texts = odd_texts()
    for base in range(12):
        text = prose(base, [6, 12, 30, 80, 300, 900][base % 6])
        texts += [text] + [edited(text, k, 1 + k * len(text.split()) // 150) for k in range(10)]
    # chains: each is near the one before it only
    for k in range(8):
        texts.append(edited(texts[-1], k, 2))
    for words, percent in ((4, 85), (5, 80)):
        got = jaccard.near_copy_groups(docs_of(spark, texts, clashes=True), jaccard.Similarity(words, percent))
        assert sorted(map(tuple, got.collect())) == expected_groups(texts, words, percent)


def test_groups_larger_than_a_block(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK", 5)
    monkeypatch.setattr(jaccard, "PARTNERS", 3)
    text = prose(3, 100)
    texts = [edited(text, k, k % 9) for k in range(60)]
    got = jaccard.near_copy_groups(docs_of(spark, texts), jaccard.Similarity(4, 85))
    assert sorted(map(tuple, got.collect())) == expected_groups(texts, 4, 85)


def test_words_of_very_many_sets_are_dealt_to_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "SAMPLED", 1)
    text = prose(4, 500)
    texts = [edited(text, k, k % 12) for k in range(90)] + [prose(k, 40) for k in range(20)]
    docs, like = docs_of(spark, texts), jaccard.Similarity(4, 85)
    hot = jaccard.hot_words(jaccard.shingle_profiles(docs, like))
    assert hot and jaccard.hot_words(jaccard.shingle_profiles(docs.where("doc_id >= 90"), like)) == []
    words = jaccard.sketch_words(docs, like)
    groups = {}
    for r in jaccard.candidate_groups(words, hot).collect():
        groups.setdefault(r["grp"], set()).add(r["node"])
    for word in hot[:20]:
        assert groups[word] == {r["node"] for r in words.where(words["word"] == word).collect()}
    got = jaccard.near_copy_groups(docs, like)
    assert sorted(map(tuple, got.collect())) == expected_groups(texts, 4, 85)


def test_long_texts_may_join_by_fewer_words(spark):
    texts = [edited(prose(5, 3000), k, 20 * k) for k in range(12)]
    for joined in (None, 64):
        got = jaccard.near_copy_groups(docs_of(spark, texts), jaccard.Similarity(4, 85, joined))
        assert sorted(map(tuple, got.collect())) == expected_groups(texts, 4, 85)


def test_similar_documents_odd_rows(spark):
    odd = odd_docs(spark)
    assert jaccard.near_copy_groups(odd).count() == odd.count()
    kept = jaccard.without_near_copies(odd)
    assert kept.columns == odd.columns and kept.where("doc_id = 7").count() == 0
    assert jaccard.without_near_copies(odd.limit(0)).count() == 0


def test_words_do_not_depend_on_slabs(monkeypatch):
    texts = [*odd_texts(), "A" * 300 + " b", "tail Word"]
    whole = word_hashes(*text_bytes(pa.array(texts)), PUNCTUATION)
    monkeypatch.setattr("geotally.llm.words.SLAB", 64)
    cut = word_hashes(*text_bytes(pa.array(texts)), PUNCTUATION)
    assert all((a == b).all() for a, b in zip(whole, cut))


def test_components(spark):
    rng = np.random.default_rng(5)
    links = [(int(a), int(b)) for a, b in rng.integers(0, 300, (220, 2))] + [(i, i + 1) for i in range(300, 340)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = classes(341, links)
    assert got == {n: expected[n] for a, b in links if a != b for n in (a, b)}


def test_cuckoo_filter_takes_keys_back():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**63, 5000).astype(np.uint64))
    cuckoo = CuckooFilter.of(keys)
    assert cuckoo.contains(keys).all()
    assert cuckoo.contains(keys + np.uint64(1)).mean() < 0.01
    cuckoo.remove(keys[:2500])
    assert cuckoo.contains(keys[2500:]).all() and cuckoo.contains(keys[:2500]).mean() < 0.01
    assert np.count_nonzero(cuckoo.table) == len(keys) - 2500


def test_embeddings_match_brute_force(spark, sf001):
    table = pq.read_table(f"{sf001}/embeddings.parquet").to_pydict()
    rows = list(zip(table["vec_id"], table["embedding"], table["label"]))
    rng = np.random.default_rng(2)
    base = rng.normal(size=(30, 64))
    near = [b + rng.normal(size=64) * s for b in base for s in np.linspace(0, 0.6, 12)]
    rows += [(10_000 + i, [float(x) for x in v], i % 2) for i, v in enumerate(near)]
    bad = [None, [], [0.0] * 64, [None] + [1.0] * 63, [float("nan")] * 64, [float("inf")] + [1.0] * 63]
    rows += [(20_000 + i, v, 1) for i, v in enumerate(bad)]
    rows += [(30_000 + i, [1.0] * 64, label) for i, label in enumerate([1, 1, 2, None, None])]
    rows += [(40_000, [1.0, 2.0], 1), (40_001, [1.0, 2.1], 1), (40_002, [2.0e-30, 4.0e-30], 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = {r[0]: tuple(r[1:]) for r in embeddings.near_copies(df).collect()}

    usable = {i: np.array(v, np.float32).astype(float) for i, (_, v, label) in enumerate(rows)
              if label is not None and v and None not in v and np.isfinite(v).all() and np.any(v)}
    links = [(i, j) for i in usable for j in usable if j < i and rows[i][2] == rows[j][2]
             and len(usable[i]) == len(usable[j])
             and usable[i] @ usable[j] / np.linalg.norm(usable[i]) / np.linalg.norm(usable[j]) >= 0.93]
    label = classes(len(rows), links)
    degree = np.bincount(np.array(links).ravel(), minlength=len(rows))
    assert got == {r[0]: (degree[i], rows[label[i]][0], label[i] == i) for i, r in enumerate(rows)}


def test_deep_trees_find_links_and_keep_leaves_small(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "LEAF", 40)
    monkeypatch.setattr(embeddings, "FITTED", 20)
    monkeypatch.setattr(embeddings, "TOP_LEVELS", 3)
    rng = np.random.default_rng(8)
    # pairs around the threshold, and one cluster that cuts go through
    base = rng.normal(size=(1200, 64))
    near = base + rng.normal(size=base.shape) * rng.uniform(0, 0.4, (1200, 1))
    cluster = rng.normal(size=64) + rng.normal(size=(300, 64)) * 0.3
    vectors = np.concatenate([base, near, cluster]).astype(np.float32)
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    degree = (unit @ unit.T >= 0.93).sum(axis=1) - 1
    found = np.zeros(len(rows), int)
    for r in embeddings.near_copies(df).collect():
        found[r["vec_id"]] = r["n_links"]
    assert (found <= degree).all()
    assert found[:2400].sum() >= 0.9 * degree[:2400].sum() and found[2400:].sum() >= 0.9 * degree[2400:].sum()

    nodes = df.selectExpr("vec_id as node", "size(embedding) as dims", "embedding")
    [trees] = embeddings.fit_forest(nodes, 0.93).values()
    for tree in trees:
        row, leaf = tree.leaves(unit[:2400])
        assert leaf.max() >= 1 << 6 and np.bincount(leaf).max() < 400


def test_embeddings_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert embeddings.near_copies(empty).count() == 0


def test_shingle_sizes_of_real_texts(spark, sf001):
    texts = documents(sf001)
    got = {r["doc_id"]: r["n_shingles"] for r in jaccard.similar_documents(spark, sf001).collect()}
    assert got == {i: len(shingles(t, 4)) for i, t in texts.items()}
