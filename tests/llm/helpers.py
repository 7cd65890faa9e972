"""Small document tables that the tests make up, with awkward rows among them."""

import hashlib
import random

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
#: columns that operators use for themselves
CLASHES = ["document", "row", "size", "score", "node", "grp", "copies", "kept", "lines", "dropped", "n_docs"]


def docs_of(spark, texts, clashes=False):
    """Documents numbered from 0, dealt to three sources."""
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, DOCS)
    if clashes:
        for c in CLASHES:
            df = df.selectExpr("*", f"'x' as `{c}`")
    return df


def prose(seed, n_words, vocabulary=400):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def odd_texts():
    return [None, "", " \n\t ", "one", "Ünï cödé 😀 text", "a\r\nb\n", prose(1, 60), prose(1, 60), "x" * 5000]


def odd_docs(spark):
    """Null ids, nulls in every column, repeated rows and clashing extra columns."""
    df = docs_of(spark, odd_texts(), clashes=True)
    nothing = df.limit(1).selectExpr(*[f"cast(null as {t}) as `{c}`" for c, t in df.dtypes])
    return df.unionByName(nothing).unionByName(nothing).unionByName(df.where("doc_id = 6"))


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def documents(sf001):
    import pyarrow.parquet as pq

    table = pq.read_table(f"{sf001}/documents.parquet", columns=["doc_id", "text"])
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
