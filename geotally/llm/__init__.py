"""Operators for preparing language-model training data at corpus scale.

Each module holds one operator and the named query that applies it to a
folder of Parquet tables (``documents``, ``embeddings``, ``benchmark``,
``labels``).  Documents are rows of ``doc_id, text, lang, source, n_chars``;
every operator reads the whole table and whole texts.
"""
