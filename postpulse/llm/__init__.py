"""Preparation of language-model training data from tables of documents.

Ten operators over documents, embeddings and conversations. Each module holds
one operator, which works on a DataFrame and names its columns by parameter,
and a ``run_<name>(spark, source_dir)`` that applies it to a whole stored table.
"""
