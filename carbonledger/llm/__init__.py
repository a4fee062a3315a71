"""Operators that prepare text and embeddings for language-model training.

Each module holds one operator: a general function over DataFrames, and the
job that applies it to a data folder. Shared helpers are in ``columnar``
(Arrow text handling), ``components`` (connected components), ``blocks``
(comparisons within groups) and ``byte_bpe`` (the tokenizer tables).
"""
