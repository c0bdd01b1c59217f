"""Preparing text corpora for language-model training.

Each module holds one operator over a DataFrame of documents; ``jobs`` applies
them to the stored tables. Operators that run Python do so in Arrow batches
inside tasks; Spark partitions, shuffles and joins the data.
"""
