"""Operators for preparing language-model training data: documents, conversations and vectors.

Every operator takes a DataFrame and returns one. Python code runs inside tasks on Arrow batches;
Spark partitions, shuffles and joins. Nothing here is imported by the rest of the library.
"""
