"""Preparing text for language-model training: scoring, filtering, deduplication, packing.

Each module is one operator with a general interface over DataFrames; ``queries`` applies
them to the ``documents`` table. Functions that run inside tasks are imported by name, so
ship the package to the executors (``--py-files``) on a cluster.
"""
