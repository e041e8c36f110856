"""Preparing text corpora for language-model training: cleaning, deduplication, mixing, packing.

Every operator takes and returns DataFrames. ``documents`` tables have ``doc_id`` (long), ``text``
(string) and ``source`` (string); other columns may be present. Intermediate tables go to the
folder the cluster shares, named by ``spark.checkpoint.dir``.
"""
