"""Operators that prepare text corpora for training language models.

Every operator takes and returns DataFrames. ``jobs`` applies them to a corpus
folder; ``corpus_pipeline.py`` at the repository top chains some of them.
"""
