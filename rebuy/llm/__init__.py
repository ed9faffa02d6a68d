"""Preparing text corpora for language-model training.

Every operator takes and returns DataFrames and can be used alone; the named
jobs over a data folder are in ``rebuy.llm.queries``.  Nothing else in the
library imports this subpackage.
"""
