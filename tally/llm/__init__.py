"""Operators that prepare text corpora for language-model training.

Each module holds one operator that takes and returns DataFrames;
``tally.llm.queries`` applies them to tables in a folder. Nothing outside
this subpackage imports it.
"""
