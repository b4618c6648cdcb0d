"""Operators that prepare text corpora for language-model training.

Every operator takes and returns DataFrames and names its id and text columns as
arguments; :mod:`shopvalue.llm.queries` applies them to the corpus tables of a folder.
"""
