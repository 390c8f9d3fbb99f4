"""Operators that prepare text corpora for language-model training.

Each module holds one operator over DataFrames; :mod:`friendgraph.llm.queries`
applies them to the standard tables. Nothing outside this package imports it.
"""
