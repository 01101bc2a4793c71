"""Operators that prepare text and embeddings as training data for language models.

Each operator module takes and returns DataFrames and does its work in Spark
jobs; :mod:`blotter.llm.queries` applies them to whole tables. Nothing else in
the library imports this subpackage.
"""
