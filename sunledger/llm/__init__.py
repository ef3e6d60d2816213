"""Preparing text corpora for training language models.

Every operator takes and returns DataFrames and runs on whole tables of any
size; ``queries`` holds ready-made jobs over the standard corpus tables.
"""
