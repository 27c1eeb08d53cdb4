"""Operators for preparing text corpora: language, duplicates, quality, mixing, tokens, archives.

Every operator takes and returns DataFrames (or builds a column expression) and works on
whole texts. Jobs over a folder of raw tables take ``(spark, root)``.
"""
