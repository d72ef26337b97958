"""Preparation of text corpora for training language models.

Each module holds one operator: a function from DataFrames to a DataFrame that
does the whole job, plus a function of ``(spark, root)`` that applies it to the
``documents`` table below ``root`` with production settings.
"""
