"""Preparation of text and embedding corpora for training language models.

Each module holds one operator over DataFrames and the job that applies it to a
folder of tables. Operators keep all rows: none samples, truncates or caps its input.
"""
