"""Preparing text corpora for language-model training.

Each module holds one operator on DataFrames; ``jobs`` applies them to the
tables of a data folder with production settings.  Operators return a result
for every input row: null texts count as empty, other columns of the input
never clash with the operators' own, and an empty table gives an empty result.
"""
