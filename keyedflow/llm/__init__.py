"""Operators for preparing large text corpora for model training.

Every operator is a function from DataFrames to a DataFrame.  They share a
few conventions: a null text counts as an empty one, words are runs of
characters other than ASCII white space, only the columns an operator names
are read (so further columns, whatever their names, do no harm), and an
empty table gives an empty result with the same columns.
"""
