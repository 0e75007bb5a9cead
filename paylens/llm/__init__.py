"""Operators that prepare text corpora for training language models.

Every module holds one operator as functions on DataFrames, and a job that
applies it to the tables of a folder. Nothing outside this package needs it.
"""
