"""Operators that prepare text corpora for model training, as Spark jobs.

Each module holds one operator with a general interface, and a thin job that
applies it to the tables of a dataset folder.
"""
