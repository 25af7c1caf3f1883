"""Operators for preparing text corpora that language models are trained on.

Each module holds one operator with its general interface and a thin ``run_<name>(spark, folder)``
job over the tables of a folder.  Nothing else in the library imports this subpackage.
"""
