"""Operators and jobs that prepare web text for language-model training.

Each module holds one operator over DataFrames and the job that applies it to the tables of
a folder. Nothing else in the library imports this package.
"""
