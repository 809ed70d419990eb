"""Operators that prepare a text corpus for language model training.

Each operator takes DataFrames and the names of the columns to process. Unless documented otherwise,
it returns one row per input row, including duplicates, with its output columns added. Output
columns overwrite input columns of the same name, other columns pass through, and empty input
produces empty output.

Nothing else in the library imports this package.
"""
