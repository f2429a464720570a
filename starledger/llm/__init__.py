"""Operators that prepare a text corpus for language-model training.

Each module holds one operator on DataFrames and a report function of ``(spark, folder)`` that
applies it to a whole table. Nothing else in the package imports this one.
"""
