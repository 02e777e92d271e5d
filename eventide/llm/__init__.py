"""Operators that prepare training text for language models.

Every operator takes and returns DataFrames; ``jobs`` holds the ready-made
queries over a folder of tables.
"""
