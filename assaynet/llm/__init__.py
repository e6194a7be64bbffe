"""Operators that turn web pages and documents into training data for language models.

Unless documented otherwise, every operator treats null text as an empty string, processes text of
any length without truncation, and returns an empty result for empty input. Operators that add
columns preserve every input row, including duplicates, and overwrite columns of the same name.
"""
