"""Operators for preparing text, page and vector corpora at scale.

Each module holds one operator with its own interface; ``queries`` holds the
jobs that apply the operators to the tables below a folder.
"""
