"""Operators that prepare a text corpus for language-model training.

Each module holds one operator on a frame of documents; ``queries`` applies them
to the tables of a folder.
"""
