"""Operators that prepare a text corpus for training a language model.

They build on the library's general helpers, and nothing else in the library depends on them.
"""
