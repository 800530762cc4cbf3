"""Operators that prepare a text corpus for training language models. See this package's README.md."""
