"""Operators that prepare a text corpus for language-model training.

Nothing else in the library depends on this package. In addition to the core dependencies, it
requires ``tokenizers``, ``sentencepiece`` and ``xxhash`` on the executors.
"""
