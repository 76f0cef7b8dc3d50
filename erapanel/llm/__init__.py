"""Clean, deduplicate, score, mix and tokenize text corpora for training language models.

Each module contains one DataFrame operator or a shared helper. `queries` applies the operators to
a directory of tables. Nothing else in the library depends on this package.
"""
