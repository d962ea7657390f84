"""LLM training data preparation: filtering, deduplication and tokenization.

Nothing else in the library depends on this package. The package's `README.md` describes the
operators, and `queries` applies each of them to a directory of tables.
"""
