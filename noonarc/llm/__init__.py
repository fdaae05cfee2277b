"""Operators that prepare a text corpus for training a language model.

Each operator takes and returns DataFrames; ``jobs`` applies them to the tables in a data directory. Unless
documented otherwise, edge cases are handled as follows:

- Null text is treated as an empty string. Texts are never truncated.
- Rows with a null id are ignored because results cannot reference them.
- Extra columns are ignored regardless of their names. Filters pass them through unchanged.
- Empty input produces an empty result with the usual schema.
"""
