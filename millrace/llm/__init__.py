"""Operators that prepare text for training language models.

Nothing else in Millrace depends on this package. It has two kinds of operators:

- Row-level operators add columns to the input and preserve every row, including duplicates. Result
  columns overwrite input columns of the same name, and all other columns pass through.
- Cross-row operators return a narrow table keyed by id, and read only the columns that they
  explicitly reference.

Null text is always treated as empty, text is processed in full regardless of length, and empty
input produces empty output.
"""

from millrace.session import register_pickle_by_value

register_pickle_by_value(__name__)
