"""Text preprocessing for LLM training: extraction, filtering, deduplication, tokenization and data layout.

Operators take and return DataFrames. ``queries`` applies each to a whole table, and ``corpus_pipeline``
chains five of them. Nothing else in the library depends on this package.

All operators process full documents, treat null text as empty, and return no rows for empty input. Columns
that an operator does not use may have any name, type and nullability; they are ignored or passed through.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
