"""Operators that turn a raw text corpus into training data for language models.

Every operator takes a DataFrame and preserves its columns; an output column replaces an input column of the same
name. Operators may read their input more than once, so it must be deterministic. Intermediate results are
written to the shared directory, and losing an executor costs only recomputation.
"""

from pyspark import cloudpickle

import hearthstat

# Pickle functions by value so that the package does not have to be installed on executors.
cloudpickle.register_pickle_by_value(hearthstat)
