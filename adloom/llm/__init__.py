"""Operators that turn raw text and web pages into training data for language models.

Nothing else in the library depends on this package. Its executor-side helpers are pickled by value
with each job, so executors need numpy, pyarrow and the tokenizer libraries, but not adloom itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
