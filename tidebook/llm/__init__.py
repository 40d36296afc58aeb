"""Operators for preparing LLM training data from a web crawl.

Documents are rows with `doc_id` and `text`; some operators also need `lang` or `source`. Null text is always treated
as empty. Operators that add columns overwrite input columns of the same name and preserve all others.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
