"""Operators that prepare text corpora for training language models.

All operators follow the same conventions. A document table has an integer `doc_id` and a `text`
column. Together they form a composite key, so IDs may be null or duplicated, and rows that match on
both are treated as one document. Extra columns may have any name. When an operator passes them
through, any column it adds overwrites an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's code by value so that it need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
