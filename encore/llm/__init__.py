"""Operators that prepare text for training language models: cleaning, deduplicating, scoring,
formatting and mixing of documents, web pages and conversations.

Functions that run in Python on the executors are sent there whole, so the package has to be
installed on the machine that starts a job only.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
