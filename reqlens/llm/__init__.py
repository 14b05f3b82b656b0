"""Operators that prepare text corpora for training language models.

Each module is one operator over a table of documents, pages or vectors; the
rest of the library does not depend on them. ``queries`` applies each operator
to the tables of a folder and returns its result in digest columns.
"""

import sys

from pyspark import cloudpickle

# Tasks receive these functions with their code, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
