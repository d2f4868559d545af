"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operation on a table of documents, pages or vectors;
``jobs`` applies them to a folder of tables. Nothing else in the library
depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with them, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
