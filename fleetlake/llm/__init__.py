"""Operators that prepare text and vectors for language-model training.

Each module holds one operator.  Its functions take DataFrames and return
DataFrames; a function named ``*_report`` or ``*_table`` applies the operator
to the tables of a folder with the settings meant for production.

Python workers run functions of these modules, so the package is shipped by
value and executors need no installed copy.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
