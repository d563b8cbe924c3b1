"""Prepare text corpora for training language models.

Operators take and return DataFrames or Columns. Unless documented otherwise, they preserve all
input rows and columns, and added columns overwrite existing columns of the same name.
"""

from pyspark import cloudpickle

import paysieve

# Pickle the library by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(paysieve)
