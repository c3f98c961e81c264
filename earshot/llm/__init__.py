"""Text corpus preprocessing for language model training.

Every operator takes DataFrames and returns a DataFrame. Unless documented otherwise, input columns
are preserved, and any that share a name with an output column are overwritten. Null text is treated
as an empty string.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
