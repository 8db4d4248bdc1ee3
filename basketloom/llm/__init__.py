"""Text corpus preprocessing for language model training.

Operators read only their documented columns and ignore all others. Operators that add columns
overwrite any input column with the same name. Empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
