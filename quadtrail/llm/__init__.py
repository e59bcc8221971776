"""Text corpus preprocessing for language model training. See README.md in this directory.

The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party libraries installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
