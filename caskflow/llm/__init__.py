"""Operations on text corpora and vectors for preparing training data."""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with their code, so executors need no copy
# of this package on their own disks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
