"""Text corpus preparation for language model training: cleaning, mixing, packing and search."""

from pyspark import cloudpickle

import tidelog

# Pickle tidelog by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(tidelog)
