"""Apache Spark pipelines that turn raw pages from a Dutch listing site into housing-market reports."""

import sys

from pyspark import cloudpickle

# Pickle the few Python functions that run inside tasks by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
