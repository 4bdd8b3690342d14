"""Loan rules, fees and reports for a network of lending libraries, on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle the helpers that run in Python workers by value, so this package does not need to be
# installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
