"""Loan repayment analytics on Spark: borrowers, regional economies and news tone."""

import sys

from pyspark import cloudpickle

# Pickle helpers by value so that they ship with task closures. The package then only needs to be
# importable on the driver.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
