"""Comparative proteomics of paired samples on Apache Spark."""

import sys

from pyspark import cloudpickle

from pairomics.settings import Cutoffs, Design

__all__ = ["Cutoffs", "Design"]

# Pickle the few NumPy helpers by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
