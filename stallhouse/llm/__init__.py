"""Preparing text for language-model training: filtering, deduplication, decontamination, tokenising and packing.

Operators take ``docs``, a DataFrame with an integer ``doc_id`` and a ``text`` column. See README.md in this directory.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
