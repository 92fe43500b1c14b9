"""Market trade data on Spark: from feed frames to ticks, bars, dashboards and models."""

import sys

from pyspark import cloudpickle

# Pickle the few Python helpers that run inside tasks by value, so this package does not have to
# be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
