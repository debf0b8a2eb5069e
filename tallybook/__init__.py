"""tallybook: Spark jobs for product ratings, film rankings, rating prediction and
social-feed counting.

Every operator is a plain ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, MLlib estimators and Structured Streaming queries.  The ``plans``
package wires operators into whole jobs that read a folder of Parquet tables;
``streaming`` runs the feed jobs as incremental, checkpointed streams.
"""

import sys

from pyspark import cloudpickle

# The few Python helpers that run inside Arrow UDFs are shipped with the task by
# value, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
