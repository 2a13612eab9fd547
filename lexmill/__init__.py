"""Text analytics on Apache Spark: entity extraction, ranked search, spam filtering and news feeds.

The packages are layered, from lowest to highest:

- ``functions``: column expressions for text cleaning, stemming, train/test splits and metrics.
- ``storage``: checkpoints and atomically committed Parquet tables on shared storage.
- ``relational``: skew-resistant joins and rankings.
- ``sources``: readers and parsers for the input tables and their raw file formats.
- ``operators``: DataFrame transformations, indexes and models.
- ``streaming``: restartable Structured Streaming jobs.
- ``plans``: end-to-end jobs with the signature ``job(spark, data, **options)``.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task code by value so that the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
