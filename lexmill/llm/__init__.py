"""Corpus preprocessing for language model training.

- ``scoring``: a trained quality classifier and language-model scores.
- ``dedup``: duplicate passage detection, near-duplicate document detection and fingerprinting.
- ``detection``: PII and leaked secret detection.
- ``neighbours``: nearest-neighbour search over embeddings.
- ``batching``: weighted source mixing and sequence packing.
- ``common``: shared utilities.
- ``queries``: each operator wrapped as a job with the signature ``(spark, data)``.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
