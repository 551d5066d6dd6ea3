"""Regression experiments on large tables, DataFrame in and DataFrame out.

The library ingests and validates a training table, makes reproducible splits
and folds, fits fourteen kinds of regressor on the distributed rows, scores and
cross-validates them, and answers questions about the results: leaderboards,
run history, model versions, cached fits and pipeline telemetry.

Sub-packages:

* ``functions`` - column expressions (hashing, families, metric expressions).
* ``sources``   - readers and writers (landing files, CSV/JSON sinks, model store).
* ``operators`` - DataFrame-to-DataFrame operators and estimators.
* ``plans``     - end-to-end jobs and one ``(spark, tables_dir)`` entry per query.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python code that runs inside tasks (pandas batches) is shipped with the
# task itself, so executors need no copy of this package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
