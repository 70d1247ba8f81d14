"""plover: Spark-native analytics over interaction logs, station readings, prose and graphs.

The package is organised by layer:

* ``plover.functions`` - column expressions (tokenisers, float32 scaling, parsing checks).
* ``plover.sources``   - readers for the Parquet tables and for raw delimited text files.
* ``plover.operators`` - DataFrame-to-DataFrame operators (aggregates, similarity, graphs, ...).
* ``plover.plans``     - whole jobs over a dataset folder: they bind operators to tables and
  write published tables, quarantines and incremental state.
* ``plover.streaming`` - Structured Streaming versions of the running aggregates.
"""

__version__ = "0.1.0"
