"""sensorlake: DataFrame operators for farm sensor time series on Apache Spark.

The package cleans, calibrates, enriches, profiles, validates and stores sensor
readings. Every operator takes and returns a Spark ``DataFrame`` and is built from
Spark SQL expressions, windows, joins and aggregations, so the same code runs on a
laptop and on a cluster.

Layout:

* ``functions``  column expressions (missing tests, calibration, parsing, ISO text)
* ``operators``  DataFrame -> DataFrame building blocks
* ``sources``    readers and writers: tables, CSV delivery lines, delivery files, stores
* ``plans``      the jobs that read a folder of tables and compose the operators
* ``streaming``  Structured Streaming versions of the ingestion and monitoring jobs
"""

__version__ = "0.1.0"
