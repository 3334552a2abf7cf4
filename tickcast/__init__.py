"""tickcast: prepare, validate and forecast many daily price series at once on Spark.

Every operator is a DataFrame-to-DataFrame function keyed by ``ticker``; one
ticker is the single-series case.  Sub-packages:

* ``sources``   - readers and writers of the service's tables and files
* ``operators`` - series, cleaning, scaling, windowing, profiling and validation
* ``functions`` - column expressions and small helpers shared by the operators
* ``models``    - the recurrent forecaster kernel and its Spark training/scoring
* ``plans``     - the end-to-end jobs, each a function of (spark, data_dir)
* ``streaming`` - Structured Streaming versions of the file-driven jobs
"""

__all__ = ["session"]
