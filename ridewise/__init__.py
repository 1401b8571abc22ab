"""ridewise: tabular feature engineering, profiling and boosted-tree modelling on Spark.

The library is a set of plain functions from DataFrame to DataFrame (or Column to
Column), plus Spark ML estimators where state is learned.  Sub-packages:

* ``sources``   - declared-schema readers and writers for the car-sharing tables
* ``functions`` - scalar Column functions and seeded hash randomness
* ``operators`` - reusable relational, aggregate, window, profiling and encoding steps
* ``models``    - boosted-tree training, tuning, scoring and explanation on Spark ML
* ``plans``     - the end-to-end jobs (one function per job, ``(spark, data_dir)``)
* ``streaming`` - Structured Streaming versions of the trip jobs
"""

__version__ = "0.1.0"
