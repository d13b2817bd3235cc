"""carelens: health-plan data operations as Spark DataFrame jobs.

The package turns delivered health-plan data (eligibility files, claims,
provider directory, exported patient records, parsed benefit statements)
into analytics tables, quality reports and anomaly signals.  Every operator
is a function from DataFrames to a DataFrame; Catalyst and adaptive query
execution choose the physical plan.

Subpackages:

* ``functions``  -- Column-level helpers (dates, ages, text cleaning) and the
  fixed reference values (state codes, value sets, concept maps).
* ``sources``    -- readers and writers: table schemas, CSV file intake,
  seed files, parsed-document JSON, warehouse (JDBC) export.
* ``operators``  -- the transformations: eligibility models, quality rules,
  claims analytics, anomaly detection, OMOP mapping, document jobs.
* ``plans``      -- named end-to-end jobs taking ``(spark, data_dir)``.
* ``streaming``  -- incremental intake with Structured Streaming.
"""

__version__ = "0.1.0"
