"""Customer-value analytics for web-shop order data, built on Spark DataFrames.

The package turns raw order tables into lifetime value, cohort retention, product
profiles, customer segments and next-month order forecasts.  Every operator takes
and returns DataFrames, so the work stays distributed; only model-sized values
(a handful of coefficients, centroids or factor loadings) ever reach the driver.

Subpackages:

* ``sources``   - readers, schema checks and the load jobs that write clean tables
* ``functions`` - column expressions and small numeric helpers
* ``operators`` - the analytics, one module per topic
* ``plans``     - named end-to-end jobs that read a folder of tables
* ``streaming`` - incremental versions of the main tables over Structured Streaming
"""

__version__ = "0.1.0"
