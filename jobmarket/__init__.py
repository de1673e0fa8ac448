"""Job-posting analytics on Spark.

The package turns scraped job postings into a cleaned staging table, a star-schema
warehouse and market reports. Every step is a DataFrame job:

* ``functions`` - column expressions for the cleaning rules, slugs and surrogate keys.
* ``sources`` - readers and writers: envelope files, the message topic, result pages.
* ``operators`` - DataFrame-in, DataFrame-out jobs (cleaning, merges, quality, warehouse,
  analytics, crawl bookkeeping).
* ``streaming`` - Structured Streaming consumers of the message topic.
* ``plans`` - ready-made jobs of ``(spark, data_dir)`` that read the input tables and
  return one result DataFrame each.
"""

__version__ = "0.1.0"
