"""Period and compliance reporting over document-management tables, on Spark.

The package is organised by layer:

* ``reportkit.sources``   - declared table schemas, validated readers and report sinks.
* ``reportkit.functions`` - Column-to-Column helpers: text keys, periods, rules, links.
* ``reportkit.operators`` - DataFrame-to-DataFrame building blocks (dedup, joins,
  summaries, graph closure, small learners), written so that no group, key or table
  has to pass through one task or the Spark driver.
* ``reportkit.plans``     - the reports and data-quality jobs composed from them.
* ``reportkit.streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
