"""fennec: customer analytics jobs on Spark.

Three workloads share this package:

* visitors  - distinct-visitor analysis over nested, date-sharded web sessions;
* spend     - decoding point-of-sale JSON messages, streaming ingestion, hourly
              rollups, keyed entity output and CSV export;
* propensity - feature encoding, distributed training, evaluation, tuning and
              scoring of a subscription classifier on bank-marketing rows.

Every job is a DataFrame -> DataFrame function; input and output live at the
edges (``fennec.sources``), so the same transform serves batch and stream.
Query-level entry points, each taking ``(spark, data_dir)``, live in
``fennec.plans``.
"""

__version__ = "0.1.0"
