"""recaudo: a quarterly subscription-collections warehouse built on Spark.

The package turns raw extracts of a recurring-donation business (members,
subscriptions, payments, settlements and five small catalogs) into a star schema:
six entity dimensions, a quarter dimension and a fact with one row per
subscription and quarter. It also keeps member history, audits every run,
ingests incoming payment files in batch and as a stream, and reports
collection KPIs and data-quality findings.

Layout:

* ``sources``   - staging schemas, table readers, CSV and JDBC connectors and
  validation of incoming payment lines.
* ``functions`` - column expressions (quarters, null tokens, text canonical
  forms, tax-id checks, pseudonymization).
* ``operators`` - DataFrame-to-DataFrame builders: keys, dimensions, the fact,
  lifecycle, history, KPIs and quality reports.
* ``plans``     - jobs that write: atomic table replacement, the audit log,
  ingestion, the warehouse load, backfills and incremental refreshes, and
  ``queries`` with one ``(spark, root)`` entry point per report.
* ``streaming`` - Structured Streaming jobs over arriving payment files.
"""

__version__ = "0.1.0"
