"""ledgerframe: business-data pipelines and reports on Apache Spark.

Four domains share one toolkit:

* car sales     - raw dealer export -> staged rows -> normalised shop tables -> reports
* restaurants   - daily venue reports and JSON menus -> venues, managers, tenure, checks -> reports
* payroll       - logged routine calls -> rate updates, project closing, work logging, salary
* food delivery - users, orders, statuses and the event log -> migrations, cohorts, reports

Every operator is a function from DataFrames to DataFrames built from Spark's own
expressions, so Catalyst can push filters and prune columns down to the Parquet scans.
"""

__version__ = "0.1.0"
