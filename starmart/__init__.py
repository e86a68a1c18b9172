"""starmart: a dimensional reporting engine on Spark.

It turns a raw card-transaction feed into a star schema (calendar, account
and merchant dimensions around a transaction fact), checks the model with
extensible data-quality rules that record every offending row, and answers
reporting questions through views and sliceable measures, including
year-to-date and period-over-period comparisons. Everything is DataFrame and
Spark SQL work, so the same code runs on a laptop or a cluster.
"""

__version__ = "0.1.0"
