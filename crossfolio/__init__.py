"""crossfolio: cross-border portfolio panels on Spark.

The package turns a wide holdings survey, pair covariates and exchange rates
into an investor x issuer x year panel, fits a fixed-effects share regression,
derives the exchange rates that predicted demand implies and answers
relocation what-if questions. Every step is a DataFrame transformation, so the
work runs on the cluster; only regression moments and coefficients reach the
driver.

Modules:

* ``sources``   readers and writers (survey, Parquet tables, CSV)
* ``functions`` column expressions (safe arithmetic, number parsing, calendars)
* ``operators`` reusable DataFrame operators (unpivot, lookups, OLS, quantiles)
* ``plans``     the panel jobs, from ingest to reports
* ``queries``   one function per job taking ``(spark, root)``
* ``streaming`` incremental ingest of survey files as they arrive
"""

__all__ = ["queries"]
