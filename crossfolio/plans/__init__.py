"""The panel jobs, as functions from DataFrames to DataFrames.

* :mod:`~crossfolio.plans.ingest`     survey crosswalk, long holdings, survey checks
* :mod:`~crossfolio.plans.covariates` gravity covariates and year-end exchange rates
* :mod:`~crossfolio.plans.groups`     issuer, investor and tax-haven sets
* :mod:`~crossfolio.plans.panel`      bilateral holdings and the merged panel
* :mod:`~crossfolio.plans.shares`     portfolio shares and their audits
* :mod:`~crossfolio.plans.model`      estimation sample, share regression, predictions
* :mod:`~crossfolio.plans.implied`    implied wealth and implied exchange rates
* :mod:`~crossfolio.plans.whatif`     relocating a country and rescoring its holdings
* :mod:`~crossfolio.plans.reports`    the tables behind the charts
* :mod:`~crossfolio.plans.run`        the whole analysis, writing every table
"""
