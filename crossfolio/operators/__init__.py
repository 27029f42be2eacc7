"""Reusable DataFrame operators.

* :mod:`~crossfolio.operators.lookups`     broadcast lookups, regex name resolution,
  membership bucketing and overlays
* :mod:`~crossfolio.operators.reshape`     unpivoting period columns, dummy columns
* :mod:`~crossfolio.operators.regression`  fixed-effects OLS from distributed moments
* :mod:`~crossfolio.operators.poisson`     Poisson pseudo-likelihood with fixed effects, for targets of zero
* :mod:`~crossfolio.operators.holdout`     errors of a regression on groups left out of its fit
* :mod:`~crossfolio.operators.quantiles`   exact and approximate distributed quantiles
* :mod:`~crossfolio.operators.distributions` Student t and F tail probabilities
"""
