"""Exchange rates at which the demand for every issuer's debt equals its supply.

Demand follows the share model: an investor wants the issuers in proportion to
``exp(predicted log share ratio)``. A higher rate makes an issuer's debt and its
GDP worth more in dollars, so it moves that issuer's own demand and everyone
else's. The rates of a year are therefore solved together.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossfolio.functions.numeric import safe_div
from crossfolio.operators.regression import OlsFit
from crossfolio.plans.model import in_sample

CLEARING_COLUMNS = ["issuer", "year", "fx", "demand", "rate_factor", "clearing_fx"]
_STEPS = 200


def clearing_factors(
    investor: np.ndarray, issuer: np.ndarray, attraction: np.ndarray, wealth: np.ndarray, demand: np.ndarray, response: float
) -> np.ndarray:
    """The factor for each issuer's rate at which what investors want equals what there is.

    ``investor``, ``issuer`` and ``attraction`` describe the holdings, as numbers from 0
    on; ``wealth`` is by investor and ``demand`` by issuer. An attraction rises with
    its issuer's rate to the power of ``response``, which is below 1, so exactly one
    solution exists. Newton's method finds the logs of the factors; steps that
    lead away from the solution are halved.
    """
    log_rate = np.zeros(len(demand))

    def state(log_rate: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pull = attraction * np.exp(response * log_rate[issuer])
        weight = pull / (1.0 + np.bincount(investor, pull, len(wealth)))[investor]
        wanted = np.bincount(issuer, wealth[investor] * weight, len(demand))
        return np.log(wanted) - np.log(demand) - log_rate, weight

    gap, weight = state(log_rate)
    for _ in range(_STEPS):
        if np.abs(gap).max() < 1e-13:
            break
        shares = np.zeros((len(wealth), len(demand)))
        np.add.at(shares, (investor, issuer), weight)
        bought = shares * wealth[:, None]
        crowding = (bought.T @ shares) / bought.sum(axis=0)[:, None]
        step = np.linalg.solve((1.0 - response) * np.eye(len(demand)) + response * crowding, gap)
        size = 1.0
        while True:
            moved = log_rate + size * step
            new_gap, new_weight = state(moved)
            if np.linalg.norm(new_gap) < np.linalg.norm(gap) or size < 1e-6:
                break
            size /= 2
        if size < 1e-6:  # rounding leaves nothing to gain
            break
        log_rate, gap, weight = moved, new_gap, new_weight
    if np.abs(gap).max() > 1e-9:
        raise ValueError("no clearing rates found")
    return np.exp(log_rate)


def market_clearing_fx(shares: DataFrame, fit: OlsFit, summary: DataFrame) -> DataFrame:
    """One row per issuer and year: actual rate, demand, clearing factor and clearing rate.

    ``shares`` has the holdings in other issuers as base and ``fit`` is its
    regression; ``summary`` gives each issuer-year's actual rate. A year has at most
    investors times issuers rows, so one task solves it. Raises ``ValueError`` if
    demand rises with the rate as fast as supply does.
    """
    response = fit.coef("gdp") + fit.coef("gdp_cap")
    if response >= 1.0:
        raise ValueError(f"demand rises with the rate to the power of {response:.3g}: no unique clearing rates")

    def solve(rows: pd.DataFrame) -> pd.DataFrame:
        investor, investors = pd.factorize(rows["investor"])
        issuer, issuers = pd.factorize(rows["issuer"])
        demand = np.bincount(issuer, rows["holding"])
        base = rows.groupby(investor)["base"].first().to_numpy()
        wealth = base + np.bincount(investor, rows["holding"], len(investors))
        factors = clearing_factors(investor, issuer, np.exp(rows["attraction"].to_numpy()), wealth, demand, response)
        return pd.DataFrame({"issuer": issuers, "year": rows["year"].iloc[0], "demand": demand, "rate_factor": factors})

    held = shares.where(in_sample() & (F.col("holding") > 0) & (F.col("base") > 0)).select(
        "investor", "issuer", "year", "holding", "base", fit.predict().alias("attraction")
    )
    solved = held.groupBy("year").applyInPandas(solve, "issuer string, year int, demand double, rate_factor double")
    return (
        solved.join(summary.select("issuer", "year", "fx"), ["issuer", "year"], "left")
        .withColumn("clearing_fx", F.col("fx") * F.col("rate_factor"))
        .select(*CLEARING_COLUMNS)
    )
