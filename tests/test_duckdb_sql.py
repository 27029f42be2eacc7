"""Spark jobs against DuckDB SQL stating the same results, on the smallest and the odd tables."""

from __future__ import annotations

import duckdb
import pytest

from crossfolio import queries as Q
from crossfolio.plans import covariates, ingest, whatif
from tests.compare import assert_frames_match

TABLES = ["portfolio_survey", "economies", "country_roles", "gravity_pairs", "fx_quarterly", "currency_map"]

CASES = [
    ("build_gravity", covariates.GRAVITY_SQL, ["investor", "issuer", "year"]),
    ("fx_quarter_calendar", covariates.FX_CALENDAR_SQL, None),
    ("build_year_end_fx", covariates.YEAR_END_FX_SQL, None),
    ("fx_unmapped_currencies", covariates.UNMAPPED_CURRENCIES_SQL, ["currency"]),
    ("indicator_catalog", ingest.INDICATOR_CATALOG_SQL, ["indicator_code", "indicator_name", "sector_name", "sector_code"]),
    ("indicator_row_counts", ingest.INDICATOR_ROW_COUNTS_SQL, ["indicator_code", "indicator_name"]),
    ("survey_cell_audit", ingest.SURVEY_CELL_AUDIT_SQL, ["year", "cell"]),
    ("survey_repeated_rows", ingest.SURVEY_REPEATED_ROWS_SQL, ingest.SURVEY_KEYS),
    ("normalize_survey_headers", ingest.SURVEY_HEADERS_SQL, ["position"]),
    ("host_self_distance", whatif.HOST_SELF_DISTANCE_SQL, ["host"]),
    ("relocated_distances", whatif.RELOCATED_DISTANCES_SQL, ["investor", "issuer", "year"]),
]


def duck(root: str):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_sql(spark, folder, name, sql, keys):
    from tests.conftest import data_dir

    root = f"{data_dir()}/{folder}"
    expected = duck(root).sql(sql).df()
    got = getattr(Q, name)(spark, root)
    columns = got.columns
    assert sorted(columns) == sorted(expected.columns)
    assert_frames_match(got, expected, keys or columns, columns, rel=1e-12, abs_tol=1e-12)
