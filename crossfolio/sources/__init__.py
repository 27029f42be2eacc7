"""Readers and writers.

* :mod:`crossfolio.sources.tables`  the six raw inputs with declared schemas
* :mod:`crossfolio.sources.survey`  the wide survey (Parquet or CSV) as all-text columns
* :mod:`crossfolio.sources.sink`    overwrite-only Parquet tables
"""

from crossfolio.sources.sink import read_built, write_table
from crossfolio.sources.survey import read_survey, read_survey_csv, survey_columns
from crossfolio.sources.tables import Inputs, read_csv_table

__all__ = [
    "Inputs",
    "read_built",
    "read_csv_table",
    "read_survey",
    "read_survey_csv",
    "survey_columns",
    "write_table",
]
