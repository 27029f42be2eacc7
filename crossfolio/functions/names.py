"""Header normalisation: raw survey headers to unique snake_case names.

Headers are table metadata, so this runs on the driver over the column list,
never over rows.
"""

from __future__ import annotations

import re

_NOT_ALNUM = re.compile(r"[\W_]+")


def clean_name(raw: str) -> str:
    """One header to snake_case: 'Country Name' -> country_name, '2002' -> x2002."""
    name = _NOT_ALNUM.sub("_", raw.lower()).strip("_")
    if name[:1].isdigit():
        name = "x" + name
    return name


def clean_names(raw_names: list[str]) -> list[str]:
    """Clean every header; a name equal to an earlier one gets the next free of _2, _3, ..."""
    out: dict[str, None] = {}
    for raw in raw_names:
        base = name = clean_name(raw)
        number = 1
        while name in out:
            number += 1
            name = f"{base}_{number}"
        out[name] = None
    return list(out)
