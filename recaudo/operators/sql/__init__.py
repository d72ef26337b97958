"""Reference SQL, one file per report, written for DuckDB over the staging tables.

Each file states in plain SQL what the matching DataFrame builder returns; the
tests run both and compare the results. A file may use another report as a
subquery by writing its name in double braces, as in ``{{dim_time}}``.
"""

from __future__ import annotations

import re
from importlib import resources

# Reports whose surrogate key, named here, may take any distinct values: their SQL leaves it out.
OPEN_KEYS = {"dim_member": "socio_key", "dim_organization": "organizacion_key",
             "dim_payment_method": "metodopago_key", "dim_plan": "plan_key",
             "dim_provider": "psp_key", "dim_recruiter": "captador_key"}

_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))


def load(name: str) -> str:
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return _INCLUDE.sub(lambda m: _strip_comments(load(m.group(1))), text)


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql"))
