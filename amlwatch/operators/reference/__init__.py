"""DuckDB SQL that states what each query returns, used to test the Spark jobs.

Each ``<query>.sql`` reads the tables as views named ``customers``, ``txns``
and ``alerts``.  Files for parameterised queries carry ``{name}``
placeholders, filled with :func:`reference_sql`'s keyword arguments.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str, **params) -> str:
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return text.format(**params) if params else text
