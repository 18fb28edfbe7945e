"""Load the reference SQL of a job (DuckDB dialect) from ``plans/sql``.

Each ``<name>.sql`` file holds the SELECT of one relation. Relations it
reads that are defined by other files are listed in a ``-- requires:``
header and inlined here as CTEs, in dependency order. A ``-- given:`` header
lists job results that whoever runs the statement provides as views.
"""

from __future__ import annotations

import re
from functools import lru_cache
from importlib import resources

_HEADER = r"^--\s*{}:\s*(.+)$"


@lru_cache(maxsize=None)
def _text(name: str) -> str:
    return resources.files("leitura.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of the relations that have reference SQL."""
    folder = resources.files("leitura.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def _listed(name: str, header: str) -> list[str]:
    out: list[str] = []
    for m in re.finditer(_HEADER.format(header), _text(name), re.MULTILINE):
        out.extend(d.strip() for d in m.group(1).split(",") if d.strip())
    return out


def given(name: str) -> list[str]:
    """Job results that relation ``name`` reads, beside the source tables."""
    return sorted({g for n in [name, *_ordered_deps(name)] for g in _listed(n, "given")})


def _ordered_deps(name: str) -> list[str]:
    seen: list[str] = []

    def visit(n: str, stack: tuple[str, ...]) -> None:
        if n in stack:
            raise ValueError(f"cyclic reference SQL: {' -> '.join(stack + (n,))}")
        for d in _listed(n, "requires"):
            visit(d, stack + (n,))
            if d not in seen:
                seen.append(d)

    visit(name, ())
    return seen


def reference_sql(name: str) -> str:
    """The complete statement computing relation ``name``."""
    deps = _ordered_deps(name)
    body = _text(name).strip().rstrip(";")
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_text(d).strip().rstrip(';')}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"
