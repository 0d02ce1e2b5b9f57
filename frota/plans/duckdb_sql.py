"""DuckDB statements that state what a job returns, used to check the jobs.

Each ``<name>.sql`` file beside this module is one SELECT over the landed
tables (as views of the same names) and over other statements it lists in a
first-line comment ``-- needs: a, b``; those are inlined as CTEs.
"""

from __future__ import annotations

import os
import re

HERE = os.path.dirname(__file__)
SUB_FOLDERS = ["", "../operators", "../sources"]


def _path(name: str) -> str | None:
    for sub in SUB_FOLDERS:
        p = os.path.normpath(os.path.join(HERE, sub, f"{name}.sql"))
        if os.path.exists(p):
            return p
    return None


def available() -> list[str]:
    names = []
    for sub in SUB_FOLDERS:
        folder = os.path.normpath(os.path.join(HERE, sub))
        names += [f[:-4] for f in os.listdir(folder) if f.endswith(".sql")]
    return sorted(names)


def _read(name: str) -> tuple[list[str], str]:
    path = _path(name)
    if path is None:
        raise KeyError(name)
    with open(path, encoding="utf-8") as fh:
        text = fh.read()
    needs: list[str] = []
    m = re.match(r"\s*--\s*needs:\s*([^\n]*)", text)
    if m:
        needs = [n.strip() for n in m.group(1).split(",") if n.strip()]
    return needs, text.strip().rstrip(";")


def sql_for(name: str) -> str:
    """The full statement for ``name`` with its dependencies inlined."""
    order: list[str] = []

    def visit(n: str) -> None:
        needs, _ = _read(n)
        for d in needs:
            if d not in order:
                visit(d)
        if n not in order:
            order.append(n)

    visit(name)
    deps = order[:-1]
    _, body = _read(name)
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_read(d)[1]}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"
