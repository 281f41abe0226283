"""DuckDB SQL that states what each job returns, for checking the Spark jobs.

``layers.sql`` rebuilds the raw, validated and star tables from the landing views
``customer_csv``, ``product_csv`` and ``order_docs`` as common table expressions; each
``<job>.sql`` file is the final query of one job over them. A file that begins with ``-- over
<other job>`` reads that job's result as a table of its name.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text()


def _query(name: str) -> str:
    """A job's query with those that it builds on."""
    text = "\n" + _read(f"{name}.sql")
    if not text.startswith("\n-- over "):
        return text
    first, _, rest = text[1:].partition("\n")
    other = first.removeprefix("-- over ").strip()
    tables, _, last = _query(other).rpartition("\nSELECT ")
    return f"{tables}\n, {other} AS (SELECT {last})\n{rest}"


def reference_queries() -> dict[str, str]:
    """Job name to standalone DuckDB SQL."""
    out = {}
    layers = None
    for entry in sorted(resources.files(__package__).iterdir(), key=lambda p: p.name):
        name = entry.name
        if not name.endswith(".sql") or name == "layers.sql":
            continue
        if layers is None:
            layers = _read("layers.sql")
        out[name[:-4]] = layers.rstrip().rstrip(",") + _query(name[:-4])
    return out
