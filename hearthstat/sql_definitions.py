"""Reference SQL for the job outputs, used to validate them with DuckDB on small datasets.

Each ``sql/<name>.sql`` file next to a job's code holds one query over the input tables. A ``-- uses: a, b``
line declares the other definitions that it reads as tables. The jobs themselves never run these queries.
"""

from __future__ import annotations

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


def list_definition_names() -> list[str]:
    """Return the sorted names of all SQL definitions."""
    return sorted(_load_definitions())


def build_standalone_sql(name: str) -> str:
    """Build a single statement for a definition, with its transitive dependencies as CTEs."""
    definitions = _load_definitions()
    dependencies, pending = {}, [name]
    while pending:
        current = pending.pop()
        dependencies[current] = re.findall(
            r"\w+",
            " ".join(re.findall(r"^-- uses:(.*)", definitions[current], re.MULTILINE)),
        )
        pending.extend(dep for dep in dependencies[current] if dep not in dependencies)
    ctes = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{definitions[cte]})"
        for cte in TopologicalSorter(dependencies).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


@cache
def _load_definitions() -> dict[str, str]:
    definitions = {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }
    return definitions | {"big5_characters": _build_big5_lookup_sql()}


def _build_big5_lookup_sql() -> str:
    """Build SQL for a lookup table of Big5 Chinese characters from Python's codec, since DuckDB cannot decode Big5."""
    lead_bytes = range(0xA4, 0xFA)
    trail_bytes = range(0x40, 0xFF)
    chars = " ".join(
        bytes([lead, trail]).decode("big5", "replace")[0]
        for lead in lead_bytes
        for trail in trail_bytes
    )
    return f"""
        SELECT hex({lead_bytes.start} + place // {len(trail_bytes)}) || hex({trail_bytes.start} + place % {len(trail_bytes)}) AS code, glyph
        FROM (SELECT unnest(range({len(lead_bytes) * len(trail_bytes)})) AS place, unnest(string_split('{chars}', ' ')) AS glyph)
    """
