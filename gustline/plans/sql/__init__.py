"""DuckDB reference SQL for the reports whose result SQL can state exactly.

Each file computes one report over the input tables registered as views under
their table names. ``{{decoded_observations}}`` and ``{{decoded_alerts}}`` stand
for the decoding queries, so every report decodes exactly as documented there.
"""

from __future__ import annotations

import re
from importlib import resources

_SHARED = (
    "decoded_observations",
    "decoded_alerts",
    "enriched_alerts",
    "accepted_alerts",
    "alert_write_history",
    "last_alert_writes",
    "resolved_stations",
    "flattened_observations",
)
_OFFSET_TEXT = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}([+-]\d{2}:\d{2}|Z)"


def _offset_time(col: str, mode: str) -> str:
    """SQL for ``yyyy-MM-ddTHH:mm:ss`` plus ``±HH:MM`` or ``Z``: the UTC instant, or the local reading."""
    local = f"try_strptime(substr({col}, 1, 19), '%Y-%m-%dT%H:%M:%S')"
    if mode == "wall":
        shifted = local
    else:
        minutes = (
            f"(CASE WHEN substr({col}, 20) = 'Z' THEN 0 ELSE (CASE WHEN substr({col}, 20, 1) = '-' THEN -1 ELSE 1 END)"
            f" * (substr({col}, 21, 2)::INT * 60 + substr({col}, 24, 2)::INT) END)"
        )
        shifted = f"({local} - {minutes} * INTERVAL 1 MINUTE)"
    return f"(CASE WHEN regexp_full_match({col}, '{_OFFSET_TEXT}') THEN {shifted} END)"


def reference_sql(name: str) -> str:
    """The SQL of ``<name>.sql`` with shared queries and offset-time macros expanded."""
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text()
    for shared in _SHARED:
        marker = "{{" + shared + "}}"
        if marker in text:
            text = text.replace(marker, reference_sql(shared))
    return re.sub(r"\{\{(instant|wall):([A-Za-z_\"]+)\}\}", lambda m: _offset_time(m.group(2), m.group(1)), text)


def available() -> list[str]:
    """Names of all reference SQL files."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
