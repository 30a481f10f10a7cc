"""DuckDB SQL stating what some jobs return, used to test them.

Each file is written against views named like the input tables. Files that
start from the dashboard's rows share the stages that make them.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_STAGES = "dashboard_stages.sql"


def load(name: str) -> str:
    text = (_HERE / f"{name}.sql").read_text()
    return (_HERE / _STAGES).read_text() + text if _STAGES in text else text
