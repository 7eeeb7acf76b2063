"""Reference SQL for the jobs whose result plain SQL can state exactly.

Each ``<job>.sql`` file computes, over tables named ``bids``, ``holidays``
and ``scores``, what the job of that name returns. The statements are written
in DuckDB's dialect and serve as independent checks of the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name -> reference SQL text."""
    out = {}
    for item in resources.files(__name__).iterdir():
        if item.name.endswith(".sql"):
            out[item.name[:-4]] = item.read_text()
    return dict(sorted(out.items()))
