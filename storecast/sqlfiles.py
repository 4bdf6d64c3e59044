"""Reference SQL kept beside the jobs it describes.

Each ``.sql`` file states, in plain SQL over the service's tables, what one
job returns.  Tests run it with DuckDB and compare the job's output with it.
"""

from __future__ import annotations

from pathlib import Path


def read_sql(package_file: str, name: str) -> str:
    """Text of ``<name>.sql`` in the folder of ``package_file``."""
    return (Path(package_file).parent / f"{name}.sql").read_text()


def with_curated(package_file: str, name: str, curated_file: str = "curated_sales") -> str:
    """``<name>.sql`` run over the curated rows: the curated query becomes a CTE
    named ``curated`` in front of it."""
    from storecast.plans import __file__ as plans_file

    curated = read_sql(plans_file, curated_file)
    body = _strip_comments(read_sql(package_file, name)).lstrip()
    if body[:4].upper() == "WITH":
        body = "," + body[4:]
    return f"WITH curated AS (\n{_strip_comments(curated)}\n)\n{body}"


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))
