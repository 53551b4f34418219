"""DuckDB statements of what queries return, used to check the Spark plans.

Each statement lives in a ``.sql`` file beside the code of its query and
runs over the raw tables registered as views under their names.
"""

from __future__ import annotations

import os
import re

_HERE = os.path.dirname(__file__)


def _body(text: str) -> str:
    """A statement without its comment lines, for use inside another statement."""
    return "\n".join(ln for ln in text.splitlines() if not ln.lstrip().startswith("--"))


def sql_file(rel: str) -> str:
    """A statement file, with each ``{{name}}`` replaced by the statement of ``name``.

    Names resolve to ``plans/sql/parts/<name>.sql`` or, failing that, to
    ``plans/sql/<name>.sql``, so shared parts are written once.
    """
    with open(os.path.join(_HERE, rel), encoding="utf-8") as f:
        text = f.read()
    for name in re.findall(r"\{\{(\w+)\}\}", text):
        part = os.path.join("plans/sql/parts", f"{name}.sql")
        if not os.path.exists(os.path.join(_HERE, part)):
            part = os.path.join("plans/sql", f"{name}.sql")
        text = text.replace("{{%s}}" % name, _body(sql_file(part)))
    return text


def all_sql() -> dict[str, str]:
    """Every oracle statement, by query name (the file name)."""
    out = {}
    for folder in ("plans/sql", "operators/sql", "sources/sql"):
        d = os.path.join(_HERE, folder)
        if not os.path.isdir(d):
            continue
        for f in sorted(os.listdir(d)):
            if f.endswith(".sql"):
                out[f[:-4]] = sql_file(os.path.join(folder, f))
    return out


def duckdb_connection(tables_dir: str):
    """An in-process DuckDB connection with every Parquet table of a folder as a view."""
    import duckdb
    con = duckdb.connect()
    for f in sorted(os.listdir(tables_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, f)}')")
    return con
