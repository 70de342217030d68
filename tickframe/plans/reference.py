"""Reference SQL: plain statements (DuckDB dialect) of what each job returns.

Each ``.sql`` file beside the jobs states one result over the input tables,
registered as views under their own names.  A file may include another as
a subquery with ``{{name}}``; ``{{name:a=b}}`` includes it with the table or
include ``a`` replaced by ``b`` (for example clean trades over a filtered
copy of the raw table).  Tests run these statements next to the Spark jobs
and compare the rows.
"""

from __future__ import annotations

import re
from importlib import resources

_INCLUDE = re.compile(r"\{\{(\w+)(?::([\w=,]+))?\}\}")
_HOME = "tickframe.plans"


def _find(package: str, name: str):
    for pkg in (package, _HOME):
        path = resources.files(pkg).joinpath(f"{name}.sql")
        if path.is_file():
            return path
    return None


def _read(package: str, name: str) -> str:
    path = _find(package, name)
    if path is None:
        raise FileNotFoundError(f"no reference SQL named {name}")
    return path.read_text()


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def reference_sql(name: str, package: str = _HOME, renames: dict[str, str] | None = None) -> str:
    """The statement in ``<name>.sql`` with its includes inlined."""
    renames = dict(renames or {})
    text = _strip_comments(_read(package, name)).strip().rstrip(";")

    def expand(match: re.Match) -> str:
        inner, spec = match.group(1), match.group(2)
        if inner in renames:
            return renames[inner]
        nested = dict(renames)
        for pair in (spec or "").split(","):
            if pair:
                old, new = pair.split("=")
                if new in renames:
                    nested[old] = renames[new]
                elif _find(package, new) is not None:
                    nested[old] = "(" + reference_sql(new, package, renames) + ")"
                else:
                    nested[old] = new
        return "(" + reference_sql(inner, package, nested) + ")"

    text = _INCLUDE.sub(expand, text)
    for old, new in renames.items():
        text = re.sub(rf"\b{old}\b", lambda _: new, text)
    return text
