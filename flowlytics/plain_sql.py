"""Reference implementations of the jobs, in plain DuckDB SQL over the landed tables.

The queries live in the ``sql`` folder next to each job. They define the expected results as simply
as possible, without regard for scale, and the tests compare job output against them. A ``{{name}}``
placeholder inlines another query as a subquery.
"""

import re
from pathlib import Path


def plain_sql(name: str) -> str | None:
    """Load the reference query for a job or shared step, or None if it has no SQL equivalent."""
    sql_path = next(Path(__file__).parent.glob(f"*/sql/{name}.sql"), None)
    if sql_path is None:
        return None
    template = sql_path.read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: "(\n" + plain_sql(match[1]) + ")", template
    )
