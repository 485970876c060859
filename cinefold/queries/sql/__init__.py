"""Reference implementations of the queries in plain DuckDB SQL over the same tables.

The statements favour readability over scalability and share no code with the Spark jobs, so tests can cross-check
the results. A ``{{name}}`` placeholder in a file expands to the statement in ``name.sql`` as a subquery.
"""

import re
from importlib.resources import files


def load_statement(name: str) -> str:
    """Load the statement in ``name.sql``, recursively expanding its placeholders."""
    template = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_statement(match[1])})", template
    )
