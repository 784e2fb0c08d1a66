"""Reference SQL definitions of the reports.

Each report has a ``.sql`` file next to its Spark code with a straightforward equivalent query in
DuckDB's dialect. These files document the metrics, and the tests compare the two implementations.
"""

from collections.abc import Iterable
from pathlib import Path
from string import Template

_PACKAGE = Path(__file__).parent


def load_query(name: str, extra_folders: Iterable[Path] = ()) -> str:
    """Load ``<name>.sql``, recursively replacing each ``$other`` with the query in ``other.sql``."""
    paths = {
        path.stem: path
        for folder in (_PACKAGE, *extra_folders)
        for path in folder.rglob("*.sql")
    }

    def expand(stem: str) -> str:
        template = Template(paths[stem].read_text(encoding="utf-8"))
        return template.substitute(
            {ref: f"(\n{expand(ref)})" for ref in template.get_identifiers()}
        )

    return expand(name)
