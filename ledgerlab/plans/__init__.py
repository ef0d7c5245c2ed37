"""Jobs: operators bound to the stored tables.

Each job takes a session and the folder holding the tables (plus optional
parameters) and returns a DataFrame.  Jobs whose result is a stored table write
it below the session's working folder and return the rows read back.
"""

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Reference SQL of the queries that SQL can state exactly, by query name.

    Each ``<name>.sql`` file in this package computes query ``<name>`` in
    DuckDB's dialect over the stored tables registered as views under their
    names; the tests compare the Spark jobs with it.
    """
    found = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            found[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return dict(sorted(found.items()))
