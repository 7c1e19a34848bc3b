"""Jobs: each function takes a session and the folder holding the input
tables (``<base_dir>/<table>.parquet``) and returns the result DataFrame.

Where a job's result can be stated in plain SQL, the statement sits beside
the job as ``<job>.sql``: it reads the input tables registered under their
own names and is used to check the job.
"""

from __future__ import annotations

from importlib import resources

AREAS = ("cohort", "genomes", "statistics", "evaluation", "splits", "streams", "modelling", "raw_files",
         "surveillance", "gene_context")


def reference_sql() -> dict[str, str]:
    """All ``<job>.sql`` statements of the job areas, keyed by job name."""
    out: dict[str, str] = {}
    for area in AREAS:
        for entry in resources.files(f"amrscope.plans.{area}").iterdir():
            if entry.name.endswith(".sql"):
                out[entry.name[:-4]] = entry.read_text()
    return out
