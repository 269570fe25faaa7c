"""A SparkSession configured for the daily jobs.

Cluster deployments usually own the session; these are the settings the jobs
are designed around, for local runs and as a template:

* adaptive execution with skew-join splitting and partition coalescing, so a
  hot document splits across tasks and small days do not run 200 tiny tasks;
* UTC session time zone, since run times are passed in as text;
* a redaction pattern that hides the pseudonymisation salt in plans and logs.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.redaction.string.regex": "(?i)salt",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "snapsync",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the library's defaults plus ``conf``."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    for k, v in {**DEFAULTS, **(conf or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()
