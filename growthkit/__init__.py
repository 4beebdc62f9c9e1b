"""Day-over-day growth reporting on Spark.

Snapshots operational tables into a Parquet history, counts distinct people
per day and cumulatively by device platform or registration provider,
unpacks download counters stored as JSON, and turns each measure into a
comparison table with growth, growth percentage and a Total row, optionally
rendered as an HTML document.

The four daily reports and the document are importable from here; every
job is listed in :mod:`growthkit.jobs`.
"""

from growthkit.plans.document import daily_report, nightly_run
from growthkit.plans.reports import daily_registrations, download_growth, platform_users, provisioned_users
from growthkit.session import build_session

__version__ = "0.1.0"

__all__ = ["build_session", "daily_registrations", "daily_report", "download_growth", "nightly_run",
           "platform_users", "provisioned_users"]
