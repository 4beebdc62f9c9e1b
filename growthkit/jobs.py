"""Every job of the library by name, each a function of ``(spark, tables_folder, **options)``."""

from __future__ import annotations

from growthkit.plans import (accounts, activity, conversion, counters, document, drivers, forecast, history, loads, overlap,
                             people, quality, reports, restoration, settings, stored)
from growthkit.streaming import loader, reports as stream_reports

#: A job is a public function whose name ends in ``_job``; it is called by the rest of its name.
JOBS = {name.removesuffix("_job"): job
        for module in (reports, history, counters, settings, loads, document, people, quality, stream_reports, loader,
                       forecast, stored, accounts, activity, restoration, overlap, drivers, conversion)
        for name, job in vars(module).items() if name.endswith("_job") and job.__module__ == module.__name__}
