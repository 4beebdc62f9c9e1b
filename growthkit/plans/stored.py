"""Reports defined as stored Spark SQL templates (see :mod:`growthkit.sources.templates`).

The templates in ``templates/`` state two reports as SQL text; operators can
edit or add such files and run them over the same inputs with
:func:`run_report_template`.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from growthkit.functions.days import to_date
from growthkit.plans.reports import DEFAULT_PROVIDERS
from growthkit.sources import tables as T
from growthkit.sources.templates import run_stored


def template_path(name: str) -> str:
    """File path of a template shipped with the library."""
    return str(resources.files(__package__).joinpath("templates", f"{name}.sql"))


def run_report_template(spark: SparkSession, path: str, base_dir: str, as_of, **params) -> DataFrame:
    """Run a stored report template over the folder's tables with ``as_of`` and other parameters."""
    tables = {name: T.read_table(spark, base_dir, name)
              for name in (T.USERS, T.USER_DEVICES, T.META_SNAPSHOTS)}
    return run_stored(spark, path, tables, as_of=to_date(as_of), **params)


def sql_template_run_job(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Run the stored platform report template for the newest settings load day."""
    day = to_date(as_of) if as_of is not None else T.default_report_day(spark, base_dir)
    return run_report_template(spark, template_path("platform_users_report"), base_dir, day)


def provider_registrations_template_job(spark: SparkSession, base_dir: str, as_of=None,
                                        providers=DEFAULT_PROVIDERS) -> DataFrame:
    """Run the stored provider registrations template for the newest settings load day."""
    day = to_date(as_of) if as_of is not None else T.default_report_day(spark, base_dir)
    return run_report_template(spark, template_path("provider_registrations_report"), base_dir, day,
                               providers=list(providers))
