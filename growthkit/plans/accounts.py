"""Clean accounts and the people behind them.

The account extract repeats rows, spells providers and e-mail addresses in
several ways and holds some times in milliseconds.  :func:`accounts_clean`
makes one row per account of it; :func:`person_profiles` joins the accounts
that share a phone number or an e-mail address into one profile per person.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from growthkit.functions.identity import COUNTED_DEVICE_TYPES
from growthkit.plans.people import contact_identity_groups
from growthkit.session import fingerprint, work_path
from growthkit.sources import tables as T
from growthkit.sources.sinks import write_table

#: Registration times from this value on are milliseconds; as seconds they would lie beyond the year 5000.
FIRST_MILLISECONDS = 100_000_000_000


def _text(value: Column) -> Column:
    return F.nullif(value, F.lit(""))


def accounts_clean(users: DataFrame) -> DataFrame:
    """One row per account key, each column the smallest cleaned value among the account's rows.

    Providers are trimmed and upper-cased, e-mail addresses trimmed and
    lower-cased, and ``+91`` or ``0`` before a ten-digit phone number is
    dropped.  Times in milliseconds become seconds and 0 becomes NULL, as does
    empty text.  An account is therefore active (``status`` 0) when any copy is, and
    ``created_at`` is its first registration.  ``source_rows`` counts the copies.
    Rows without a key are left out (see :func:`write_accounts`).
    """
    t = F.col("created_at")
    seconds = F.when(t >= FIRST_MILLISECONDS, F.expr("created_at div 1000")).otherwise(F.nullif(t, F.lit(0)))
    clean = users.where(F.col("uuid").isNotNull()).select(
        "uuid", seconds.cast("bigint").alias("created_at"), _text(F.upper(F.trim("reg_platform"))).alias("reg_platform"),
        "status", _text(F.regexp_replace("mobile", r"\A(?:\+91|0)([0-9]{10})\z", "$1")).alias("mobile"),
        _text(F.lower(F.trim("email"))).alias("email"))
    return clean.groupBy("uuid").agg(
        *(F.min(c).alias(c) for c in ("created_at", "reg_platform", "status", "mobile", "email")),
        F.count("*").alias("source_rows"))


def write_accounts(users: DataFrame, path: str, rejected_path: str) -> DataFrame:
    """Replace the clean account table at ``path``; rows without a key replace those at ``rejected_path``."""
    write_table(users.where(F.col("uuid").isNull()), rejected_path)
    return write_table(accounts_clean(users), path)


def person_accounts(accounts: DataFrame) -> DataFrame:
    """``uuid, person_id`` of every clean account: the smallest key among the accounts of one person."""
    return contact_identity_groups(accounts).select("uuid", F.col("group_id").alias("person_id"))


def person_profiles(accounts: DataFrame, people: DataFrame, devices: DataFrame) -> DataFrame:
    """One row per person: their accounts, providers, first registration and counted device platforms.

    ``accounts`` are clean accounts and ``people`` maps them to persons.  Links are
    folded into a bit mask of device codes per account before the join, so an
    account with very many links is one row.
    """
    links = (devices.where(F.col("device_type").isin(list(COUNTED_DEVICE_TYPES)) & F.col("user_id").isNotNull())
                    .groupBy(F.col("user_id").alias("uuid"))
                    .agg(F.bit_or(F.expr("shiftleft(1, device_type)")).alias("types")))
    rows = accounts.join(people, "uuid").join(links, "uuid", "left")
    return rows.groupBy("person_id").agg(
        F.count("*").alias("accounts"), F.count_if(F.col("status") == 0).alias("active_accounts"),
        F.size(F.collect_set("reg_platform")).cast("bigint").alias("providers"),
        F.min("created_at").alias("first_registered"),
        F.coalesce(F.bit_count(F.bit_or("types")), F.lit(0)).cast("bigint").alias("platforms"))


def write_profiles(users: DataFrame, devices: DataFrame, path: str, accounts_path: str, people_path: str,
                   rejected_path: str) -> DataFrame:
    """Replace the clean accounts, the map from account to person, and the profiles at ``path``; return these."""
    accounts = write_accounts(users, accounts_path, rejected_path)
    people = write_table(person_accounts(accounts), people_path)
    return write_table(person_profiles(accounts, people, devices), path)


# --- jobs over a folder of tables ---------------------------------------------

def accounts_clean_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the clean accounts of a folder, and its rows without a key, to the work folder."""
    out = work_path(spark, "accounts", fingerprint(base_dir))
    return write_accounts(T.users(spark, base_dir), f"{out}/clean", f"{out}/rejected")


def person_profiles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write a profile of every person, and the map from account to person, to the work folder."""
    out = work_path(spark, "people", fingerprint(base_dir))
    return write_profiles(T.users(spark, base_dir), T.user_devices(spark, base_dir), f"{out}/profiles",
                          f"{out}/accounts", f"{out}/account_person", f"{out}/rejected")
