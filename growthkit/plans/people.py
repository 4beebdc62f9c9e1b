"""Who the platform report counts: people, identities, account groups and device links.

The platform report counts contact identities per platform and silently
drops what does not join.  These jobs make that visible:

* :func:`people_across_platforms` — people by number of platforms used.
* :func:`provider_platform_users` — identities per provider and platform.
* :func:`identity_collisions` — identities shared by several accounts.
* :func:`contact_identity_groups` — accounts linked by shared contacts,
  through any chain of shared phone numbers or e-mail addresses.
* :func:`orphan_device_links` — links whose account does not exist.
* :func:`device_code_audit` — links, accounts and join rate per device code.

Device links are first reduced to distinct ``(user_id, device_type)`` with
their counts, so a single account with a very large share of all links (a
shared demo account) becomes a handful of rows before any join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from growthkit.functions.identity import COUNTED_DEVICE_TYPES, contact_key, identity_key, platform_label
from growthkit.operators.components import connected_components
from growthkit.plans.reports import platform_links
from growthkit.sources import tables as T
from growthkit.sources.sinks import Stages


def people_across_platforms(users: DataFrame, devices: DataFrame) -> DataFrame:
    """Number of people per number of distinct platforms they have a counted link on.

    A person is the contact text ``mobile _ email`` (NULL parts empty), so all
    accounts without contacts are one person.  The sum of platforms × people
    equals the platform report's current Total.
    """
    person_types = platform_links(users, devices) \
        .select(contact_key("mobile", "email").alias("person"), "device_type").distinct()
    per_person = person_types.groupBy("person").agg(F.count("*").alias("platforms"))
    return per_person.groupBy(F.col("platforms").cast("int").alias("platforms")) \
        .agg(F.count("*").alias("people"))


def provider_platform_users(users: DataFrame, devices: DataFrame) -> DataFrame:
    """Distinct identities per registration provider (as stored, NULL included) and platform."""
    rows = platform_links(users, devices) \
        .select("reg_platform", "device_type", contact_key("mobile", "email").alias("k")).distinct()
    return (rows.groupBy("reg_platform", "device_type").agg(F.count("*").alias("identities"))
                .select("reg_platform", platform_label("device_type").alias("label"), "identities"))


def identity_collisions(users: DataFrame, devices: DataFrame) -> DataFrame:
    """Identities held by more than one distinct account among counted links."""
    rows = platform_links(users, devices).where(F.col("uuid").isNotNull()) \
        .select("device_type", identity_key("device_type", "mobile", "email").alias("identity"), "uuid")
    return (rows.groupBy("device_type", "identity").agg(F.count_distinct("uuid").alias("accounts"))
                .where(F.col("accounts") > 1)
                .select("identity", platform_label("device_type").alias("label"), "accounts"))


def contact_identity_groups(users: DataFrame) -> DataFrame:
    """Group accounts sharing a phone number or e-mail address, directly or through others.

    Two accounts are linked when they share a non-NULL ``mobile`` or
    ``email`` (exact text); groups are the transitive closure.  Only contact
    values can join accounts, so the connected components are computed over
    contact values alone: each account ties its contacts to the smallest of
    them (its anchor), and an account belongs to its anchor's component.
    Accounts without contacts are groups of one.  ``group_id`` is the
    smallest account key of the group, ``group_size`` its number of accounts.
    """
    accounts = users.where(F.col("uuid").isNotNull())
    # Dealt by account once, so that neither the distinct contacts nor the anchors move them again.
    contacts = (accounts.select("uuid", "mobile", "email").repartition("uuid").select("uuid", F.explode(F.array(
                    F.when(F.col("mobile").isNotNull(), F.concat(F.lit("m:"), "mobile")),
                    F.when(F.col("email").isNotNull(), F.concat(F.lit("e:"), "email")))).alias("c"))
                .where(F.col("c").isNotNull()).distinct())
    with Stages(users.sparkSession, "contact-groups") as stages:
        # Both sides of each join are tables, so a contact or group of very many accounts is split.
        ties = stages.keep(contacts.withColumn("anchor", F.min("c").over(Window.partitionBy("uuid"))), "ties")
        anchors = ties.where(F.col("c") == F.col("anchor")).select("uuid", "anchor")
        edges = ties.where(F.col("c") != F.col("anchor")).select(F.col("c").alias("src"), F.col("anchor").alias("dst"))
        comp = connected_components(anchors.select(F.col("anchor").alias("id")), edges)
        members = stages.keep(anchors.join(comp.withColumnRenamed("id", "anchor"), "anchor").select("uuid", "component"),
                              "members")
        groups = stages.keep(members.groupBy("component").agg(F.min("uuid").alias("group_id"),
                                                              F.count("*").alias("group_size")), "groups")
        linked = members.join(groups, "component").select("uuid", "group_id", "group_size")
        alone = accounts.select("uuid").distinct().join(anchors, "uuid", "left_anti") \
            .select("uuid", F.col("uuid").alias("group_id"), F.lit(1).cast("bigint").alias("group_size"))
        return stages.result(linked.unionByName(alone))


def _link_counts(devices: DataFrame) -> DataFrame:
    """Links reduced to one row per ``(user_id, device_type)`` with count and latest time."""
    return devices.groupBy("user_id", "device_type").agg(F.count("*").alias("links"),
                                                        F.max("created_at").alias("last_linked"))


def orphan_device_links(users: DataFrame, devices: DataFrame) -> DataFrame:
    """Per account key that matches no account (NULL included): links, device codes, latest link time."""
    known = users.where(F.col("uuid").isNotNull()).select(F.col("uuid").alias("user_id")).distinct()
    orphans = _link_counts(devices).join(known, "user_id", "left_anti")
    return orphans.groupBy("user_id").agg(F.sum("links").alias("links"),
                                          F.count("device_type").alias("device_types"),
                                          F.max("last_linked").alias("last_linked"))


def device_code_audit(users: DataFrame, devices: DataFrame) -> DataFrame:
    """Per device code (NULL included): label, counted flag, links, accounts and matched links."""
    known = users.where(F.col("uuid").isNotNull()).select(F.col("uuid").alias("user_id"),
                                                          F.lit(True).alias("matched")).distinct()
    per_pair = _link_counts(devices).join(known, "user_id", "left")
    return per_pair.groupBy("device_type").agg(
        F.sum("links").alias("links"),
        F.count("user_id").alias("accounts"),
        F.coalesce(F.sum(F.when(F.col("matched"), F.col("links"))), F.lit(0)).alias("matched_links"),
    ).select("device_type", platform_label("device_type").alias("label"),
             F.coalesce(F.col("device_type").isin(list(COUNTED_DEVICE_TYPES)), F.lit(False)).alias("counted"),
             F.col("links").cast("bigint"), "accounts", F.col("matched_links").cast("bigint"))


# --- jobs over a folder of tables ---------------------------------------------

def people_across_platforms_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """People by the number of device platforms they use."""
    return people_across_platforms(T.users(spark, base_dir), T.user_devices(spark, base_dir))


def provider_platform_users_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct identities per registration provider and device platform."""
    return provider_platform_users(T.users(spark, base_dir), T.user_devices(spark, base_dir))


def identity_collisions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Platform identities shared by several accounts."""
    return identity_collisions(T.users(spark, base_dir), T.user_devices(spark, base_dir))


def contact_identity_groups_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts grouped by shared phone numbers or e-mail addresses."""
    return contact_identity_groups(T.users(spark, base_dir))


def orphan_device_links_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Device links whose account does not exist."""
    return orphan_device_links(T.users(spark, base_dir), T.user_devices(spark, base_dir))


def device_code_audit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links, accounts and join rate per device code."""
    return device_code_audit(T.users(spark, base_dir), T.user_devices(spark, base_dir))
