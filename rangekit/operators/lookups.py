"""Staff, roles, statuses and other lookup lists, and enrichment by them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import constants as K


def request_statuses(spark) -> DataFrame:
    """The request status list: ``status, name, code``."""
    return spark.createDataFrame(list(K.REQUEST_STATUS_NAMES), "status long, name string, code string")


def payment_types(spark) -> DataFrame:
    """The payment type list: ``payment_type, name``."""
    return spark.createDataFrame(list(K.PAYMENT_TYPE_NAMES), "payment_type long, name string")


def normalized_login(c) -> F.Column:
    """Logins compare trimmed and in any letter case."""
    return F.upper(F.trim(c))


def role_flags(actors: DataFrame, role_members: DataFrame, actor: str = "actor") -> DataFrame:
    """Per actor, one flag per role and ``has_any_role``; ADMIN implies every role.

    ``role_members`` has ``login, role, is_active``; only rows with
    ``is_active > 0`` count.  Logins and role names compare in any case.
    Actors without a row get all flags false.
    """
    active = (role_members.where(F.col("is_active") > 0)
              .select(normalized_login(F.col("login")).alias("__login"), F.upper(F.trim("role")).alias("__role")))
    admin = F.col("__role") == F.lit(K.ADMIN_ROLE)
    held = active.groupBy("__login").agg(*[
        F.max((admin | (F.col("__role") == F.lit(r))).cast("int")).alias(f"is_{r.lower()}") for r in K.ROLES])
    names = actors.select(F.col(actor).alias("actor")).distinct().withColumn("__login", normalized_login(F.col("actor")))
    flags = [F.coalesce(F.col(f"is_{r.lower()}") == 1, F.lit(False)).alias(f"is_{r.lower()}") for r in K.ROLES]
    out = names.join(held, "__login", "left").select("actor", *flags)
    return out.withColumn("has_any_role", F.greatest(*[F.col(f"is_{r.lower()}") for r in K.ROLES]))


def user_directory(users: DataFrame, branches: DataFrame, active_only: bool = False) -> DataFrame:
    """Users with their branch region; optionally only users not deleted."""
    u = users.where(F.col("deleted_ts").isNull()) if active_only else users
    return (u.join(branches.select("branch_id", F.col("name").alias("region")), "branch_id", "left")
            .select("user_id", "login", "name", "branch_id", "region", "deleted_ts"))


def user_id_by_login(df: DataFrame, login: str, users: DataFrame) -> DataFrame:
    """Adds ``user_id``: the one user with that login (trimmed, any case); -1 if none or several."""
    per_login = (users.groupBy(normalized_login(F.col("login")).alias("__login"))
                 .agg(F.count(F.lit(1)).alias("__n"), F.min("user_id").alias("__uid")))
    j = df.withColumn("__login", normalized_login(F.col(login))).join(per_login, "__login", "left")
    return (j.withColumn("user_id", F.when(F.col("__n") == 1, F.col("__uid")).otherwise(F.lit(-1).cast("long")))
            .drop("__login", "__n", "__uid"))


def user_name_by_id(df: DataFrame, user_id: str, users: DataFrame, out: str = "user_name") -> DataFrame:
    """Adds the user's name, ``?`` when the id is unknown or has no name."""
    names = users.select(F.col("user_id").alias("__uid"), F.col("name").alias("__name"))
    return (df.join(names, F.col(user_id) == F.col("__uid"), "left")
            .withColumn(out, F.coalesce(F.col("__name"), F.lit("?"))).drop("__uid", "__name"))


def next_statuses(requests: DataFrame, transitions: DataFrame, statuses: DataFrame) -> DataFrame:
    """The statuses each request may move to (roles and payment type aside)."""
    edges = transitions.select(F.col("old_status").alias("status"), "new_status").distinct()
    names = statuses.select(F.col("status").alias("new_status"), F.col("name").alias("new_status_name"))
    return (requests.select("request_id", "status").join(edges, "status")
            .join(names, "new_status", "left")
            .select("request_id", "status", "new_status", "new_status_name"))


def dimension_listing(banks: DataFrame, customers: DataFrame, statuses: DataFrame,
                      payment_types: DataFrame) -> DataFrame:
    """Sorted lookup lists in one frame: ``kind, code, name``.

    Banks by name then code, customers by full name, request statuses other
    than activating and activated by code, payment types by code; NULL names
    sort last.  The order is one distributed sort, so a long customer list is
    range-partitioned rather than numbered in one task.
    """
    full = F.concat_ws(" ", "surname", "first_name", "patronymic")

    def listed(df, rank, kind, code, name, key):
        return df.select(F.lit(rank).alias("__rank"), F.lit(kind).alias("kind"), code.cast("string").alias("code"),
                         name.alias("name"), key.alias("__key"), code.try_cast("long").alias("__num"))

    parts = [
        listed(banks, 1, "bank", F.col("bank_code"), F.col("name"), F.col("name")),
        listed(customers, 2, "customer", F.col("customer_id"), full, full),
        listed(statuses.where(~F.col("status").isin(K.REQ_ACTIVATING, K.REQ_ACTIVATED)), 3, "status",
               F.col("status"), F.col("name"), F.lit(None).cast("string")),
        listed(payment_types, 4, "payment_type", F.col("payment_type"), F.col("name"), F.lit(None).cast("string")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return (out.orderBy("__rank", F.asc_nulls_last("__key"), "__num", "code")
            .select("kind", "code", "name"))


def customer_lookup(probes: DataFrame, subscriptions: DataFrame, phones: DataFrame, clients: DataFrame,
                    name_parts: DataFrame, customers: DataFrame, as_of, lang_id: int = 1) -> DataFrame:
    """Find each probe's customer in billing by phone, else locally.

    ``probes`` has ``probe_id, phone, customer_id``.  A trimmed phone matches
    billing when exactly one subscription of that phone is valid at
    ``as_of`` (``start_ts <= as_of <= end_ts - 1 s``); its client's name parts
    in ``lang_id`` are pivoted into surname, first name and patronymic.  With
    none or several, a probe whose ``customer_id`` is a known local customer
    falls back to it and its names (source ``local``); otherwise code 3.
    """
    from ..functions.values import ts_lit
    asof = ts_lit(as_of)
    valid = subscriptions.where((F.col("start_ts") <= asof) & (asof <= F.col("end_ts") - F.expr("INTERVAL 1 SECOND")))
    per_phone = (valid.join(phones, "phone_id")
                 .groupBy(F.trim("phone").alias("__phone"))
                 .agg(F.count(F.lit(1)).alias("__n"), F.min(F.struct("subscriber_id", "client_id")).alias("__s")))
    single = per_phone.where(F.col("__n") == 1).select("__phone", "__s.subscriber_id", "__s.client_id")
    parts = name_parts.where(F.col("lang_id") == lang_id)
    pivot = parts.groupBy("person_id").agg(
        F.max(F.when(F.upper("part") == "SURNAME", F.col("value"))).alias("b_surname"),
        F.max(F.when(F.upper("part") == "NAME", F.col("value"))).alias("b_first_name"),
        F.max(F.when(F.upper("part") == "PATRONYMIC", F.col("value"))).alias("b_patronymic"))
    billing = (single.join(clients, "client_id", "left").join(pivot, "person_id", "left")
               .select("__phone", "subscriber_id", "client_id", "b_surname", "b_first_name", "b_patronymic",
                       F.col("passport").alias("b_passport"), F.col("address").alias("b_address")))
    details = ("surname", "first_name", "patronymic", "passport", "address")
    known = [F.col(c) if c in customers.columns else F.lit(None).cast("string").alias(c) for c in details]
    local = (customers.select(F.col("customer_id").alias("__cid"), F.struct(*known).alias("__own"))
             .groupBy("__cid").agg(F.max("__own").alias("__own")).withColumn("__local", F.lit(True)))
    j = (probes.withColumn("__phone", F.trim("phone")).join(billing, "__phone", "left")
         .join(local, F.col("customer_id") == F.col("__cid"), "left"))
    from_billing = F.col("subscriber_id").isNotNull()
    source = F.when(from_billing, F.lit("billing")).when(F.col("__local").isNotNull(), F.lit("local"))
    return j.select("probe_id", "phone", source.alias("source"),
                    F.when(source.isNull(), F.lit(3)).otherwise(F.lit(0)).cast("int").alias("code"),
                    "subscriber_id", F.when(~from_billing & F.col("__local").isNotNull(), F.col("customer_id"))
                    .alias("customer_id"),
                    *[F.when(from_billing, F.col(f"b_{c}")).otherwise(F.col(f"__own.{c}")).alias(c) for c in details])
