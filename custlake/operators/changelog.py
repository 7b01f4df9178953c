"""Operators over captured change events of the operational customer table.

An event has ``change_id`` (log position, orders changes by commit), ``op``
(``r`` snapshot read, ``c`` insert, ``u`` update, ``d`` delete), the customer
key, commit and capture times, and ``before``/``after`` row images.
Redelivered events repeat a ``change_id`` with equal content.

"Latest event per key" is a max over ``struct(change_id, ...)``: the
aggregate is partial in every task, so a hot key leaves each task as one row
and copies of an event never need a separate de-duplication shuffle.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custlake.functions.customer import checked_phone
from custlake.functions.text import names_where
from custlake.operators.sequence import with_neighbours

IMAGE_FIELDS = [
    "nm_cliente",
    "nm_pais_cliente",
    "nm_cidade_cliente",
    "nm_rua_cliente",
    "num_casa_cliente",
    "telefone_cliente",
    "dt_nascimento_cliente",
    "dt_atualizacao",
    "tp_pessoa",
    "vl_renda",
]
# Fields compared when counting effective changes (the update date is not one).
CHANGE_FIELDS = [f for f in IMAGE_FIELDS if f != "dt_atualizacao"]


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per change_id; redelivered copies are equal, any one is kept."""
    return events.dropDuplicates(["change_id"])


def latest_events(events: DataFrame) -> DataFrame:
    """Each key's event with the greatest change_id, whatever the arrival order."""
    last = F.max(F.struct("change_id", "op", "commit_ts", "captured_at", "after")).alias("_last")
    return events.groupBy("cod_cliente").agg(last).select("cod_cliente", "_last.*")


def current_customers(events: DataFrame, as_of: _dt.datetime | None = None) -> DataFrame:
    """Customers as they stand after the counted events; deleted ones are absent.

    With ``as_of``, only events committed at or before it count, whenever
    they were captured. Columns: key, the after image's fields, change_id and
    commit_ts of the applied event.
    """
    if as_of is not None:
        moment = F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz")
        events = events.filter(F.col("commit_ts") <= moment)
    last = latest_events(events).filter(F.col("op") != "d")
    return last.select("cod_cliente", *[F.col(f"after.{f}").alias(f) for f in IMAGE_FIELDS], "change_id", "commit_ts")


def daily_customer_base(events: DataFrame) -> DataFrame:
    """Customers active at the end of each calendar day, and those added and removed since the day before.

    A customer is active while its event with the greatest change_id, of those
    committed up to then, is not a delete. Days run from the first commit to the last,
    those without events included. Each customer's last event of a
    day is a partial aggregate, so a key holds at most one row per day when
    its days are put in order, and copies of an event change nothing.
    """
    last_of_day = events.groupBy("cod_cliente", F.to_date("commit_ts").alias("day")).agg(
        F.max(F.struct("change_id", "op")).alias("_last")
    )
    by_day = Window.partitionBy("cod_cliente").orderBy("day")
    alive = last_of_day.select("cod_cliente", "day", (F.max("_last").over(by_day)["op"] != "d").alias("alive"))
    before = F.coalesce(F.lag("alive").over(by_day), F.lit(False))
    changes = (
        alive.withColumn("before", before)
        .groupBy("day")
        .agg(
            F.count_if(F.col("alive") & ~F.col("before")).alias("added"),
            F.count_if(F.col("before") & ~F.col("alive")).alias("removed"),
        )
    )
    calendar = changes.agg(F.min("day").alias("_from"), F.max("day").alias("_to")).select(
        F.explode(F.sequence("_from", "_to")).alias("day")
    )
    counts = calendar.join(changes, "day", "left").na.fill(0, ["added", "removed"])
    # One row per calendar day is left to sum up.
    active = F.sum(F.col("added") - F.col("removed")).over(Window.orderBy("day"))
    return counts.select("day", active.alias("active"), "added", "removed")


def value_returns(events: DataFrame, within_days: int = 7) -> DataFrame:
    """Changes that bring back a value the field lost at most ``within_days`` before.

    ``events`` hold change_id, cod_cliente, commit_ts and the after image's
    fields, deletes left out and each event once. A field loses a value before
    it can return to it, so the last loss is the entry just before the return among
    all losses and gains of one value; neither a customer nor a value with very many events fills one task.
    """
    linked = with_neighbours(events, "cod_cliente", ["change_id"], ["change_id", *CHANGE_FIELDS], following=False)

    def text(column: str) -> Column:
        return F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit(""))

    each = F.array(
        *[F.struct(F.lit(f).alias("field"), text(f"prev_{f}").alias("old"), text(f).alias("new")) for f in CHANGE_FIELDS]
    )
    changes = linked.filter("prev_change_id IS NOT NULL").select("change_id", "cod_cliente", "commit_ts", F.inline(each))
    sides = F.array(
        F.struct(F.col("old").alias("value"), F.lit(False).alias("gained")),
        F.struct(F.col("new").alias("value"), F.lit(True).alias("gained")),
    )
    entries = (
        changes.filter("old != new")
        .select("change_id", "cod_cliente", "commit_ts", "field", F.inline(sides))
        .withColumn("_thread", F.concat_ws("|", F.col("cod_cliente").cast("string"), "field", "value"))
    )
    threads = with_neighbours(entries, "_thread", ["change_id"], ["commit_ts"], following=False)
    recent = F.col("commit_ts") <= F.col("prev_commit_ts") + F.expr(f"INTERVAL {int(within_days)} DAYS")
    return threads.filter(F.col("gained") & recent).select(
        "change_id", "field", "cod_cliente", F.col("prev_commit_ts").alias("lost_at"), F.col("commit_ts").alias("returned_at")
    )


def silver_layout(current: DataFrame, partition: str) -> DataFrame:
    """Current customers in the Silver layout (upper-case name, checked phone)."""
    return current.select(
        F.col("cod_cliente").cast("long").alias("cod_cliente"),
        F.upper("nm_cliente").alias("nm_cliente"),
        "nm_pais_cliente",
        "nm_cidade_cliente",
        "nm_rua_cliente",
        "num_casa_cliente",
        checked_phone("telefone_cliente").alias("num_telefone_cliente"),
        "dt_nascimento_cliente",
        F.to_date("dt_atualizacao").alias("dt_atualizacao"),
        "tp_pessoa",
        F.col("vl_renda").cast("double").alias("vl_renda"),
        F.lit(partition).alias("anomesdia"),
    )


def history_scd2(events: DataFrame) -> DataFrame:
    """Type-2 versions: every non-delete event opens a version, the next event closes it."""
    distinct = distinct_events(events)
    linked = with_neighbours(distinct, "cod_cliente", ["change_id"], ["commit_ts"], previous=False)
    versions = linked.filter(F.col("op") != "d")
    return versions.select(
        "change_id",
        "cod_cliente",
        "op",
        F.col("commit_ts").alias("valid_from"),
        F.col("next_commit_ts").alias("valid_to"),
        F.col("next_commit_ts").isNull().alias("is_current"),
        *[F.col(f"after.{f}").alias(f) for f in IMAGE_FIELDS],
    )


def late_events(events: DataFrame, bound_minutes: int = 10) -> DataFrame:
    """Distinct events captured strictly more than ``bound_minutes`` after commit."""
    late = events.filter(
        F.col("captured_at") > F.col("commit_ts") + F.expr(f"INTERVAL {int(bound_minutes)} MINUTES")
    )
    return distinct_events(late).select(
        "change_id",
        "cod_cliente",
        "op",
        "commit_ts",
        "captured_at",
        F.timestamp_diff("SECOND", F.col("commit_ts"), F.col("captured_at")).cast("long").alias("delay_seconds"),
    )


def deleted_customers(events: DataFrame, silver: DataFrame) -> DataFrame:
    """Keys whose latest event is a delete, and whether Silver still holds them."""
    deleted = latest_events(events).filter(F.col("op") == "d").select(
        "cod_cliente", F.col("commit_ts").alias("deleted_at")
    )
    held = (
        silver.select(F.col("cod_cliente").cast("long").alias("cod_cliente"))
        .filter(F.col("cod_cliente").isNotNull())
        .distinct()
        .withColumn("in_silver", F.lit(True))
    )
    return deleted.join(held, "cod_cliente", "left").select(
        "cod_cliente", "deleted_at", F.coalesce("in_silver", F.lit(False)).alias("in_silver")
    )


def _differs(a: Column, b: Column) -> Column:
    return ~a.eqNullSafe(b)


def field_changes(events: DataFrame) -> DataFrame:
    """Per commit month and field, updates whose before and after images differ there."""
    updates = distinct_events(
        events.filter((F.col("op") == "u") & F.col("before").isNotNull() & F.col("after").isNotNull())
    )
    per_month = updates.groupBy(F.trunc("commit_ts", "month").alias("month")).agg(
        *[
            F.count_if(_differs(F.col(f"before.{f}"), F.col(f"after.{f}"))).alias(f)
            for f in CHANGE_FIELDS
        ]
    )
    entries = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).cast("long").alias("changes")) for f in CHANGE_FIELDS])
    return per_month.select("month", F.inline(entries)).filter(F.col("changes") >= 1)


def _images_differ(a: str, b: str) -> Column:
    diff = F.lit(False)
    for f in IMAGE_FIELDS:
        diff = diff | _differs(F.col(a)[f], F.col(b)[f])
    return diff


def history_problems(events: DataFrame) -> DataFrame:
    """Events that break a key's history, one row per event and problem.

    ``not_created_first``: a key's first event is an update or delete;
    ``after_delete``: an event follows a delete of the same key;
    ``created_again``: an insert or snapshot read that is not the first event;
    ``before_mismatch``: an update or delete whose before image differs from
    the previous event's after image (NULL fields equal).
    """
    distinct = distinct_events(events)
    per_key = distinct.groupBy("cod_cliente").agg(
        F.min("change_id").alias("_first_id"),
        F.min(F.when(F.col("op") == "d", F.col("change_id"))).alias("_first_delete"),
    )
    linked = with_neighbours(
        distinct.join(per_key, "cod_cliente"), "cod_cliente", ["change_id"], ["change_id", "after"], following=False
    )
    is_first = F.col("change_id") == F.col("_first_id")
    problems = names_where(
        [
            (is_first & F.col("op").isin("u", "d"), "not_created_first"),
            (F.coalesce(F.col("change_id") > F.col("_first_delete"), F.lit(False)), "after_delete"),
            (~is_first & F.col("op").isin("c", "r"), "created_again"),
            (
                F.col("op").isin("u", "d")
                & F.col("before").isNotNull()
                & F.col("prev_change_id").isNotNull()
                & _images_differ("before", "prev_after"),
                "before_mismatch",
            ),
        ]
    )
    return linked.select("change_id", "cod_cliente", F.explode(problems).alias("problem"))


def reconcile_with_silver(events: DataFrame, silver: DataFrame) -> DataFrame:
    """Classify each key as log_only, silver_only, differs or same."""
    log_side = current_customers(events).select(
        "cod_cliente",
        F.upper("nm_cliente").alias("log_name"),
        checked_phone("telefone_cliente").alias("log_phone"),
        F.lit(True).alias("_in_log"),
    )
    latest = (
        silver.filter(F.col("cod_cliente").isNotNull())
        .groupBy(F.col("cod_cliente").cast("long").alias("cod_cliente"))
        .agg(
            F.max(
                F.struct(
                    F.col("dt_atualizacao"),
                    F.col("anomesdia"),
                    F.col("nm_cliente"),
                    F.col("num_telefone_cliente"),
                )
            ).alias("_s")
        )
    )
    silver_side = latest.select(
        "cod_cliente",
        F.col("_s.nm_cliente").alias("silver_name"),
        F.col("_s.num_telefone_cliente").alias("silver_phone"),
        F.lit(True).alias("_in_silver"),
    )
    both = log_side.join(silver_side, "cod_cliente", "full")
    status = (
        F.when(F.col("_in_silver").isNull(), F.lit("log_only"))
        .when(F.col("_in_log").isNull(), F.lit("silver_only"))
        .when(
            F.col("log_name").eqNullSafe(F.col("silver_name")) & F.col("log_phone").eqNullSafe(F.col("silver_phone")),
            F.lit("same"),
        )
        .otherwise(F.lit("differs"))
    )
    return both.select("cod_cliente", status.alias("status"))
