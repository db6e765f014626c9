"""Versioned tables rebuilt from a base table and an ordered change log.

A *history* holds one row per stretch of versions in which a key's row did
not change: ``valid_from`` (inclusive) and ``valid_to`` (exclusive, NULL =
still current). The base table is valid from ``BASE_VERSION``, before any
logged change. With a history:

* the table as of version v is a filter (``valid_from <= v < valid_to``);
* net changes between versions a < b compare only rows whose stretch ends or
  starts inside (a, b] - keys untouched in between never enter the join;
* the change feed of every version at once (v-1 -> v, for all v) is one join
  of stretch ends with stretch starts on (key, version).

Histories are built from grouped aggregates over the log, per-key windows
over the keys the log names (at most one row per key and version), and
semi / anti joins against those keys: base rows the log never names pass
through without a shuffle. Repeated log rows (identical in every column)
count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stagecraft.session import ensure_checkpoint_dir, shuffle_unions

BASE_VERSION = -1  # valid_from of rows taken unchanged from the base table
FROM, TO = "valid_from", "valid_to"


def _close_stretches(rows: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Given one row per (key, valid_from) with a ``_present`` flag, drop rows
    that say the same as the one before, add ``valid_to`` = next ``valid_from`` of
    the key and keep present rows."""
    in_order = Window.partitionBy(key).orderBy(FROM)
    state = F.struct("_present", F.when(F.col("_present"), F.struct(*[F.col(f"`{c}`") for c in cols])).alias("_values"))
    rows = rows.withColumn("_new", ~state.eqNullSafe(F.lag(state).over(in_order))).where("_new")
    return (rows.withColumn(TO, F.lead(FROM).over(in_order))
            .where(F.col("_present")).drop("_present", "_new"))


def _assemble(base: DataFrame, key: str, cols: list[str], changed: DataFrame, changed_keys: DataFrame) -> DataFrame:
    """History = untouched base rows (open-ended, no shuffle: an anti-join
    against the changed keys) plus the stretches of changed keys (their base
    row and change rows, closed by a window over those keys only)."""
    shuffle_unions(base.sparkSession)
    untouched = (base.join(changed_keys, key, "left_anti")
                 .select(key, F.lit(BASE_VERSION).alias(FROM), *[F.col(f"`{c}`") for c in cols],
                         F.lit(None).cast("bigint").alias(TO)))
    touched_base = (base.join(changed_keys, key, "left_semi")
                    .select(key, F.lit(BASE_VERSION).alias(FROM), *[F.col(f"`{c}`") for c in cols],
                            F.lit(True).alias("_present")))
    closed = _close_stretches(touched_base.unionByName(changed.select(key, FROM, *cols, "_present")), key, cols)
    return untouched.unionByName(closed.select(key, FROM, *cols, TO))


def as_of(history: DataFrame, version: int | Column) -> DataFrame:
    """Rows valid at ``version``, without the validity columns."""
    v = F.lit(version) if not isinstance(version, Column) else version
    return (history.where((F.col(FROM) <= v) & (F.col(TO).isNull() | (F.col(TO) > v)))
            .drop(FROM, TO))


def from_version_0(history: DataFrame) -> DataFrame:
    """The history as a table of its own: stretches that are over before version
    0 go, and those of the base table begin there."""
    return (history.where(F.col(TO).isNull() | (F.col(TO) > 0))
            .withColumn(FROM, F.greatest(F.col(FROM), F.lit(0)).cast("bigint")))


def signed(history: DataFrame) -> DataFrame:
    """Each stretch as two changes: ``sign`` 1 at the ``version`` it begins and -1
    at the one that ends it. Summed up to a version, they give the rows valid then."""
    rows = [c for c in history.columns if c not in (FROM, TO)]
    change = lambda at, sign: F.struct(at.cast("bigint").alias("version"), F.lit(sign).alias("sign"))
    both = F.inline(F.array(change(F.col(FROM), 1), change(F.col(TO), -1)))
    return from_version_0(history).select(*rows, both).where(F.col("version").isNotNull())


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder, for histories
    that several steps read."""
    ensure_checkpoint_dir(df.sparkSession)
    shuffle_unions(df.sparkSession)
    return df.checkpoint(eager=True)


def max_version(log: DataFrame, col: str = "version") -> int:
    """Largest version in a change log (0 when it is empty): one scalar."""
    return int(log.agg(F.max(col)).first()[0] or 0)


# ------------------------------------------------------------------ staff


def field_updates_history(base: DataFrame, key: str, edits: DataFrame,
                          field_types: dict[str, str]) -> DataFrame:
    """History of a table edited field by field.

    ``edits`` has ``key, version, edit_id, action ('UPDATE'|'DELETE'),
    field, new_value``. An UPDATE sets column ``field`` (trimmed, any case)
    to ``new_value`` cast to the column type (NULL if it does not cast); a
    DELETE removes the row for good. Edits of keys absent from ``base`` or of
    unknown fields do nothing. Within a version, edits apply in ``edit_id``
    order. Only keys named by the log are shuffled; the prepared log is
    checkpointed once because every step below reads it.
    """
    ensure_checkpoint_dir(base.sparkSession)
    names = {c.lower(): c for c in field_types}
    # replayed rows need no separate pass: every step below is a min or a
    # max_by, which repeated rows cannot change
    log = (edits.select(key, "version", "edit_id", "action", "field", "new_value")
           .withColumn("_field", F.lower(F.trim(F.col("field"))))
           .where((F.col("action") == "DELETE") | ((F.col("action") == "UPDATE") & F.col("_field").isin(list(names))))
           .join(base.select(key), key, "left_semi")
           .checkpoint(eager=True))
    deleted = (log.where(F.col("action") == "DELETE").groupBy(key)
               .agg(F.min("version").alias("_deleted_at")))
    updates = (log.where(F.col("action") == "UPDATE")
               .join(deleted, key, "left")
               .where(F.col("_deleted_at").isNull() | (F.col("version") < F.col("_deleted_at")))
               .groupBy(key, "_field", "version")
               .agg(F.max_by(F.struct(F.col("new_value").alias("v")), F.col("edit_id")).alias("_s")))
    points = (updates.select(key, F.col("version").alias(FROM))
              .union(deleted.select(key, F.col("_deleted_at").alias(FROM))).distinct())
    # carry each field's last update forward to every later point of its key
    touched = updates.select(key, "_field").distinct()
    at_points = points.join(touched, key).select(key, "_field", FROM, F.lit(1).alias("_kind"),
                                                 F.lit(None).cast("struct<v:string>").alias("_s"))
    timeline = updates.select(key, "_field", F.col("version").alias(FROM), F.lit(0).alias("_kind"), "_s")
    carry = Window.partitionBy(key, "_field").orderBy(FROM, "_kind").rowsBetween(Window.unboundedPreceding, 0)
    carried = (timeline.unionByName(at_points)
               .withColumn("_s", F.last("_s", ignorenulls=True).over(carry))
               .where(F.col("_kind") == 1))
    wide = carried.groupBy(key, FROM).pivot("_field", list(names)).agg(F.first("_s"))
    wide = wide.select(key, FROM, *[F.col(f"`{low}`").alias(f"_u_{low}") for low in names])
    changed_keys = log.select(key).distinct()
    states = (points.join(wide, [key, FROM], "left")
              .join(deleted, key, "left")
              .join(base, key))
    cols = []
    for low, col in names.items():
        typed = F.col(f"_u_{low}")["v"].try_cast(field_types[col])
        cols.append(F.when(F.col(f"_u_{low}").isNotNull(), typed).otherwise(F.col(f"`{col}`")).alias(col))
    changed = states.select(
        key, FROM, *cols,
        (F.col("_deleted_at").isNull() | (F.col(FROM) < F.col("_deleted_at"))).alias("_present"))
    return _assemble(base, key, list(field_types), changed, changed_keys)


def field_updates_as_of(base: DataFrame, key: str, edits: DataFrame, field_types: dict[str, str],
                        version: int) -> DataFrame:
    """The field-edited table at one ``version`` (same rules as
    :func:`field_updates_history`), without building the history: the last
    update per (key, field) up to ``version``, pivoted to one row per edited
    key and joined to the base; deleted keys are dropped. No window, and the
    base is only joined with tables the size of the edited keys."""
    names = {c.lower(): c for c in field_types}
    log = (edits.where(F.col("version") <= F.lit(version))
           .select(key, "version", "edit_id", "action", F.lower(F.trim(F.col("field"))).alias("_field"),
                   "new_value"))
    deleted = log.where(F.col("action") == "DELETE").select(key).distinct()
    last = (log.where((F.col("action") == "UPDATE") & F.col("_field").isin(list(names)))
            .groupBy(key, "_field")
            .agg(F.max_by(F.struct(F.col("new_value").alias("v")), F.struct("version", "edit_id")).alias("_s")))
    wide = last.groupBy(key).pivot("_field", list(names)).agg(F.first("_s"))
    wide = wide.select(key, *[F.col(f"`{low}`").alias(f"_u_{low}") for low in names])
    kept = base.join(deleted, key, "left_anti").join(wide, key, "left")
    cols = []
    for low, col in names.items():
        typed = F.col(f"_u_{low}")["v"].try_cast(field_types[col])
        cols.append(F.when(F.col(f"_u_{low}").isNotNull(), typed).otherwise(F.col(f"`{col}`")).alias(col))
    return kept.select(key, *cols)


def field_update_outcomes(base: DataFrame, key: str, edits: DataFrame, field_types: dict[str, str]) -> DataFrame:
    """What each edit of :func:`field_updates_history` did.

    One row per different edit: its own columns with ``field`` trimmed in lower
    case, ``copies`` (how often it is logged), ``outcome`` and the column's value
    before and after it as text. Outcomes: ``no employee`` (the key is absent at
    that point), ``deleted``, ``unknown field``, ``unchanged`` or ``changed``; the
    values are NULL but for the last two. The value before an edit is that of the
    last edit of the same field, or else the base table's.
    """
    names = {c.lower(): c for c in field_types}
    logged = edits.groupBy(*edits.columns).agg(F.count(F.lit(1)).alias("copies"))
    logged = logged.withColumn("field", F.lower(F.trim("field"))).withColumn("_at", F.struct("version", "edit_id"))
    deleted = logged.where(F.col("action") == "DELETE").groupBy(key).agg(F.min("_at").alias("_deleted"))
    first = F.create_map(*[x for low, c in names.items() for x in (F.lit(low), F.col(f"`{c}`").cast("string"))])
    rows = (logged.join(deleted, key, "left")
            .join(base.select(key, first.alias("_base")).join(logged.select(key).distinct(), key, "left_semi"), key, "left"))
    sets = (F.col("action") == "UPDATE") & F.coalesce(F.col("field").isin(list(names)), F.lit(False))
    typed = F.coalesce(*[F.when(F.col("field") == low, F.col("new_value").try_cast(field_types[c]).cast("string"))
                         for low, c in names.items()])
    value = F.when(sets, F.struct(typed.alias("v")))
    before = F.lag("_value").over(Window.partitionBy(key, "field", sets).orderBy("_at"))
    rows = rows.withColumn("_value", value).withColumn("_before", F.when(
        sets, F.coalesce(before, F.struct(F.element_at("_base", F.col("field")).alias("v")))))
    absent = F.col("_base").isNull() | (F.col("_deleted") < F.col("_at"))
    outcome = (F.when(absent, "no employee").when(F.col("action") == "DELETE", "deleted").when(~sets, "unknown field")
               .when(F.col("_value.v").eqNullSafe(F.col("_before.v")), "unchanged").otherwise("changed"))
    told = F.col("outcome").isin("unchanged", "changed")
    return rows.withColumn("outcome", outcome).select(
        *edits.columns, "copies", "outcome", F.when(told, F.col("_before.v")).alias("old_value"),
        F.when(told, F.col("_value.v")).alias("value_after"))


# ------------------------------------------------------------------ deals


def upsert_log_history(base: DataFrame, key: str, value_cols: list[str], log: DataFrame,
                       order_col: str) -> DataFrame:
    """History of a table changed by INSERT / UPDATE / DELETE rows.

    ``log`` has ``key, version, order_col, action`` and ``value_cols``.
    INSERT adds the row or replaces a present one; UPDATE sets the values of
    a present row (and does nothing to an absent one); DELETE removes the
    row. Within a version, rows apply in ``order_col`` order.

    Each (key, version) is first reduced to its net effect with a grouped
    aggregate (partial aggregation, so a key with a huge share of the log is
    reduced by many tasks): the last INSERT / DELETE decides presence, and the
    values are those of the last row when an INSERT came last among them;
    a version of UPDATEs only is a conditional update. The per-key window
    that resolves conditional updates then sees one row per version. Base
    rows of keys the log never names pass through without a shuffle.
    """
    ensure_checkpoint_dir(base.sparkSession)
    # repeated rows cannot change the max_by aggregates below: no distinct pass
    ops = log.select(key, "version", order_col, "action", *value_cols)
    decisive = F.when(F.col("action") != "UPDATE", F.struct(F.col(order_col).alias("o"), F.col("action").alias("a")))
    values = F.struct(*[F.col(c) for c in value_cols])
    net = (ops.groupBy(key, "version")
           .agg(F.max_by(decisive, F.when(decisive.isNotNull(), F.col(order_col))).alias("_last_set"),
                F.max_by(values, F.col(order_col)).alias("_vals"))
           .checkpoint(eager=True))
    changed_keys = net.select(key).distinct()
    in_base = base.select(key).join(changed_keys, key, "left_semi").withColumn("_in_base", F.lit(True))
    before = Window.partitionBy(key).orderBy("version").rowsBetween(Window.unboundedPreceding, -1)
    sets_presence = F.when(F.col("_last_set").isNotNull(), F.col("_last_set.a") == "INSERT")
    resolved = (net.join(in_base, key, "left")
                .withColumn("_was_present", F.coalesce(F.last(sets_presence, ignorenulls=True).over(before),
                                                       F.coalesce(F.col("_in_base"), F.lit(False))))
                # a version of UPDATEs only changes a present row and nothing else
                .where(F.col("_last_set").isNotNull() | F.col("_was_present"))
                .withColumn("_present", F.coalesce(sets_presence, F.lit(True))))
    per_version = resolved.select(key, F.col("version").alias(FROM), "_present",
                                  *[F.when(F.col("_present"), F.col(f"_vals.{c}")).alias(c) for c in value_cols])
    return _assemble(base, key, value_cols, per_version, changed_keys)


def upsert_log_as_of(base: DataFrame, key: str, value_cols: list[str], log: DataFrame, order_col: str,
                     version: int) -> DataFrame:
    """The table of :func:`upsert_log_history` at one ``version``, without its
    history: one grouped pass over the log.

    A key's last INSERT or DELETE tells whether its row is there; without
    either, the base table does. Its last log row holds the values. Base rows
    that the log never names pass through.
    """
    shuffle_unions(base.sparkSession)
    at = F.struct("version", order_col)
    last = log.where(F.col("version") <= F.lit(version)).groupBy(key).agg(
        F.max_by("action", F.when(F.col("action") != "UPDATE", at)).alias("_set"),
        F.max_by(F.struct(*value_cols), at).alias("_values"))
    present = last.where(F.col("_set") == "INSERT").unionByName(
        last.where(F.col("_set").isNull()).join(base.select(key), key, "left_semi"))
    return (base.join(last.select(key), key, "left_anti").select(key, *value_cols)
            .unionByName(present.select(key, *[F.col(f"_values.{c}") for c in value_cols])))


# ------------------------------------------------------------- differences


def row_id(*keys: str) -> Column:
    """Stable row id: equal for equal keys, different otherwise."""
    return F.sha2(F.to_json(F.struct(*[F.col(k) for k in keys])), 256)


def _pair_changes(old: DataFrame, new: DataFrame, keys: list[str], compare: list[str],
                  out_cols: list[str], extra_keys: list[str] = ()) -> DataFrame:
    """Full outer join of leaving and arriving rows on ``keys + extra_keys``
    into DELETE / INSERT rows with an update flag."""
    join_keys = list(keys) + list(extra_keys)
    o = old.select(*join_keys, F.struct(*[F.col(c) for c in out_cols]).alias("_old"))
    n = new.select(*join_keys, F.struct(*[F.col(c) for c in out_cols]).alias("_new"))
    both = o.join(n, join_keys, "full")
    same = F.lit(True)
    for c in compare:
        same = same & F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}"))
    is_update = F.col("_old").isNotNull() & F.col("_new").isNotNull()
    rows = both.where(~(is_update & same)).select(
        *join_keys, is_update.alias("is_update"),
        F.array_compact(F.array(
            F.when(F.col("_old").isNotNull(), F.struct(F.lit("DELETE").alias("action"), F.col("_old").alias("r"))),
            F.when(F.col("_new").isNotNull(), F.struct(F.lit("INSERT").alias("action"), F.col("_new").alias("r")))
        )).alias("_ch"))
    flat = rows.select(*join_keys, "is_update", F.explode("_ch").alias("_c"))
    return flat.select(*[F.col(f"_c.r.{c}").alias(c) for c in out_cols], *list(extra_keys),
                       F.col("_c.action").alias("action"), "is_update")


def changes_between(history: DataFrame, keys: list[str], compare: list[str], a: int, b: int,
                    out_cols: list[str] | None = None, reuse: bool = True) -> DataFrame:
    """Net changes from version ``a`` to ``b``: DELETE rows carry old values,
    INSERT rows new values; a key present at both with a ``compare`` column
    different gives both rows with ``is_update`` true. Adds ``row_id``.
    The history is read twice, so it is materialized first unless ``reuse``
    is false (the caller already did)."""
    out_cols = out_cols or [c for c in history.columns if c not in (FROM, TO)]
    history = materialize(history) if reuse else history
    old = history.where((F.col(FROM) <= a) & F.col(TO).isNotNull() & (F.col(TO) > a) & (F.col(TO) <= b))
    new = history.where((F.col(FROM) > a) & (F.col(FROM) <= b) & (F.col(TO).isNull() | (F.col(TO) > b)))
    return _pair_changes(old, new, keys, compare, out_cols).withColumn("row_id", row_id(*keys))


def change_feed(history: DataFrame, keys: list[str], compare: list[str],
                out_cols: list[str] | None = None, reuse: bool = True) -> DataFrame:
    """Changes of every version against the one before it, in one pass:
    stretches ending at v meet stretches starting at v. Adds ``version``
    and ``row_id``. Materializes the history first unless ``reuse`` is
    false."""
    out_cols = out_cols or [c for c in history.columns if c not in (FROM, TO)]
    history = materialize(history) if reuse else history
    ends = history.where(F.col(TO).isNotNull()).withColumn("version", F.col(TO))
    starts = history.where(F.col(FROM) > F.lit(BASE_VERSION)).withColumn("version", F.col(FROM))
    # a stretch starting at version 0 is part of the table as given, not a change
    starts = starts.where(F.col("version") > 0)
    ends = ends.where(F.col("version") > 0)
    feed = _pair_changes(ends, starts, keys, compare, out_cols, extra_keys=["version"])
    return feed.withColumn("row_id", row_id(*keys))


def join_histories(left: DataFrame, right: DataFrame, on: Column, cols: list[Column]) -> DataFrame:
    """History of the join of two histories: pairs of rows that match ``on``
    and whose stretches overlap, valid over the overlap. The inputs are
    aliased ``l`` and ``r``; ``on`` and ``cols`` refer to ``l.<col>`` and
    ``r.<col>``."""
    lf, lt, rf, rt = (F.col(f"l.{FROM}"), F.col(f"l.{TO}"), F.col(f"r.{FROM}"), F.col(f"r.{TO}"))
    start = F.greatest(lf, rf)
    end = F.least(lt, rt)  # least skips NULL (open) ends
    overlap = F.when(lt.isNull() & rt.isNull(), F.lit(True)).otherwise(start < end)
    return (left.alias("l").join(right.alias("r"), on & overlap)
            .select(*cols, start.alias(FROM), end.alias(TO)))
