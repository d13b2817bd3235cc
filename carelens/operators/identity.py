"""Who was delivered under which member id, and what was known about each member when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelens.functions.text import is_blank
from carelens.operators.eligibility import STAGED_COLUMNS

PERSON = ["first_name", "last_name", "dob"]


def member_identity_crosswalk(raw: DataFrame) -> DataFrame:
    """One row per person and member id, with the person's main id and the persons sharing the id.

    A person is a set of names and a date of birth, without regard to case
    and outer spaces.  A row without a date of birth goes to the person of
    that name under the same id, if there is exactly one.  The main id is
    the one with the most rows, then with the fewest persons, then the
    smallest.  All steps aggregate, so an id or a name may have any number of rows.
    """
    rows = raw.filter(~is_blank("mem_id")).select(
        "mem_id", "loaded_at", *[F.coalesce(F.upper(F.trim(c)), F.lit("")).alias(c) for c in PERSON]
    )
    seen = {
        "rows_delivered": F.sum("rows_delivered"),
        "first_loaded_at": F.min("first_loaded_at"),
        "last_loaded_at": F.max("last_loaded_at"),
    }
    delivered = rows.groupBy("mem_id", *PERSON).agg(
        F.count("*").alias("rows_delivered"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    names = ["mem_id", "first_name", "last_name"]
    only_birthday = (
        delivered.filter("dob <> ''").groupBy(*names).agg(F.min("dob").alias("only"), F.max("dob").alias("other"))
        .filter("only = other").drop("other")
    )
    persons = (
        delivered.join(only_birthday, names, "left")
        .withColumn("dob", F.when(F.col("dob") == "", F.coalesce("only", F.lit(""))).otherwise(F.col("dob")))
        .groupBy("mem_id", *PERSON)
        .agg(*[total.alias(name) for name, total in seen.items()])
    )
    per_id = persons.groupBy("mem_id").agg(F.count("*").alias("persons_on_id"))
    shared = persons.join(per_id, "mem_id")
    main = shared.groupBy(*PERSON).agg(
        F.min(F.struct(-F.col("rows_delivered"), "persons_on_id", "mem_id")).getField("mem_id").alias("main_mem_id")
    )
    return shared.join(main, PERSON).select(
        *PERSON, "mem_id", *seen, "main_mem_id", (F.col("mem_id") == F.col("main_mem_id")).alias("is_main"), "persons_on_id"
    )


#: The columns whose change makes a new version of a member.
STATE_COLUMNS = STAGED_COLUMNS[STAGED_COLUMNS.index("first_name") :]
HISTORY_COLUMNS = ["member_id", "version", "valid_from", "valid_to", *STATE_COLUMNS, "changed"]


def _best_rows(staged_with_load: DataFrame) -> DataFrame:
    """Each member's row with the latest effective date (then load time, line and file) of every load day."""
    order = [F.col("coverage_effective_date").isNotNull().alias("dated"), F.col("coverage_effective_date").alias("day")]
    best = F.max(F.struct(*order, "loaded_at", "line_no", "source_file", F.struct(*STATE_COLUMNS).alias("state")))
    return staged_with_load.groupBy("member_id", F.to_date("loaded_at").alias("valid_from")).agg(best.alias("best"))


def has_news(staged_with_load: DataFrame, stored: DataFrame) -> bool:
    """Whether any row comes after its member's latest one in the history ``stored``."""
    known = stored.filter("valid_to is null").select(F.col("member_id").alias("_member"), "latest")
    rows = _best_rows(staged_with_load)
    return not rows.join(known, F.col("member_id").eqNullSafe(F.col("_member")), "left").filter("latest is null or best > latest").isEmpty()


def roster_versions(staged_with_load: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Every state of each member over the load days, continuing the history ``stored`` if given.

    The state on a day is the member's row with the latest effective date
    (then load time, line and file) among all loaded so far.  New rows must
    come from the day ``loaded_through``, the last of the stored ones, or
    later; that day's versions are built again, and it does not matter
    whether its known rows are given again.  ``latest`` holds the member's
    row so far, from which a later run continues; HISTORY_COLUMNS are the
    history itself.  The window per member runs over one row per load day.
    """
    days = _best_rows(staged_with_load)
    closed = None
    if stored is not None:
        again = F.col("valid_from") == F.col("loaded_through")
        replaced = F.coalesce(F.col("valid_to") == F.date_sub("loaded_through", 1), F.lit(False))
        closed = stored.filter(F.col("valid_to").isNotNull() & ~replaced)
        # A version that the last day ended is open again; its row ranks below all that came after.
        kind = stored.schema["latest"].dataType
        state = F.struct(*STATE_COLUMNS)
        before = F.struct(F.lit(False), *(F.lit(None).cast(f.dataType) for f in kind.fields[1:-1]), state).cast(kind)
        last = stored.filter(replaced | (F.col("valid_to").isNull() & ~again)).select(
            "member_id", "valid_from", F.when(replaced, before).otherwise(F.col("latest")).alias("best"),
            F.col("version").alias("known_version"), F.col("changed").alias("known_changed"),
        )
        today = stored.filter(F.col("valid_to").isNull() & again).select("member_id", "valid_from", F.col("latest").alias("best"))
        days = today.unionByName(days).groupBy("member_id", "valid_from").agg(F.max("best").alias("best"))
        days = last.unionByName(days, allowMissingColumns=True)
    else:
        days = days.withColumns({"known_version": F.lit(None).cast("int"), "known_changed": F.lit(None).cast("array<string>")})
    w = Window.partitionBy("member_id").orderBy("valid_from")
    member = Window.partitionBy("member_id")
    states = days.withColumns({"so_far": F.max("best").over(w), "latest": F.max("best").over(member), "base": F.coalesce(F.max("known_version").over(member), F.lit(1))})
    states = states.withColumn("before", F.lag("so_far").over(w))
    differs = [F.when(~F.col(f"so_far.state.{c}").eqNullSafe(F.col(f"before.state.{c}")), F.lit(c)) for c in sorted(STATE_COLUMNS)]
    nothing = F.array().cast("array<string>")
    changed = F.when(F.col("before").isNull(), F.coalesce("known_changed", nothing)).otherwise(F.array_compact(F.array(*differs)))
    versions = (
        states.withColumn("changed", changed)
        .filter(F.col("before").isNull() | (F.size("changed") > 0))
        .withColumn("version", (F.col("base") + F.row_number().over(w) - 1).cast("int"))
        .withColumn("valid_to", F.date_sub(F.lead("valid_from").over(w), 1))
        .select("member_id", "version", "valid_from", "valid_to", "so_far.state.*", "changed", "latest")
    )
    return versions if closed is None else closed.select(versions.columns).unionByName(versions)
