"""Payroll: rate changes and indexing with a rate history, project closing with bonus
hours, work-log intake, best workers and monthly salary.

Procedures that the call log records one at a time run here as set-based jobs over
all logged calls. A refused call becomes a row with its message instead of an
exception. Rates are integers and every rate step truncates toward zero, so
successive changes of one employee must be applied in order; that fold streams over
the employee's changes sorted by call and position, with constant memory.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerframe.functions.expr import UUID_PATTERN, exact_div, trunc_div
from ledgerframe.operators.keys import assign_keys
from ledgerframe.operators import constraints as C
from ledgerframe.operators.windows import as_of, running_totals
from ledgerframe.plans import calls as K
from ledgerframe.session import configure, run_folder
from ledgerframe.sources.raw import read_raw
from ledgerframe.sources.store import TableStore

TODAY = "2024-04-01"
HISTORY_START = "2020-12-26"
CLOSED = "Project already closed"
INVALID_HOURS = "Invalid hours"
RATE_RANGE = "Rate out of range"
BONUS_CAP = 16
OVERTIME_AFTER = 160


# Rate changes ---------------------------------------------------------------------------------

def _step(rate, change):
    """rate + truncate_toward_zero(rate * change / 100); NULL in, NULL out."""
    if rate is None or change is None:
        return None
    prod = rate * change
    q = abs(prod) // 100
    return rate + (q if prod >= 0 else -q)


_STATE_SCHEMA = "kind int, call_id bigint, position int, id string, name string, rate bigint"
_EMPLOYEE, _STEP = 0, 1


def _fold_state_batches(batches: Iterator[pd.DataFrame], opening: int | None = None) -> Iterator[pd.DataFrame]:
    """Employees and their changes in one stream, sorted by lower-cased id, employee
    rows first, then changes by call and position. Emits a step row per change and
    employee it matches, then each employee with the final rate. Employees sharing
    a lower-cased id all take the change; a NULL id matches nothing. With an
    `opening` call (the indexing that produced the employees' rates), each employee
    with a rate also emits that call's step."""
    key, group = object(), []
    out = []

    def flush():
        for eid, name, rate in group:
            out.append((_EMPLOYEE, None, None, eid, name, rate))

    for pdf in batches:
        cols = zip(pdf["_key"], pdf["kind"], pdf["call_id"], pdf["position"], pdf["id"], pdf["name"], pdf["rate"])
        for k, kind, call_id, position, eid, name, value in cols:
            k = None if pd.isna(k) else k
            if k != key:
                flush()
                key, group = k, []
            value = None if pd.isna(value) else int(value)
            if kind == _EMPLOYEE:
                group.append([eid, name, value])
                if value is not None and opening is not None:
                    out.append((_STEP, opening, 0, eid, None, value))
            elif k is not None:
                for e in group:
                    e[2] = _step(e[2], value)
                    out.append((_STEP, int(call_id), int(position), e[0], None, e[2]))
        if out:
            yield _state_frame(out)
            out = []
    flush()
    if out:
        yield _state_frame(out)


def _state_frame(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=["kind", "call_id", "position", "id", "name", "rate"])
    for c in ("call_id", "position", "rate"):
        frame[c] = pd.array(frame[c], dtype="Int64")
    return frame


def fold_state(employees: DataFrame, changes: DataFrame, opening_call: int | None = None,
               partitions: int | None = None) -> DataFrame:
    """One shuffle for a batch of rate changes: employees (id, name, rate) and their
    changes (call_id, position, employee_key, rate_change) meet on the lower-cased
    id and are folded in order. Returns kind 0 rows (id, name, final rate; every
    employee once) and kind 1 rows (call_id, position, id, rate after the step).
    With `opening_call`, the employees' rates are the result of that call (an
    indexing), and each non-NULL one also gives a step at position 0."""
    n = partitions or int(employees.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # employee rows sort first by kind; their call and position are never read
    people = employees.select(F.lower("id").alias("_key"), F.lit(_EMPLOYEE).alias("kind"),
                              F.lit(0).cast("bigint").alias("call_id"), F.lit(0).alias("position"),
                              "id", "name", F.col("rate").cast("bigint"))
    steps = changes.select(F.col("employee_key").alias("_key"), F.lit(_STEP).alias("kind"), "call_id", "position",
                           F.lit(None).cast("string").alias("id"), F.lit(None).cast("string").alias("name"),
                           F.col("rate_change").cast("bigint").alias("rate"))
    both = (people.unionByName(steps).repartition(n, "_key")
            .sortWithinPartitions("_key", "kind", "call_id", "position"))
    opening = None if opening_call is None else int(opening_call)
    return both.mapInPandas(lambda batches: _fold_state_batches(batches, opening), _STATE_SCHEMA)


def apply_rate_changes(employees: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(employees with final rates, one row per applied change with its new rate).

    `changes` rows are (call_id, position, employee_key lower-cased, rate_change);
    unmatched ids do nothing. Both results read one fold; write `fold_state` once
    when both are needed."""
    state = fold_state(employees.select("id", "name", "rate"), changes)
    return state_employees(state), state_steps(state)


def state_employees(state: DataFrame) -> DataFrame:
    return state.where(F.col("kind") == _EMPLOYEE).select("id", "name", F.col("rate").cast("int"))


def state_steps(state: DataFrame) -> DataFrame:
    return state.where(F.col("kind") == _STEP).select(
        "call_id", "position", F.col("id").alias("employee_id"), F.col("rate").cast("int"))


def history_rows(steps: DataFrame, today: str = TODAY) -> DataFrame:
    """History rows for applied changes that left a non-NULL rate."""
    return (steps.where(F.col("rate").isNotNull())
            .select("call_id", "position", "employee_id", "rate", F.lit(today).cast("date").alias("from_date")))


def index_rates(employees: DataFrame, pct: int | str = 5) -> DataFrame:
    """Raise every rate by pct %, or pct + 2 % when strictly below the mean rate
    taken before the update; the mean test is `rate * count < sum`, exactly.

    `pct` is an integer or the name of a column of `employees` holding it."""
    stats = employees.agg(F.struct(F.sum("rate").alias("s"), F.count("rate").alias("n"))).scalar()
    total, n = stats.getField("s"), stats.getField("n")
    p = F.lit(pct) if isinstance(pct, int) else F.col(pct)
    below = F.col("rate").cast("bigint") * n < total
    step = F.when(below, p + 2).otherwise(p)
    new = F.col("rate") + trunc_div(F.col("rate") * step, 100)
    return employees.withColumn("rate", new.cast("int"))


def seed_rate_history(employees: DataFrame, from_date: str = HISTORY_START) -> DataFrame:
    """One opening history row per employee with a rate."""
    rows = employees.where(F.col("rate").isNotNull()).select(F.col("id").alias("employee_id"), "rate")
    return assign_keys(rows, ["employee_id"]).select(
        "id", "employee_id", "rate", F.lit(from_date).cast("date").alias("from_date"))


# Projects and work logs -----------------------------------------------------------------------

def _projects(projects: DataFrame) -> DataFrame:
    return projects.select(F.col("id").alias("project_id"), F.lower("id").alias("project_key"), "is_active",
                           "estimated_time")


def close_projects(projects: DataFrame, logs: DataFrame, closes: DataFrame,
                   extra_logs: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Close projects by call. Returns (projects, bonus rows, rejected calls).

    `closes` holds (call_id, called_at, project_key). The first call on a project
    that is not already inactive closes it; every other call on it is rejected.
    Bonus = floor((estimate - hours) * 0.75 / log rows), capped at 16, paid once per
    distinct worker when positive. `extra_logs` (call_id, project_key, employee_id,
    work_hours) are work rows logged by earlier calls: each counts for a close with
    a larger call_id.
    """
    proj = _projects(projects)
    known = closes.join(proj, "project_key")
    first = known.groupBy("project_key").agg(F.min("call_id").alias("_first"))
    judged = known.join(first, "project_key").withColumn(
        "_ok", (F.col("call_id") == F.col("_first")) & F.coalesce(F.col("is_active"), F.lit(True)))
    done = judged.where("_ok")
    rejected = judged.where(~F.col("_ok")).select("call_id", F.lit("close_project").alias("routine"),
                                                   F.lit(CLOSED).alias("message"))
    base = logs.select(F.lower("project_id").alias("project_key"), "employee_id", "work_hours",
                       F.lit(None).cast("bigint").alias("call_id"))
    rows = base if extra_logs is None else base.unionByName(
        extra_logs.select("project_key", "employee_id", "work_hours", "call_id"))
    counted = done.select("project_key", F.col("call_id").alias("_close")).join(rows, "project_key").where(
        F.col("call_id").isNull() | (F.col("call_id") < F.col("_close")))
    stats = counted.groupBy("project_key").agg(F.sum("work_hours").alias("_hours"),
                                               F.count("employee_id").alias("_n"))
    spare = (F.col("estimated_time") - F.col("_hours")) * 3
    bonus = F.when(F.col("estimated_time").isNotNull() & (F.col("_n") > 0) & (spare > 0),
                   F.least(exact_div(spare, F.col("_n") * 4), F.lit(BONUS_CAP)))
    awarded = (done.join(stats, "project_key", "left").withColumn("bonus", bonus)
               .where(F.col("bonus") > 0))
    workers = counted.select("project_key", "employee_id").where(F.col("employee_id").isNotNull()).distinct()
    bonus_rows = awarded.join(workers, "project_key").select(
        "employee_id", "project_id", F.to_date("called_at").alias("work_date"),
        F.col("bonus").cast("int").alias("work_hours"), F.lit(False).alias("required_review"),
        F.lit(False).alias("is_paid"))
    closed_keys = done.select("project_key", F.lit(True).alias("_closed"))
    new_projects = (proj.join(closed_keys, "project_key", "left")
                    .select("project_id", F.when(F.col("_closed"), F.lit(False)).otherwise(F.col("is_active"))
                            .alias("is_active"), "estimated_time")
                    .withColumnRenamed("project_id", "id"))
    return new_projects, bonus_rows, rejected


def log_work(entries: DataFrame, projects: DataFrame, closed_at: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Validate logged work. Returns (accepted rows, rejected calls).

    Refused with 'Project already closed' when the project is inactive (or, with
    `closed_at` (project_key, _closed_by), closed by an earlier call), else with
    'Invalid hours' outside 1..24. Unknown projects and NULL hours pass. Review is
    required above 16 hours or for dates after the call's day or more than a week
    before it.
    """
    proj = projects.select(F.lower("id").alias("project_id"), "is_active")
    j = entries.join(proj, "project_id", "left")
    inactive = F.coalesce(~F.col("is_active"), F.lit(False))
    if closed_at is not None:
        j = j.join(closed_at.withColumnRenamed("project_key", "project_id"), "project_id", "left")
        inactive = inactive | F.coalesce(F.col("_closed_by") < F.col("call_id"), F.lit(False))
    hours = F.col("worked_hours")
    reason = F.when(inactive, F.lit(CLOSED)).when((hours < 1) | (hours > 24), F.lit(INVALID_HOURS))
    judged = j.withColumn("message", reason)
    today = F.to_date("called_at")
    review = (F.coalesce(hours > 16, F.lit(False)) | F.coalesce(F.col("work_date") > today, F.lit(False))
              | F.coalesce(F.col("work_date") < F.date_sub(today, 7), F.lit(False)))
    accepted = judged.where(F.col("message").isNull()).select(
        "call_id", "employee_id", "project_id", "work_date", hours.cast("int").alias("work_hours"),
        review.alias("required_review"), F.lit(False).alias("is_paid"))
    rejected = judged.where(F.col("message").isNotNull()).select(
        "call_id", F.lit("log_work").alias("routine"), "message")
    return accepted, rejected


def best_project_workers(logs: DataFrame, employees: DataFrame, n: int = 3) -> DataFrame:
    """Per project, the n employee names with the most hours (namesakes merge)."""
    named = logs.join(employees.select(F.col("id").alias("employee_id"), "name"), "employee_id")
    sums = (named.groupBy("project_id", "name").agg(F.sum("work_hours").alias("work_hours"))
            .where(F.col("work_hours").isNotNull()))
    w = Window.partitionBy("project_id").orderBy(F.desc("work_hours"), F.asc("name"))
    return (sums.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n)
            .select("project_id", F.col("name").alias("employee"), F.col("work_hours").cast("bigint")))


def month_salary(logs: DataFrame, employees: DataFrame, begin: str = "2023-11-01", end: str = "2023-12-31") -> DataFrame:
    """Salary for unpaid, review-free hours in [begin, end]: the rate up to 160 hours
    and 1.25 times the rate above. Marks nothing as paid."""
    due = logs.where((F.col("required_review") == F.lit(False)) & (F.col("is_paid") == F.lit(False))
                     & F.col("work_date").between(F.lit(begin).cast("date"), F.lit(end).cast("date")))
    hours = due.groupBy("employee_id").agg(F.sum("work_hours").alias("worked_hours"))
    rate = F.col("rate").cast("decimal(20,2)")
    h = F.col("worked_hours").cast("decimal(20,2)")
    salary = F.when(F.col("worked_hours") <= OVERTIME_AFTER, rate * h).otherwise(
        rate * OVERTIME_AFTER + rate * (h - OVERTIME_AFTER) * F.lit(1.25).cast("decimal(3,2)"))
    return (hours.join(employees.select(F.col("id").alias("employee_id"), "rate"), "employee_id")
            .select(F.col("employee_id").alias("id"), F.col("worked_hours").cast("bigint"),
                    salary.cast("decimal(9,2)").alias("salary")))


def rate_versions(employees: DataFrame, steps: DataFrame, opened: str = HISTORY_START) -> DataFrame:
    """The rate that each employee has from a day on: employee_id (lower case), work_date, rate.

    `steps` are applied changes with the time of their call. Of several on one day the last one
    counts, by call and position; a change beats the opening rate."""
    seed = employees.select(F.lower("id").alias("employee_id"), F.lit(opened).cast("date").alias("work_date"),
                            F.lit(None).cast("bigint").alias("call_id"), F.lit(None).cast("int").alias("position"), "rate")
    changes = steps.select(F.lower("employee_id").alias("employee_id"), F.to_date("called_at").alias("work_date"),
                           "call_id", "position", "rate")
    return (seed.unionByName(changes).where(F.col("rate").isNotNull()).groupBy("employee_id", "work_date")
            .agg(F.max_by("rate", F.struct("call_id", "position")).alias("rate")))


def labour_cost(logs: DataFrame, versions: DataFrame) -> DataFrame:
    """Hours and their cost per project and month, each day's hours at the rate then in force.

    Hours without a rate, such as those of unknown employees, are `unpriced_hours` and cost
    nothing. Work is added up by person, project and day before it meets the rates."""
    days = (logs.groupBy(F.lower("employee_id").alias("employee_id"), F.lower("project_id").alias("project_id"), "work_date")
            .agg(F.coalesce(F.sum("work_hours"), F.lit(0)).alias("hours")))
    priced = as_of(days, versions, ["employee_id"], "work_date", "rate", lambda day: F.trunc(day, "month"))
    return priced.groupBy("project_id", F.trunc("work_date", "month").alias("month")).agg(
        F.sum("hours").alias("hours"), F.sum(F.col("hours") * F.coalesce("rate", F.lit(0))).alias("cost"),
        F.sum(F.when(F.col("rate").isNull(), F.col("hours")).otherwise(0)).alias("unpriced_hours"))


def project_overruns(projects: DataFrame, logs: DataFrame) -> DataFrame:
    """Hours of every project, and the first day on which their sum passed its estimate.

    Exactly the estimate isn't over; without work or estimate the day is NULL."""
    work = logs.select(F.lower("project_id").alias("_key"), "work_date", F.coalesce("work_hours", F.lit(0)).cast("bigint").alias("hours"))
    sums = running_totals(work, ["_key"], "work_date", ["hours"], lambda day: F.trunc(day, "month"))
    known = projects.select(F.col("id").alias("project_id"), F.lower("id").alias("_key"), "estimated_time")
    over = F.min(F.when(F.col("hours") > F.col("estimated_time"), F.col("work_date")))
    return (known.join(sums, "_key", "left").groupBy("project_id", "estimated_time")
            .agg(F.coalesce(F.max_by("hours", "work_date"), F.lit(0)).alias("hours"), over.alias("over_on")))


# Replay of the whole call log ----------------------------------------------------------------

_REFUSED = 2
_INT = np.iinfo(np.int32)
_CHANGE = np.dtype([("call_id", "i8"), ("position", "i4"), ("place", "i8"), ("value", "i8"), ("given", "?")])
ROWS_AT_ONCE = 50_000
STEPS_KEPT = 25  # so many indexings after each other before their rates go to shared storage


def _read_share(batches: Iterator[pa.RecordBatch]) -> tuple[pd.DataFrame, np.ndarray, np.ndarray, np.ndarray]:
    """Some employees, their rates, which of these are known, and their changes in order.
    Employees sharing a lower-cased id all take a change; a NULL id matches nothing."""
    found = [batch.to_pandas(integer_object_nulls=True) for batch in batches]
    rows = pd.concat(found) if found else pd.DataFrame(columns=["kind", "call_id", "position", "key", "id", "name", "value"])
    people = rows[rows["kind"] == _EMPLOYEE].reset_index(drop=True)
    places = people[["key"]].assign(place=people.index).dropna()
    steps = rows.loc[rows["kind"] == _STEP, ["call_id", "position", "key", "value"]].merge(places, on="key")
    changes = np.zeros(len(steps), _CHANGE)
    for name in ("call_id", "position", "place"):
        changes[name] = steps[name].to_numpy(np.int64)
    changes["given"] = steps["value"].notna()
    changes["value"] = [0 if pd.isna(v) else int(v) for v in steps["value"]]
    rate = np.array([0 if pd.isna(v) else int(v) for v in people["value"]], np.int64)
    return people[["id", "name"]], rate, people["value"].notna().to_numpy(bool), np.sort(changes, order=["call_id", "position", "place"])


def _apply_changes(rate: np.ndarray, known: np.ndarray, changes: np.ndarray) -> np.ndarray:
    """Change the rates in order. Tells the new `value` of each change, if it is `given`, and if it
    `fits` an int; if not, the employee keeps the old rate."""
    out = np.zeros(len(changes), [*_CHANGE.descr, ("fits", "?")])
    for k, (call_id, position, place, value, given) in enumerate(changes.tolist()):
        new = _step(int(rate[place]) if known[place] else None, value if given else None)
        fits = new is None or _INT.min <= new <= _INT.max
        if fits:
            rate[place], known[place] = new or 0, new is not None
        out[k] = call_id, position, place, rate[place], new is not None, fits
    return out


def _apply_indexing(rate: np.ndarray, known: np.ndarray, p: int, total: int, n: int) -> np.ndarray:
    """Raise the rates as `index_rates` does, `total` being the sum of all `n` known ones. Tells
    which new rates fit an int; the others stay as they were."""
    exact = rate if abs(p) < _INT.max - 2 else rate.astype(object)  # the product needs more than 64 bits
    change = exact * np.where(rate * n < total, p + 2, p)
    new = exact + np.where(change < 0, -1, 1) * (abs(change) // 100)
    fits = known & np.asarray((new >= _INT.min) & (new <= _INT.max), bool)
    rate[fits] = new[fits].astype(np.int64)
    return fits


def _rate_totals(log: DataFrame, indexings: list[tuple[int, int]]) -> list[tuple[int, int, int, int]]:
    """(call_id, p, sum, count) of all rates that each indexing (call_id, p) finds.

    The rates stay where they are, a share of the employees in each task; one short job for
    each indexing takes them on to the next one and adds them up."""
    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(_read_share(batches)[1:])], pa.binary())], ["share"])

    def go_on(share: tuple, last: tuple | None, until: int) -> tuple:
        rate, known, changes = share
        if last is not None:
            _apply_indexing(rate, known, *last[1:])
        end = int(np.searchsorted(changes["call_id"], until))
        _apply_changes(rate, known, changes[:end])
        return rate, known, changes[end:].copy()

    spark = log.sparkSession
    n = min(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    shares = log.repartition(n, "key").mapInArrow(load, "share binary").rdd.map(lambda row: pickle.loads(row.share))
    found, held = [], []
    for k, (call_id, p) in enumerate(indexings):
        last = found[-1] if found else None
        shares = shares.map(lambda share, last=last, until=call_id: go_on(share, last, until)).persist(StorageLevel.MEMORY_AND_DISK)
        held.append(shares)
        if k % STEPS_KEPT == STEPS_KEPT - 1:
            shares.checkpoint()
        sums = shares.map(lambda share: (int(share[0][share[1]].sum()), int(share[1].sum()))).collect()
        found.append((call_id, p, sum(s for s, _ in sums), sum(c for _, c in sums)))
        if len(held) > 1:
            held.pop(0).unpersist()
    for shares in held:
        shares.unpersist()
    return found


def replay_rates(employees: DataFrame, changes: DataFrame, indexings: DataFrame) -> DataFrame:
    """Rate changes (see `fold_state`) and indexings (call_id, p) in the order of their calls.

    An indexing needs the mean of all rates at that moment. These are found first; then every
    task replays the whole log for its share of the employees. Returns the rows of `fold_state`,
    with position 0 for an indexing, and kind 2 rows: calls (position 0: an indexing) with a
    new rate that is no int. Such a rate is refused; the call's other rates count.
    """
    people = employees.select(F.lower("id").alias("key"), F.lit(_EMPLOYEE).alias("kind"), F.lit(None).cast("bigint").alias("call_id"),
                              F.lit(None).cast("int").alias("position"), "id", "name", F.col("rate").cast("bigint").alias("value"))
    steps = changes.select(F.col("employee_key").alias("key"), F.lit(_STEP).alias("kind"), "call_id", "position",
                           F.col("rate_change").cast("bigint").alias("value"))
    log = people.unionByName(steps, allowMissingColumns=True)
    totals = _rate_totals(log, [(r.call_id, r.p) for r in indexings.select("call_id", "p").orderBy("call_id").collect()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        people, rate, known, changes = _read_share(batches)
        ids, names = (pa.array(people[c], pa.string()) for c in ("id", "name"))

        def rows(kind: int, call_id: np.ndarray | None, position: np.ndarray | None, place: np.ndarray, value: np.ndarray,
                 given: np.ndarray) -> Iterator[pa.RecordBatch]:
            for at in range(0, len(place), ROWS_AT_ONCE):
                part = slice(at, at + ROWS_AT_ONCE)
                who, none = pa.array(place[part]), pa.nulls(len(place[part]), pa.int64())
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(who), kind, np.int32)), none if call_id is None else pa.array(call_id[part]),
                    (none if position is None else pa.array(position[part])).cast(pa.int32()), ids.take(who),
                    names.take(who) if kind == _EMPLOYEE else none.cast(pa.string()), pa.array(value[part], mask=~given[part])],
                    ["kind", "call_id", "position", "id", "name", "rate"])

        for call_id, *indexing in [*totals, (None,)]:
            end = len(changes) if call_id is None else int(np.searchsorted(changes["call_id"], call_id))
            for at in range(0, end, ROWS_AT_ONCE):
                done = _apply_changes(rate, known, changes[at:min(end, at + ROWS_AT_ONCE)])
                for kind, part in ((_STEP, done[done["fits"]]), (_REFUSED, done[~done["fits"]])):
                    yield from rows(kind, *(part[c] for c in ("call_id", "position", "place", "value", "given")))
            changes = changes[end:]
            if call_id is not None:
                fits = _apply_indexing(rate, known, *indexing)
                # one row is enough to tell that the call had a rate refused
                for kind, place in ((_STEP, np.flatnonzero(fits)), (_REFUSED, np.flatnonzero(known & ~fits)[:1])):
                    yield from rows(kind, np.full(len(place), call_id), np.zeros(len(place), np.int32), place, rate[place], known[place])
        yield from rows(_EMPLOYEE, None, None, np.arange(len(rate)), rate, known)

    return log.repartition("key").mapInArrow(run, _STATE_SCHEMA)


def replay(employees: DataFrame, projects: DataFrame, logs: DataFrame, calls: DataFrame,
           store: TableStore, today: str = TODAY) -> dict[str, DataFrame]:
    """Apply every valid payroll call in call_id order, each seeing the state the
    earlier ones left.

    Closing and work logging only interact through call order, so they are
    resolved with joins: a work entry is refused when an earlier call closed its
    project, and a close counts the work rows accepted before it. Rates change in
    call order (see `replay_rates`).
    """
    entries = store.write(K.log_work_args(calls), "log_work_calls")
    closes = store.write(K.close_project_args(calls), "close_calls")

    proj = _projects(projects)
    known = closes.join(proj, "project_key")
    first = known.groupBy("project_key").agg(F.min("call_id").alias("_first"))
    closed_at = (known.join(first, "project_key")
                 .where((F.col("call_id") == F.col("_first")) & F.coalesce(F.col("is_active"), F.lit(True)))
                 .select("project_key", F.col("call_id").alias("_closed_by")))
    accepted, log_rejected = log_work(entries, projects, closed_at)
    accepted = store.write(accepted, "accepted_work")
    extra = accepted.select("call_id", F.col("project_id").alias("project_key"), "employee_id", "work_hours")
    new_projects, bonus, close_rejected = close_projects(projects, logs, closes, extra)

    changes = store.write(K.rate_change_args(calls).select("call_id", "position", "employee_key", "rate_change"),
                          "rate_changes")
    state = store.write(replay_rates(employees, changes, K.indexing_args(calls)), "rates")
    rate_steps = history_rows(state_steps(state), today)
    routine = F.when(F.col("position") == 0, "indexing_salary").otherwise("update_employees_rate")
    rate_rejected = (state.where(F.col("kind") == _REFUSED).select("call_id", routine.alias("routine"), F.lit(RATE_RANGE).alias("message"))
                     .distinct())
    work_logs = logs.unionByName(accepted.drop("call_id")).unionByName(bonus)
    return {
        "employees": state_employees(state),
        "projects": new_projects,
        "work_logs": work_logs,
        "rate_history": rate_steps.orderBy("call_id", "position").drop("call_id", "position"),
        "rate_steps": rate_steps,
        "rejected": log_rejected.unionByName(close_rejected).unionByName(rate_rejected),
    }


# Jobs over a folder of raw tables ------------------------------------------------------------

def _read(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    configure(spark)
    return [read_raw(spark, folder, n) for n in names]


def routine_call_validation_job(spark, folder):
    """Classify every call; write the refused ones to a quarantine table."""
    (calls,) = _read(spark, folder, "routine_calls")
    store = TableStore(spark, run_folder(spark, "call_validation"))
    checked = store.write(K.validate_calls(calls), "calls")
    store.write(checked.where(F.col("status") != "ok"), "quarantine")
    return checked


def _rate_batch(spark, folder):
    employees, calls = _read(spark, folder, "employees", "routine_calls")
    changes = K.rate_change_args(calls).select("call_id", "position", "employee_key", "rate_change")
    return employees, fold_state(employees.select("id", "name", "rate"), changes)


def rate_changes_apply_job(spark, folder):
    """Apply all logged rate batches; write employees and the appended history."""
    employees, state = _rate_batch(spark, folder)
    store = TableStore(spark, run_folder(spark, "rate_changes"))
    state = store.write(state, "fold")
    store.write(seed_rate_history(employees).drop("id"), "rate_history")
    store.write(history_rows(state_steps(state)).select("employee_id", "rate", "from_date"), "rate_history",
                mode="append")
    return store.write(state_employees(state), "employees")


def rate_history_from_changes_job(spark, folder):
    return history_rows(state_steps(_rate_batch(spark, folder)[1]))


def rate_indexing_job(spark, folder):
    (employees,) = _read(spark, folder, "employees")
    store = TableStore(spark, run_folder(spark, "rate_indexing"))
    new = store.write(index_rates(employees, 5).select("id", "name", "rate"), "employees")
    store.write(new.where(F.col("rate").isNotNull()).select(
        F.col("id").alias("employee_id"), "rate", F.lit(TODAY).cast("date").alias("from_date")), "rate_history")
    return new


def rate_history_seed_job(spark, folder):
    (employees,) = _read(spark, folder, "employees")
    store = TableStore(spark, run_folder(spark, "rate_history"))
    return store.write(seed_rate_history(employees), "rate_history")


def _closing(spark, folder):
    projects, logs, calls = _read(spark, folder, "projects", "work_logs", "routine_calls")
    return close_projects(projects, logs, K.close_project_args(calls))


def project_closing_job(spark, folder):
    """Close logged projects; write projects, rejections and the work logs with bonus rows."""
    projects, logs, calls = _read(spark, folder, "projects", "work_logs", "routine_calls")
    new_projects, bonus, rejected = close_projects(projects, logs, K.close_project_args(calls))
    store = TableStore(spark, run_folder(spark, "project_closing"))
    store.write(new_projects, "projects")
    store.write(rejected, "rejected")
    bonus = store.write(bonus, "bonus")
    store.write(logs.unionByName(bonus), "work_logs")
    return bonus


def _intake(spark, folder):
    projects, calls = _read(spark, folder, "projects", "routine_calls")
    return log_work(K.log_work_args(calls), projects)


def work_log_intake_job(spark, folder):
    """Validate logged work; write rejections and append accepted rows to the logs."""
    accepted, rejected = _intake(spark, folder)
    (logs,) = _read(spark, folder, "work_logs")
    store = TableStore(spark, run_folder(spark, "work_log_intake"))
    store.write(rejected, "rejected")
    accepted = store.write(accepted, "accepted")
    store.write(logs.unionByName(accepted.drop("call_id")), "work_logs")
    return accepted


def payroll_violations(employees: DataFrame, projects: DataFrame, logs: DataFrame, calls: DataFrame) -> DataFrame:
    """(rule, violations) for keys, references and ranges of the payroll tables, of the
    rows that logged calls add to them, and of the calls' own references."""
    def lowered(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.lower(name).alias("key"))

    staff, known = lowered(employees, "id"), lowered(projects, "id")
    all_logs = logs.unionByName(log_work(K.log_work_args(calls), projects)[0].drop("call_id"))
    changes = K.rate_change_args(calls).select("call_id", "position", "employee_key", "rate_change")
    steps = history_rows(state_steps(fold_state(employees.select("id", "name", "rate"), changes)))
    history = lowered(seed_rate_history(employees), "employee_id").union(lowered(steps, "employee_id"))
    not_uuid = ~F.coalesce(F.col("id").rlike(UUID_PATTERN), F.lit(False))
    return C.union_rules([
        C.orphans(lowered(all_logs, "employee_id"), "key", staff, "key", "log_employee_fk"),
        C.orphans(lowered(all_logs, "project_id"), "key", known, "key", "log_project_fk"),
        C.count_rules(all_logs, {"log_hours_range": ~F.col("work_hours").between(1, 24)}),
        C.orphans(history, "key", staff, "key", "history_employee_fk"),
        C.count_rules(employees, {"employee_rate_not_null": F.col("rate").isNull(), "employee_id_uuid_form": not_uuid}),
        C.orphans(lowered(changes, "employee_key"), "key", staff, "key", "rate_change_employee_fk"),
        C.orphans(lowered(K.close_project_args(calls), "project_key"), "key", known, "key", "close_project_fk"),
        C.count_rules(projects, {"project_id_uuid_form": not_uuid}),
    ])


def payroll_constraint_check_job(spark, folder):
    return payroll_violations(*_read(spark, folder, "employees", "projects", "work_logs", "routine_calls"))


def payroll_rejections_job(spark, folder):
    return _closing(spark, folder)[2].unionByName(_intake(spark, folder)[1])


def best_project_workers_job(spark, folder):
    logs, employees = _read(spark, folder, "work_logs", "employees")
    return best_project_workers(logs, employees)


def month_salary_job(spark, folder):
    logs, employees = _read(spark, folder, "work_logs", "employees")
    return month_salary(logs, employees)


def project_labour_cost_job(spark, folder):
    """Monthly labour cost per project, of the work logs and the logged work that passes."""
    employees, calls, logs = _read(spark, folder, "employees", "routine_calls", "work_logs")
    steps = state_steps(_rate_batch(spark, folder)[1]).join(calls.select("call_id", "called_at"), "call_id")
    work = logs.unionByName(_intake(spark, folder)[0].drop("call_id"))
    return labour_cost(work, rate_versions(employees, steps))


def project_overruns_job(spark, folder):
    """When the work logs, with the logged work that passes, exceeded each project's estimate."""
    projects, logs = _read(spark, folder, "projects", "work_logs")
    return project_overruns(projects, logs.unionByName(_intake(spark, folder)[0].drop("call_id")))


def payroll_replay_job(spark, folder):
    """Replay every payroll call; write all final tables; return final employees."""
    employees, projects, logs, calls = _read(spark, folder, "employees", "projects", "work_logs", "routine_calls")
    store = TableStore(spark, run_folder(spark, "payroll_replay"))
    out = replay(employees, projects, logs, calls, store)
    for name in ("projects", "work_logs", "rate_history", "rejected"):
        store.write(out[name], name)
    return store.write(out["employees"], "employees")


def payroll_rate_history_replay_job(spark, folder):
    """The rate history of the full replay, one row per rate write in call order:
    call_id, position in the call's batch (0 for an indexing, which writes every
    employee with a rate), employee_id, the new rate and its date."""
    employees, projects, logs, calls = _read(spark, folder, "employees", "projects", "work_logs", "routine_calls")
    store = TableStore(spark, run_folder(spark, "payroll_replay"))
    steps = replay(employees, projects, logs, calls, store)["rate_steps"]
    return steps.orderBy("call_id", "position", "employee_id")
