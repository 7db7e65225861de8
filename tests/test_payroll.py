import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerframe.plans import calls as K
from ledgerframe.plans import payroll
from ledgerframe.sources.raw import RAW_SCHEMAS

E1 = "e0c78055-eda4-4aab-8039-63872ff97f72"
E2 = "c87b2572-1809-4273-8912-791123c71f26"
P1 = "f28ffefd-f414-4e86-8f97-9ff26cf48bf1"
T0 = dt.datetime(2024, 1, 10, 9, 0, 0)


def calls(spark, rows):
    return spark.createDataFrame([(i + 1, T0 + dt.timedelta(hours=i), r, a, 1.0, 1) for i, (r, a) in enumerate(rows)],
                                 RAW_SCHEMAS["routine_calls"])


def employees(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS["employees"])


def test_validation_statuses(spark):
    c = calls(spark, [
        ("log_work", f'{{"employee_id": "{E1}", "project_id": "{P1}", "work_date": "2024-01-05", "worked_hours": 8}}'),
        ("log_work", f'{{"employee_id": "{E1}", "project_id": "{P1}", "work_date": "2024-13-05", "worked_hours": 8}}'),
        ("log_work", f'{{"employee_id": "{E1}", "project_id": "{P1}", "work_date": "2024-01-05", "worked_hours": null}}'),
        ("add_payment", '{"order_id": 5, "sum": 10.5'),
        ("add_payment", '{"order_id": "5", "sum": 10.5}'),
        ("update_employees_rate", f'  [{{"employee_id": "{E1.upper()}", "rate_change": 5}}, {{"employee_id": "{E2}", "rate_change": null}}]  '),
        ("update_employees_rate", '[{"employee_id": "nope", "rate_change": 5}]'),
        ("indexing_salary", '{"p": 3}'),
        ("close_project", '{"project_id": 7}'),
    ])
    got = [r.status for r in K.validate_calls(c).orderBy("call_id").collect()]
    assert got == ["ok", "bad_shape", "ok", "invalid_json", "bad_shape", "ok", "bad_shape", "ok", "bad_shape"]


def test_ordered_rate_changes_truncate(spark):
    emp = employees(spark, [(E1, "A B", 999), (E2, "C D", 999)])
    c = calls(spark, [("update_employees_rate", f'[{{"employee_id": "{E1}", "rate_change": 10}}, {{"employee_id": "{E1}", "rate_change": -15}}]'),
                      ("update_employees_rate", f'[{{"employee_id": "{E2.upper()}", "rate_change": -15}}]'),
                      ("update_employees_rate", f'[{{"employee_id": "{E2}", "rate_change": 10}}]')])
    changes = K.rate_change_args(c).select("call_id", "position", "employee_key", "rate_change")
    new, steps = payroll.apply_rate_changes(emp, changes)
    assert {r.id: r.rate for r in new.collect()} == {E1: 934, E2: 935}
    hist = sorted((r.call_id, r.position, r.rate) for r in payroll.history_rows(steps).collect())
    assert hist == [(1, 1, 1098), (1, 2, 934), (2, 1, 850), (3, 1, 935)]


def test_null_change_makes_rate_null_and_writes_no_history(spark):
    emp = employees(spark, [(E1, "A B", 100)])
    changes = spark.createDataFrame([(1, 1, E1, None), (1, 2, E1, 5)], "call_id bigint, position int, employee_key string, rate_change bigint")
    new, steps = payroll.apply_rate_changes(emp, changes)
    assert new.first().rate is None and payroll.history_rows(steps).count() == 0


def test_indexing_gives_extra_points_below_mean(spark):
    emp = employees(spark, [("a", "x", 100), ("b", "y", 200), ("c", "z", 300), ("d", "w", None)])
    assert {r.id: r.rate for r in payroll.index_rates(emp, 5).collect()} == {"a": 107, "b": 210, "c": 315, "d": None}


def _projects(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS["projects"])


def _logs(spark, rows):
    return spark.createDataFrame([(e, p, dt.date(2023, 5, 1), h, False, False) for e, p, h in rows], RAW_SCHEMAS["work_logs"])


def test_bonus_divides_by_rows_and_pays_each_worker_once(spark):
    proj = _projects(spark, [(P1, True, 100)])
    logs = _logs(spark, [("A", P1, 10), ("A", P1, 10), ("B", P1, 20)])
    c = calls(spark, [("close_project", f'{{"project_id": "{P1.upper()}"}}'), ("close_project", f'{{"project_id": "{P1}"}}')])
    new, bonus, rejected = payroll.close_projects(proj, logs, K.close_project_args(c))
    assert sorted((r.employee_id, r.work_hours) for r in bonus.collect()) == [("A", 15), ("B", 15)]
    assert [(r.call_id, r.message) for r in rejected.collect()] == [(2, "Project already closed")]
    assert new.first().is_active is False


def test_no_estimate_closes_without_bonus(spark):
    proj = _projects(spark, [(P1, None, None)])
    c = calls(spark, [("close_project", f'{{"project_id": "{P1}"}}')])
    new, bonus, rejected = payroll.close_projects(proj, _logs(spark, [("A", P1, 1)]), K.close_project_args(c))
    assert bonus.count() == 0 and rejected.count() == 0 and new.first().is_active is False


@pytest.mark.parametrize("hours,days,expect", [(0, 0, "Invalid hours"), (16, 0, False), (17, 0, True), (25, 0, "Invalid hours"),
                                               (8, -8, True), (8, -7, False), (8, 1, True), (None, 0, False)])
def test_work_log_rules(spark, hours, days, expect):
    proj = _projects(spark, [(P1, True, 100)])
    date = (T0.date() + dt.timedelta(days=days)).isoformat()
    h = "null" if hours is None else hours
    c = calls(spark, [("log_work", f'{{"employee_id": "{E1}", "project_id": "{P1}", "work_date": "{date}", "worked_hours": {h}}}')])
    accepted, rejected = payroll.log_work(K.log_work_args(c), proj)
    if isinstance(expect, str):
        assert [r.message for r in rejected.collect()] == [expect] and accepted.count() == 0
    else:
        assert [r.required_review for r in accepted.collect()] == [expect]


def test_salary_overtime(spark):
    logs = spark.createDataFrame([("a", "p", dt.date(2023, 11, 2), 160, False, False),
                                  ("b", "p", dt.date(2023, 11, 2), 161, False, False),
                                  ("b", "p", dt.date(2023, 11, 3), 5, None, False)], RAW_SCHEMAS["work_logs"])
    emp = employees(spark, [("a", "x", 100), ("b", "y", 100)])
    got = {r.id: (r.worked_hours, str(r.salary)) for r in payroll.month_salary(logs, emp).collect()}
    assert got == {"a": (160, "16000.00"), "b": (161, "16125.00")}


def test_replay_sees_earlier_calls(spark, tmp_path):
    from ledgerframe.sources.store import TableStore
    emp = employees(spark, [(E1, "A B", 100), (E2, "C D", 300)])
    proj = _projects(spark, [(P1, True, 1000)])
    logs = _logs(spark, [(E1, P1, 10)])
    c = calls(spark, [
        ("update_employees_rate", f'[{{"employee_id": "{E1}", "rate_change": 100}}]'),
        ("indexing_salary", '{"p": 10}'),
        ("log_work", f'{{"employee_id": "{E2}", "project_id": "{P1}", "work_date": "2024-01-10", "worked_hours": 8}}'),
        ("close_project", f'{{"project_id": "{P1}"}}'),
        ("log_work", f'{{"employee_id": "{E2}", "project_id": "{P1}", "work_date": "2024-01-10", "worked_hours": 8}}'),
    ])
    store = TableStore(spark, str(tmp_path / "replay"))
    out = payroll.replay(emp, proj, logs, c, store)
    # after +100%: 200 and 300, mean 250: 200 gets 12% -> 224, 300 gets 10% -> 330
    assert {r.id: r.rate for r in out["employees"].collect()} == {E1: 224, E2: 330}
    assert [(r.call_id, r.message) for r in out["rejected"].collect()] == [(5, "Project already closed")]
    bonus = out["work_logs"].where(F.col("work_date") == dt.date(2024, 1, 10)).where(F.col("work_hours") == 16)
    assert bonus.count() == 2


def _trunc_pct(rate, pct):
    prod = rate * pct
    return rate + (abs(prod) // 100 if prod >= 0 else -(abs(prod) // 100))


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_replay_rates_equal_a_sequential_loop(spark, tmp_path, sf):
    from ledgerframe.sources.raw import read_raw
    from ledgerframe.sources.store import TableStore
    from tests.conftest import data_dir
    folder = data_dir(sf)
    emp, proj, logs, c = [read_raw(spark, folder, n) for n in ("employees", "projects", "work_logs", "routine_calls")]
    out = payroll.replay(emp, proj, logs, c, TableStore(spark, str(tmp_path / "replay")))
    # one call at a time, in call order, over plain Python rows
    staff = [[r.id, r.name, r.rate] for r in emp.collect()]
    events = [(r.call_id, r.position, r.employee_key, r.rate_change) for r in K.rate_change_args(c).collect()]
    events += [(r.call_id, 0, None, r.p) for r in K.indexing_args(c).collect()]
    history = []
    for call_id, position, key, value in sorted(events, key=lambda e: (e[0], e[1])):
        if key is None:
            known = [s[2] for s in staff if s[2] is not None]
            total, n = sum(known), len(known)
            for s in staff:
                if s[2] is not None:
                    s[2] = _trunc_pct(s[2], value + 2 if s[2] * n < total else value)
                    history.append((call_id, 0, s[0], s[2]))
            continue
        for s in staff:
            if s[0].lower() == key:
                s[2] = None if s[2] is None or value is None else _trunc_pct(s[2], value)
                if s[2] is not None:
                    history.append((call_id, position, s[0], s[2]))
    got = sorted((r.id, r.name, r.rate) for r in out["employees"].collect())
    assert got == sorted((s[0], s[1], s[2]) for s in staff)
    steps = sorted((r.call_id, r.position, r.employee_id, r.rate) for r in out["rate_steps"].collect())
    assert steps == sorted(history)


_IDS = st.sampled_from(["a", "A", "b", "c", None])
_RATES = st.one_of(st.none(), st.integers(-500, 5000))
_CHANGES = st.one_of(st.none(), st.integers(-100, 300))


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(_IDS, _RATES), max_size=6),
       st.lists(st.tuples(st.sampled_from(["a", "b", "d", None]), _CHANGES), max_size=25),
       st.one_of(st.none(), st.integers(1, 5)))
def test_fold_state_equals_a_sequential_loop(spark, staff, changes, opening):
    emp = spark.createDataFrame([(i, f"n{j}", r) for j, (i, r) in enumerate(staff)], "id string, name string, rate int")
    rows = [(j // 3 + 10, j % 3 + 1, k, c) for j, (k, c) in enumerate(changes)]
    ch = spark.createDataFrame(rows, "call_id bigint, position int, employee_key string, rate_change bigint")
    state = payroll.fold_state(emp, ch, opening_call=opening, partitions=3)
    # the same rules, one change at a time
    people = [[i, f"n{j}", r] for j, (i, r) in enumerate(staff)]
    want_steps = []
    if opening is not None:
        want_steps += [(opening, 0, p[0], p[2]) for p in people if p[2] is not None]
    for call_id, position, key, change in rows:
        for p in people:
            if key is not None and p[0] is not None and p[0].lower() == key:
                p[2] = None if p[2] is None or change is None else _trunc_pct(p[2], change)
                want_steps.append((call_id, position, p[0], p[2]))
    got_emp = sorted(map(tuple, payroll.state_employees(state).collect()), key=repr)
    assert got_emp == sorted(map(tuple, people), key=repr)
    got_steps = sorted(map(tuple, payroll.state_steps(state).collect()), key=repr)
    assert got_steps == sorted(want_steps, key=repr)


def test_replay_goes_on_when_rates_reach_the_largest_int(spark, tmp_path):
    from ledgerframe.sources.store import TableStore
    emp = employees(spark, [(E1, "A B", 2_000_000_000), (E2, "C D", 100)])
    c = calls(spark, [("indexing_salary", '{"p": 5}'), ("indexing_salary", '{"p": 5}'),
                      ("update_employees_rate", f'[{{"employee_id": "{E1}", "rate_change": 50}}, {{"employee_id": "{E2}", "rate_change": 50}}]')])
    out = payroll.replay(emp, _projects(spark, [(P1, True, 1)]), _logs(spark, [(E1, P1, 1)]), c, TableStore(spark, str(tmp_path / "replay")))
    assert {r.id: r.rate for r in out["employees"].collect()} == {E1: 2_100_000_000, E2: 171}
    assert sorted((r.call_id, r.routine, r.message) for r in out["rejected"].collect()) == [
        (2, "indexing_salary", "Rate out of range"), (3, "update_employees_rate", "Rate out of range")]
    assert sorted((r.call_id, r.employee_id, r.rate) for r in out["rate_steps"].collect()) == sorted([
        (1, E1, 2_100_000_000), (1, E2, 107), (2, E2, 114), (3, E2, 171)])


def test_rate_history_of_the_replay_leaves_out_refused_rates(spark, tmp_path):
    tables = {"employees": employees(spark, [(E1, "A B", -2_000_000_000), (E2, "C D", 100)]), "projects": _projects(spark, [(P1, True, 1)]),
              "work_logs": _logs(spark, [(E1, P1, 1)]), "routine_calls": calls(spark, [("indexing_salary", '{"p": 6}')] * 2)}
    for name, rows in tables.items():
        rows.write.parquet(f"{tmp_path}/{name}.parquet")
    got = payroll.payroll_rate_history_replay_job(spark, str(tmp_path)).collect()
    assert [(r.call_id, r.position, r.employee_id, r.rate) for r in got] == [(1, 0, E2, 106), (2, 0, E2, 112)]
