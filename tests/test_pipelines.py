"""Loading, completion, the alert-stage log and the full runs, against plain-Python statements.

The planned and registered rows come from the SQL statements (checked on their own in
``test_stated_sql``); everything that depends on the documents is recomputed here
with the standard library XML parser.
"""

from __future__ import annotations

import collections
import datetime as dt

import duckdb
import pytest

from quoteflow import jobs, schemas
from quoteflow.sql import stated_sql
from tests import brute
from tests.compare import TABLES, assert_same, normalise, spark_rows
from tests.conftest import tables_dir

SCALES = ("sf0.001", "sf0.01", "odd")


def sql_dicts(name: str, folder: str) -> list[dict]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(stated_sql()[name])
    cols = rel.columns
    return [dict(zip(cols, row)) for row in rel.fetchall()]


@pytest.fixture(scope="module", params=SCALES)
def ctx(request):
    folder = tables_dir(request.param)
    outs = brute.outcomes(folder)
    return folder, outs, brute.current_by_unit(outs)


def file_log_rows(rows):
    return normalise(tuple(r[c] for c in schemas.FILE_LOG_COLUMNS) for r in rows)


def db_log_rows(rows):
    return normalise(tuple(r[c] for c in schemas.DB_LOG_COLUMNS) for r in rows)


def complete(rows, ids, now=brute.NOW):
    out = []
    for r in rows:
        if r["data_package_id"] == "DP001" and r["file_processed_flag"] == "N" and r["file_extraction_id"] in ids:
            r = dict(r, file_processed_flag="Y", file_processed_date=now)
        out.append(r)
    return out


def loadable_ids(units, current):
    return {uid for uid, se, qd in units if (se, qd) in current}


def pending_units_of(rows):
    return {
        (r["file_extraction_id"], r["file_extraction_id"][17:], brute.day_text(r["file_extraction_date"]))
        for r in rows
        if r["data_package_id"] == "DP001" and r["file_processed_flag"] == "N"
    }


def test_quotes_for_units(spark, ctx):
    folder, outs, current = ctx
    usable = collections.Counter((o["se"], o["quote_date"]) for o in outs.values() if brute.usable(o))
    expected = [
        (uid, se, qd, current[(se, qd)]["pull_id"], current[(se, qd)]["pulled_at"], usable[(se, qd)])
        for uid, se, qd in brute.pending_units(folder)
        if (se, qd) in current
    ]
    assert_same(spark_rows(jobs.quotes_for_units(spark, folder)), normalise(expected))


def test_load_units_stages_current_quotes(spark, ctx):
    folder, _, current = ctx
    expected = [
        brute.typed(se, qd, q) for _, se, qd in brute.pending_units(folder) if (se, qd) in current for q in current[(se, qd)]["quotes"]
    ]
    assert_same(spark_rows(jobs.load_units(spark, folder)), normalise(expected))
    assert_same(spark_rows(jobs.replace_staging(spark, folder)), normalise(expected))


def test_complete_file_log(spark, ctx):
    folder, _, current = ctx
    log = brute.table(folder, "file_load_log")
    expected = complete(log, loadable_ids(brute.pending_units(folder), current))
    assert_same(spark_rows(jobs.complete_file_log(spark, folder)), file_log_rows(expected))


def _completed_days(folder, current):
    ids = loadable_ids(brute.pending_units(folder), current)
    return {
        brute.day_text(r["file_extraction_date"])
        for r in brute.table(folder, "file_load_log")
        if r["data_package_id"] == "DP001" and r["file_processed_flag"] == "N" and r["file_extraction_id"] in ids
        and r["file_extraction_date"] is not None
    }


def _entry(stage_id):
    return dict(
        seq_no=None, load_date=brute.NOW, record_source="today_job", system_id="STOCKALERT", version_id="100",
        data_package_id="DP003", db_extraction_id=stage_id, db_extraction_date=brute.NOW, db_read_flag="Y",
        db_read_date=brute.NOW, db_processed_flag="N", db_processed_date=None,
    )


def upsert_db(log, stage_ids):
    out, present = [], set()
    for r in log:
        if r["data_package_id"] == "DP003" and r["db_extraction_id"] in stage_ids:
            present.add(r["db_extraction_id"])
            r = dict(r, db_processed_flag="N", db_read_flag="Y", db_processed_date=None)
        out.append(r)
    return out + [_entry(i) for i in sorted(stage_ids - present)]


def complete_db(log, stage_ids):
    return [dict(r, db_processed_flag="Y", db_processed_date=brute.NOW) if r["db_extraction_id"] in stage_ids else r for r in log]


def test_alert_stage_log_jobs(spark, ctx):
    folder, _, current = ctx
    ids = {d + "STOCKALERT" for d in _completed_days(folder, current)}
    log = brute.table(folder, "db_load_log")
    assert_same(spark_rows(jobs.db_log_entries(spark, folder)), db_log_rows([_entry(i) for i in ids]))
    assert_same(spark_rows(jobs.upsert_db_log(spark, folder)), db_log_rows(upsert_db(log, ids)))
    assert_same(spark_rows(jobs.complete_db_log(spark, folder)), db_log_rows(complete_db(log, ids)))


def test_stuck_units(spark, ctx):
    folder, outs, current = ctx
    by_unit = collections.defaultdict(list)
    for o in outs.values():
        by_unit[(o["se"], o["quote_date"])].append(o)
    expected = []
    for uid, se, qd in brute.pending_units(folder):
        if (se, qd) in current:
            continue
        pulls = by_unit.get((se, qd), [])
        last = max(pulls, key=lambda o: (o["pulled_at"], o["pull_id"])) if pulls else None
        expected.append((uid, se, qd, len(pulls), last and last["pulled_at"], last and last["status"]))
    assert_same(spark_rows(jobs.stuck_units(spark, folder)), normalise(expected))


def test_late_restatements(spark, ctx):
    folder, outs, _ = ctx
    expected = []
    for r in brute.table(folder, "file_load_log"):
        if r["data_package_id"] != "DP001" or r["file_processed_flag"] != "Y" or r["file_processed_date"] is None:
            continue
        se, qd = r["file_extraction_id"][17:], brute.day_text(r["file_extraction_date"])
        later = [o["pulled_at"] for o in outs.values() if brute.usable(o) and (o["se"], o["quote_date"]) == (se, qd) and o["pulled_at"] > r["file_processed_date"]]
        if later:
            expected.append((r["seq_no"], r["file_extraction_id"], r["file_processed_date"], len(later), max(later)))
    assert_same(spark_rows(jobs.late_restatements(spark, folder)), normalise(expected))


def trading_days(folder):
    holidays = [h["se_bank_holiday"] for h in brute.table(folder, "bank_holidays")]
    if any(h is None for h in holidays):
        return []
    closed = {h.date() for h in holidays}
    days = [brute.AS_OF - dt.timedelta(days=k) for k in range(1, 181)]
    return [d for d in days if d.isoweekday() < 6 and d not in closed]


def test_unit_coverage(spark, ctx):
    folder, _, current = ctx
    log = [r for r in brute.table(folder, "file_load_log") if r["data_package_id"] == "DP001"]
    expected = []
    for se in brute.served(folder):
        for d in trading_days(folder):
            uid = d.strftime("%Y%m%d") + "-00:00:00" + se
            flags = {r["file_processed_flag"] for r in log if r["file_extraction_id"] == uid}
            status = "done" if "Y" in flags else "pending" if "N" in flags else "missing"
            expected.append((se, d, uid, status, (se, d.strftime("%Y%m%d")) in current))
    assert_same(spark_rows(jobs.unit_coverage(spark, folder)), normalise(expected))


def test_log_landing_reconciliation(spark, ctx):
    folder, _, current = ctx
    log = [r for r in brute.table(folder, "file_load_log") if r["data_package_id"] == "DP001"]
    expected = []
    for se in brute.served(folder):
        units = collections.defaultdict(set)
        for r in log:
            if r["file_extraction_id"][17:] == se:
                units[(r["file_extraction_id"], brute.day_text(r["file_extraction_date"]))].add(r["file_processed_flag"])
        landed = {qd for (s, qd) in current if s == se}
        done = sum(1 for (uid, qd), f in units.items() if "Y" in f and qd not in landed)
        loadable = sum(1 for (uid, qd), f in units.items() if "N" in f and qd in landed)
        unlogged = len(landed - {qd for (_, qd) in units})
        expected.append((se, done, loadable, unlogged))
    assert_same(spark_rows(jobs.log_landing_reconciliation(spark, folder)), normalise(expected))


def expected_backfill(folder, current):
    log = brute.table(folder, "file_load_log") + sql_dicts("plan_backfill", folder)
    codes = [c.lower() for c in brute.served(folder)]
    units = {u for u in pending_units_of(log) if any(c in u[0].lower() for c in codes)}
    return complete(log, loadable_ids(units, current))


def register(log, folder):
    served = brute.served(folder)
    holidays = [h["se_bank_holiday"] for h in brute.table(folder, "bank_holidays")]
    trades = brute.AS_OF.isoweekday() < 6 and not any(h is None for h in holidays) and brute.AS_OF not in {h.date() for h in holidays}
    if not trades:
        return log
    ids = {brute.AS_OF.strftime("%Y%m%d") + "-00:00:00" + se: se for se in served}
    out, seen = [], set()
    for r in log:
        if r["data_package_id"] == "DP001" and r["file_extraction_id"] in ids:
            seen.add(r["file_extraction_id"])
            r = dict(r, load_date=brute.NOW, file_read_date=brute.NOW, file_modification_date=brute.NOW, file_modified_flag="Y", file_processed_flag="N")
        out.append(r)
    midnight = dt.datetime.combine(brute.AS_OF, dt.time())
    for uid in sorted(set(ids) - seen):
        row = {c: None for c in schemas.FILE_LOG_COLUMNS}
        row.update(load_date=brute.NOW, record_source="today_job", system_id="EOD", data_package_id="DP001",
                   file_modified_flag="N", file_creation_date=midnight, file_modification_date=midnight,
                   file_extraction_id=uid, file_extraction_date=midnight, file_read_date=brute.NOW, file_processed_flag="N")
        out.append(row)
    return out


def today(log, folder, current):
    """(new log, loaded yyyyMMdd dates) of today's run over ``log``."""
    log = register(log, folder)
    loaded_ids, days = set(), set()
    for se in brute.served(folder):
        rows = [r for r in log if r["data_package_id"] == "DP001" and r["file_processed_flag"] == "N" and r["file_extraction_id"][17:] == se]
        if not rows:
            continue
        uid = min(r["file_extraction_id"] for r in rows)
        dates = [brute.day_text(r["file_extraction_date"]) for r in rows if r["file_extraction_id"] == uid and r["file_extraction_date"] is not None]
        qd = min(dates) if dates else None
        if (se, qd) in current:
            loaded_ids.add(uid)
            days.add(qd)
    return complete(log, loaded_ids), days


def test_run_today_and_alert_stage(spark, ctx):
    folder, _, current = ctx
    log, days = today(brute.table(folder, "file_load_log"), folder, current)
    assert_same(spark_rows(jobs.run_today(spark, folder)), file_log_rows(log))
    ids = {d + "STOCKALERT" for d in days}
    expected_db = complete_db(upsert_db(brute.table(folder, "db_load_log"), ids), ids)
    assert_same(spark_rows(jobs.run_alert_stage(spark, folder)), db_log_rows(expected_db))


def test_export_quotes_jdbc_round_trips_the_batch(spark, ctx):
    folder, _, current = ctx
    expected = [
        brute.typed(se, qd, q) for _, se, qd in brute.pending_units(folder) if (se, qd) in current for q in current[(se, qd)]["quotes"]
    ]
    back = jobs.export_quotes_jdbc(spark, folder)
    assert back.schema == schemas.EOD
    assert_same(spark_rows(back), normalise(expected))


def test_pending_reasons(spark, ctx):
    folder, outs, current = ctx
    codes = [c.lower() for c in brute.served(folder)]
    by_unit = collections.defaultdict(list)
    for o in outs.values():
        by_unit[(o["se"], o["quote_date"])].append(o)
    expected = []
    for uid, se, qd in pending_units_of(brute.table(folder, "file_load_log")):
        if not any(c in uid.lower() for c in codes) or (se, qd) in current:
            continue
        pulls = by_unit.get((se, qd), [])
        last = max(pulls, key=lambda o: (o["pulled_at"], o["pull_id"])) if pulls else None
        expected.append((uid, se, qd, len(pulls), last and last["pulled_at"], last["status"] if last else "not_pulled"))
    assert_same(spark_rows(jobs.pending_reasons(spark, folder)), normalise(expected))


def test_quote_sanity(spark, ctx):
    folder, _, current = ctx

    def lt(a, b):
        return a is not None and b is not None and a < b

    counts = collections.defaultdict(lambda: [0] * 6)
    for (se, qd), o in current.items():
        for q in o["quotes"]:
            _, _, day, op, hi, lo, cl, vol = brute.typed(se, qd, q)
            c = counts[(se, day)]
            c[0] += 1
            c[1] += lt(hi, lo)
            c[2] += lt(op, lo) or lt(hi, op)
            c[3] += lt(cl, lo) or lt(hi, cl)
            c[4] += None in (op, hi, lo, cl)
            c[5] += vol is None or vol <= 0
    expected = [(se, day, *c) for (se, day), c in counts.items()]
    assert_same(spark_rows(jobs.quote_sanity(spark, folder)), normalise(expected))
