from collections import Counter, defaultdict

import duckdb
import pytest

from orderlake import jobs
from orderlake.session import fresh_dir
from orderlake.sources.repair import classify_repaired
from orderlake.streaming import landing_to_bronze
from orderlake.streaming.landing_to_bronze import LandingToBronze
from tests import landing_rules as ref
from tests.oracle import assert_same_rows, canon


def _landing_rows(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    return con.sql(f"SELECT file_name, line_no, received_at, payload FROM '{folder}/order_landing.parquet'").fetchall()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def _expected(folder):
    rows = _landing_rows(folder)
    good, bad = [], []
    for file_name, line_no, received_at, payload in ref.first_deliveries(rows):
        reason, fields = ref.classify(payload)
        if reason is None:
            good.append((file_name, line_no, *[fields[k] for k in ref.FIELDS], received_at))
        else:
            bad.append((file_name, line_no, received_at, reason, payload))
    return rows, good, bad


def test_redeliveries(spark, folder):
    rows = _landing_rows(folder)
    per_file = defaultdict(list)
    for r in rows:
        per_file[r[0]].append(r)
    expected = []
    for name, rs in per_file.items():
        times = sorted({r[2] for r in rs})
        if len(times) > 1:
            expected.append((name, len(times), times[0], times[-1], len({r[1] for r in rs}), sum(1 for r in rs if r[2] > times[0])))
    got = jobs.run_landing_redeliveries(spark, folder).collect()
    assert_same_rows([tuple(canon(v) for v in r) for r in got], [tuple(canon(v) for v in r) for r in expected])


def test_field_census(spark, folder):
    counts = Counter()
    for r in ref.first_deliveries(_landing_rows(folder)):
        obj = ref.parse(r[3])
        if isinstance(obj, dict):
            for k, v in obj.items():
                counts[(k, ref.json_type(v))] += 1
    expected = [(k, t, n, k in ref.FIELDS) for (k, t), n in counts.items()]
    got = jobs.run_landing_field_census(spark, folder).collect()
    assert_same_rows([tuple(canon(v) for v in r) for r in got], [tuple(canon(v) for v in r) for r in expected])


def test_file_reconciliation(spark, folder):
    rows = _landing_rows(folder)
    per_file = defaultdict(list)
    for r in rows:
        per_file[r[0]].append(r)
    expected = []
    for name, rs in per_file.items():
        first = min(r[2] for r in rs)
        lines = [r for r in rs if r[2] == first]
        good = sum(1 for r in lines if ref.classify(r[3])[0] is None)
        expected.append((name, len({r[2] for r in rs}), first, len(lines), good, len(lines) - good))
    got = jobs.run_landing_file_reconciliation(spark, folder).collect()
    assert_same_rows([tuple(canon(v) for v in r) for r in got], [tuple(canon(v) for v in r) for r in expected])


def test_arrival_delay_by_day(spark, folder):
    import datetime as dt

    per_day = defaultdict(list)
    for file_name, line_no, received_at, payload in ref.first_deliveries(_landing_rows(folder)):
        reason, fields = ref.classify(payload)
        if reason is None:
            day = received_at.astimezone(dt.timezone.utc).date()
            created = fields["created_at"]
            delay = None
            if created is not None:
                delay = (received_at.astimezone(dt.timezone.utc).replace(tzinfo=None) - created).total_seconds() / 3600
            per_day[day].append(delay)
    expected = []
    for day, delays in per_day.items():
        known = [d for d in delays if d is not None]
        expected.append(
            (day, len(delays), sum(known) / len(known) if known else None, max(known) if known else None, sum(d > 24 for d in known))
        )
    got = jobs.run_landing_arrival_delay_by_day(spark, folder).collect()
    assert_same_rows([tuple(canon(v) for v in r) for r in got], [tuple(canon(v) for v in r) for r in expected])


def test_made_up_repairs(spark):
    """Invented payloads, each with faults that can or cannot be undone."""
    payloads = [
        '{"ORDER_ID": 7, "amount": 1.005}',
        '{"ORDER_ID": 7, "Order_Id": 8}',
        '{"order_id": null, "ORDER_ID": 7}',
        '{"order_id": " 12 ", "customer_id": "13", "amount": " -2.675 "}',
        '{"order_id": "12a"}',
        '{"order_id": "true"}',
        '{"order_id": 1, "amount": "n/a"}',
        '{"order_id": 1, "amount": 0.0049999999999999999999999}',
        '{"order_id": 1, "amount": 99999999.995}',
        '{"order_id": 1, "amount": "36.4"}',
        '{"order_id": 1, "order_date": "31/12/2025"}',
        '{"order_id": 1, "order_date": "31/02/2025"}',
        '{"order_id": 1, "order_date": " 31/12/2025"}',
        '{"order_id": 1, "order_date": "12/31/2025", "status": 4}',
        '{"order_id": "99999999999999999999"}',
        '[{"order_id": 1}]',
        '{"order_id": 1, "amount"',
        "",
    ]
    df = spark.createDataFrame(list(enumerate(payloads)), "line_no int, payload string")
    for row in classify_repaired(df).collect():
        reason, fields = ref.classify(payloads[row.line_no], repaired=True)
        assert row.reason == reason, payloads[row.line_no]
        if reason is None:
            assert [canon(row[k]) for k in ref.FIELDS] == [canon(fields[k]) for k in ref.FIELDS]


def test_replays_move_each_line_once(spark, folder, monkeypatch):
    """Repeated replays add nothing, and one that stops halfway loses and repeats nothing."""
    job = LandingToBronze(spark, fresh_dir(spark, "test-replay"))
    job.apply_batch(jobs.read_landing(spark, folder), 0)

    def lines(df):
        return Counter((r.file_name, r.line_no) for r in df.select("file_name", "line_no").collect())

    good, bad = lines(job.bronze()), lines(job.quarantine())
    write = landing_to_bronze.write_batch
    monkeypatch.setattr(landing_to_bronze, "write_batch", lambda df, path, batch_id: write(df.where("line_no % 2 = 0"), path, batch_id))
    half = job.replay_quarantine()
    assert lines(job.bronze()) + lines(job.quarantine()) == good + bad
    monkeypatch.undo()
    assert half and job.replay_quarantine() and job.replay_quarantine() == 0
    assert lines(job.bronze()) + lines(job.quarantine()) == good + bad
    assert lines(job.repaired()) == bad - lines(job.quarantine())
