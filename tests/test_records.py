import datetime as dt
import os

import duckdb
import pytest

from brute import decode, parse, text_of
from data_folders import data_root
from streamland.operators import records as R
from streamland.sources.tables import read_log


def test_values_are_parsed_once(spark, sf001):
    plan = R.decode_records(read_log(spark, sf001))._jdf.queryExecution().optimizedPlan()
    assert "Filter" not in plan.toString()  # a test of its own ahead of the parser


SAMPLE = b'{"string":"99224","time":1572006802000,"int":3969,"bool":false}'

# Edge cases of the record rules, made up for the test.
CASES = [
    (SAMPLE, ("99224", 1572006802000, 3969, False)),
    (b'{"time":1572047999999}', (None, 1572047999999, None, None)),
    (b'{"time":1572048000000,"int":"7","bool":true}', (None, 1572048000000, None, True)),
    (b'{"string":"b","time":-1,"extra":[1]}', ("b", -1, None, None)),
    (b'{"string":12,"time":1}', ("12", 1, None, None)),
    (b'{"time":1,"int":3000000000}', (None, 1, None, None)),
    (b'{"time":9223372036854775807}', (None, None, None, None)),
    (b'{"time":"2019-10-25"}', (None, None, None, None)),
    (b'{"Time":1}', (None, None, None, None)),
    (b'{}', (None, None, None, None)),
    (b'{"time":1} x', (None, 1, None, None)),
    (b'  \n{"int":12.5,"bool":"yes"}', (None, None, None, None)),
    (b'{"string":"ab\xc3(cd","time":5}', ("ab�(cd", 5, None, None)),
    (b'{"string":12.50}', ("12.50", None, None, None)),
    (b'{"string":1e3,"time":2}', ("1e3", 2, None, None)),
    (b'{"string":"1e3"}', ("1e3", None, None, None)),
    (b'{"string":true}', (None, None, None, None)),
    (b'{"string":"true"}', ("true", None, None, None)),
    (b'{"string":{"a":1}}', (None, None, None, None)),
    (b'{"string":[1,2]}', (None, None, None, None)),
    (b'{"string":"{not an object"}', ("{not an object", None, None, None)),
    (b'{"string":"it\'s"}', ("it's", None, None, None)),
    (b'{"a":{"string":5},"string":12.50}', ("12.50", None, None, None)),
    (b'{"a":{"string":12.5},"string":"x"}', ("x", None, None, None)),
    (b'{"string":-0,"time":3}', ("-0", 3, None, None)),
    (b'{"string":0}', ("0", None, None, None)),
    (b'{"string":"0","int":-0}', ("0", None, 0, None)),
    (b'{"string":1e400}', ("1e400", None, None, None)),
    (b'{"string":-1.0E-7, "bool":false}', ("-1.0E-7", None, None, False)),
    (b'{"string":123456789012345678901234567890.10}', ("123456789012345678901234567890.10", None, None, None)),
    (b'{"string":"\\u000112.5"}', ("\x0112.5", None, None, None)),
    (b'{"string":"\\"quoted\\" 12.50"}', ('"quoted" 12.50', None, None, None)),
    (b'{"note":"say \\"1.50\\"","string":1.50}', ("1.50", None, None, None)),
    (b'{"string":"1.50"}', ("1.50", None, None, None)),
    (b'{"string":null,"bool":null}', (None, None, None, None)),
    (b'{\n\t"string" : "a",\r\n "int" : 4 }', ("a", None, 4, None)),
    (b'{"string":"a\tb"}', None),
    (b'{"x":"a\nb","int":1}', None),
    (b"{'time':1}", None),
    (b'{"string":"x","time":1', None),
    (b'not json', None),
    (b'[{"time":1}]', None),
    (b'null', None),
    (b'42', None),
    (b'', None),
    (b'   ', None),
    (None, None),
]


def _rows(spark, values):
    rows = [("t", 0, i, dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc), None, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "topic string, partition int, offset bigint, timestamp timestamp, "
                                       "key binary, value binary")


def _ms(ts):
    return None if ts is None else int(ts.timestamp() * 1000)


def test_decode_cases(spark):
    log = _rows(spark, [v for v, _ in CASES])
    got = {r.offset: (r.string, _ms(r.time), r.int, r.bool) for r in R.decode_records(log).collect()}
    for i, (value, want) in enumerate(CASES):
        assert got.get(i) == want, (value, got.get(i), want)


def test_reject_reasons(spark):
    log = _rows(spark, [v for v, _ in CASES] + [b'"text"', b'true', b'[1,', b'  [1] tail', b'12 apples', b'true story', b'2026-03-09 ERROR', b"['a']", b'["a\tb"]'])
    got = {r.offset: r.reason for r in R.rejected_messages(log).collect()}
    for i, v in enumerate([v for v, _ in CASES] + [b'"text"', b'true', b'[1,', b'  [1] tail', b'12 apples', b'true story', b'2026-03-09 ERROR', b"['a']", b'["a\tb"]']):
        kind, _ = parse(text_of(v))
        assert got.get(i) == (None if kind == "object" else kind), v


@pytest.mark.parametrize("which", ["sf0.001", "sf0.01", "odd"])
def test_decode_matches_brute_force(spark, which):
    path = os.path.join(data_root(), which)
    raw = duckdb.sql(f"select topic, partition, \"offset\", value from '{path}/message_log.parquet'").fetchall()
    want = {}
    reasons = {}
    for topic, part, off, value in raw:
        rec = decode(value)
        if rec is not None:
            want[(topic, part, off)] = (rec[0], _ms(rec[1]), rec[2], rec[3])
        else:
            reasons[(topic, part, off)] = parse(text_of(value))[0]
    log = read_log(spark, path)
    got = {(r.topic, r.partition, r.offset): (r.string, _ms(r.time), r.int, r.bool)
           for r in R.decode_records(log).collect()}
    assert got == want
    got_reasons = {(r.topic, r.partition, r.offset): r.reason for r in R.rejected_messages(log).collect()}
    assert got_reasons == reasons
    # accepted + rejected = distinct messages
    assert len(got) + len(got_reasons) == log.select("topic", "partition", "offset").distinct().count()


def _kind_fits(value, kind):
    """Whether a JSON value parsed with numbers as their text fits a column type."""
    number = isinstance(value, str) and not type(value) is str
    whole = number and not set(value) & set(".eE") and -2**63 <= int(value) < 2**63
    return {"BOOLEAN": isinstance(value, bool), "BIGINT": whole, "DOUBLE": number, "STRING": True}[kind]


def _plain_schema(messages):
    values = {}
    for topic, value in messages:
        kind, record = parse(text_of(value))
        for field, found in (record or {}).items() if kind == "object" else ():
            values.setdefault((topic, field), []).extend([] if found is None else [found])
    rows = set()
    for name, found in values.items():
        misfits = {kind: sum(not _kind_fits(x, kind) for x in found) for kind in ("BOOLEAN", "BIGINT", "DOUBLE", "STRING")}
        kind = next(k for k in misfits if misfits[k] * 20 <= len(found)) if found else None
        rows.add((*name, kind, len(found), misfits.get(kind, 0)))
    return rows


def test_proposed_types_of_made_up_values(spark):
    values = [b'{"a":1,"a":"x","b":null,"c":"7","d":true,"":2}', rb'{"a":"\u00011","a":"\u0001true","c":{"c":1},"d":false}',
              b'{"e":12.0,"f":9223372036854775808,"g":-9223372036854775808} {"h":1}', b'{"e":1,"A":[1]}', b'{"i":1', b'[{"j":1}]', None]
    got = R.propose_record_schema(_rows(spark, values * 2).unionByName(_rows(spark, values))).collect()
    assert {tuple(r) for r in got} == _plain_schema([("t", v) for v in values * 2]) and len(got) == 9


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_proposed_types_match_brute_force(spark, which):
    from streamland.plans.reports import propose_record_schema
    path = os.path.join(data_root(), which)
    rows = [r for log in ("message_log", "status_log") for r in duckdb.sql(
        f"select distinct topic, partition, \"offset\", value from '{path}/{log}.parquet'").fetchall()]
    got = propose_record_schema(spark, path).collect()
    assert {tuple(r) for r in got} == _plain_schema([(r[0], r[3]) for r in rows]) and len({r[:2] for r in got}) == len(got)
