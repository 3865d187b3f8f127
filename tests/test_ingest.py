"""Landed-line parsing and ingestion, checked against a brute-force Python parse of the same lines."""

from __future__ import annotations

import csv
import datetime as dt

import pyarrow.parquet as pq
import pytest

from gridstats.functions.csvline import CSV_FIELD_OPTIONS
from gridstats.operators.latest import latest_per_key
from gridstats.plans import curation, ingest
from gridstats.schema import LANDED_HEADER, READING_FIELDS
from gridstats.sources.landed import landed_readings, parse_lines
from gridstats.sources.tables import read_table
from tests.builders import T0, lines
from tests.helpers import data_dir, diff_rows

MEASURES = {"co2_intensity_direct", "co2_intensity_lca", "cfe_pct", "renewable_pct"}


def _strip(line: str) -> str:
    return line[:-1] if line.endswith("\r") else line


def _fields(text: str) -> list[str]:
    return next(csv.reader([text])) if text else []


def _number(text):
    if text is None:
        return None
    try:
        return float(text)
    except ValueError:
        return None


def _time(text):
    if text is None or len(text) != 19:
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def brute_consolidate(rows):
    """One typed row per (file, line) of well-formed data lines, earliest landing kept."""
    best = {}
    for path, no, line, landed in rows:
        text = _strip(line)
        if no == 1 or text == LANDED_HEADER or not text:
            continue
        fields = _fields(text)
        if len(fields) != 11:
            continue
        key = (path, no)
        if key not in best or landed < best[key][1]:
            best[key] = (fields, landed)
    out = []
    for (path, no), (fields, landed) in best.items():
        values = []
        for name, raw in zip(READING_FIELDS, fields):
            raw = raw if raw != "" else None
            if name in MEASURES:
                values.append(_number(raw))
            elif name == "is_estimated":
                values.append({"true": True, "false": False}.get(raw))
            else:
                values.append(raw)
        out.append((*values, path, no, landed))
    return out


def landed_rows(folder):
    table = pq.read_table(f"{folder}/landed_lines.parquet").to_pylist()
    return [(r["file_path"], r["line_no"], r["line"], r["landed_at"]) for r in table]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_consolidate_equals_brute_force(spark, tables, tmp_path):
    folder = data_dir(tables)
    out = ingest.ingest_consolidate(spark, read_table(spark, folder, "landed_lines"), str(tmp_path / "p"), str(tmp_path / "c"), str(tmp_path / "q"))
    assert not diff_rows(out.collect(), brute_consolidate(landed_rows(folder)))
    from gridstats.sources.files import read_readings

    assert not diff_rows(read_readings(spark, str(tmp_path / "c"), "csv").collect(), out.collect())


def test_parse_lines_marks_corrupt_lines(spark):
    # Made-up landed file with deliberately broken lines.
    t = dt.datetime(2025, 1, 1)
    good = '2021-01-01 00:00:00,Valtoria,"Ridge, North",VT-1,10.5,12,50,40,src; other,true,\r'
    rows = [
        ("f.csv", 1, LANDED_HEADER, t),
        ("f.csv", 2, good, t),
        ("f.csv", 3, "", t),
        ("f.csv", 4, "2021-01-01 01:00:00,Valtoria,Z,VT-1,n/a,12,50,40,src,false,", t),
        ("f.csv", 5, "31/12/24-11-28 13:00:00,Valtoria,Z,VT-1,1,2,3,4,src,false,", t),
        ("f.csv", 6, "2021-01-01 02:00:00,Valtoria,Z,VT-1,1,2,3,4,src,maybe,", t),
        ("f.csv", 7, "2021-01-01 03:00:00,Valtoria,Z,VT-1,1,2", t),
        ("f.csv", 8, "2021-01-01 04:00:00,Valtoria,Z,VT-1,1,2,3,4,src,false,,extra", t),
        ("f.csv", 2, good, t),
    ]
    out = {(r.line_no, r.corrupt_record is None): r for r in parse_lines(lines(spark, rows)).collect()}
    assert len(parse_lines(lines(spark, rows)).collect()) == 8
    ok = out[(2, True)]
    assert (ok.zone_name, ok.co2_intensity_direct, ok.is_estimated, ok.estimation_method) == ("Ridge, North", 10.5, True, None)
    assert out[(3, False)].corrupt_record == ""
    assert out[(4, False)].co2_intensity_direct is None and out[(4, False)].co2_intensity_lca == 12.0
    assert out[(5, False)].ts is None
    assert out[(6, False)].is_estimated is None
    assert out[(7, False)].cfe_pct is None
    assert out[(8, False)].estimation_method is None
    readings, bad = landed_readings(lines(spark, rows))
    assert readings.count() == 4
    assert sorted(r.line_no for r in bad.collect()) == [3, 7, 8]


def test_incremental_ingest_survives_stops(spark, tmp_path):
    folder = data_dir("odd")
    all_lines = read_table(spark, folder, "landed_lines")
    state = str(tmp_path / "state")
    with pytest.raises(ingest.StopRequested):
        ingest.incremental_ingest(spark, all_lines, state, files_per_batch=3, stop_after_write=1)
    assert ingest.incremental_ingest(spark, all_lines, state, files_per_batch=3, max_batches=2) == 2
    with pytest.raises(ingest.StopRequested):
        ingest.incremental_ingest(spark, all_lines, state, files_per_batch=3, stop_after_write=2)
    ingest.incremental_ingest(spark, all_lines, state, files_per_batch=3)
    assert ingest.incremental_ingest(spark, all_lines, state, files_per_batch=3) == 0
    got = ingest.ingested_readings(spark, state).collect()
    assert not diff_rows(got, brute_consolidate(landed_rows(folder)))


def test_upsert_keeps_latest_and_is_idempotent(spark, tmp_path):
    folder = data_dir("odd")
    table = str(tmp_path / "current")
    base = read_table(spark, folder, "grid_readings")
    curation.upsert_current(spark, table, curation.current_candidates(base))
    landed = read_table(spark, folder, "landed_lines")
    first = ingest.upsert_landed_readings(spark, landed, table, str(tmp_path / "q")).collect()
    again = ingest.upsert_landed_readings(spark, landed, table, str(tmp_path / "q")).collect()
    assert not diff_rows(again, first)
    rows, _ = ingest.landed_current_rows(landed)
    both = curation.current_candidates(base).unionByName(rows)
    expected = latest_per_key(both, curation.CURRENT_KEY, curation.VERSION_ORDER)
    keys = [(r.zone_id, r.ts) for r in first]
    assert len(keys) == len(set(keys))
    assert not diff_rows(first, expected.select(*curation.CURRENT_COLUMNS).collect())


def test_read_landed_files_numbers_lines_and_keeps_carriage_returns(spark, tmp_path):
    from gridstats.sources.landed import read_landed_files

    # Made-up landed files: one with CRLF endings and a quoted zone name, one without a final newline.
    folder = tmp_path / "inbox" / "VT-1"
    folder.mkdir(parents=True)
    (folder / "a.csv").write_bytes(
        (LANDED_HEADER + "\r\n" + '2021-01-01 00:00:00,Valtoria,"Ridge, North",VT-1,1,2,3,4,src,true,\r\n').encode("utf-8")
    )
    (folder / "b.csv").write_bytes((LANDED_HEADER + "\n2021-01-01 01:00:00,Valtoria,Z,VT-1,1,2,3,4,src,false,").encode("utf-8"))
    (folder / "empty.csv").write_bytes(b"")
    landed = read_landed_files(spark, str(tmp_path / "inbox"))
    rows = sorted((r.file_path.rsplit("/", 1)[-1], r.line_no, r.line) for r in landed.collect())
    assert [(f, n) for f, n, _ in rows] == [("a.csv", 1), ("a.csv", 2), ("b.csv", 1), ("b.csv", 2)]
    assert rows[1][2].endswith("\r") and not rows[3][2].endswith("\r")
    assert dict(landed.dtypes) == {"file_path": "string", "line_no": "bigint", "line": "string", "landed_at": "timestamp_ntz"}
    readings, bad = landed_readings(landed)
    assert sorted(r.zone_name for r in readings.collect()) == ["Ridge, North", "Z"]
    assert bad.count() == 0


def brute_parse_lines(rows):
    """Every line but line 1, typed, with the text of failing lines kept."""
    out = []
    for path, no, line, _ in rows:
        if no == 1:
            continue
        text = _strip(line)
        fields = _fields(text)
        raw = [(f if f != "" else None) for f in fields[:11]] + [None] * max(0, 11 - len(fields))
        values = dict(zip(READING_FIELDS, raw))
        ts = _time(values["datetime_utc"])
        measures = {k: _number(values[k]) for k in MEASURES}
        flag = {"true": True, "false": False}.get(values["is_estimated"])
        corrupt = (
            not text
            or len(fields) != 11
            or (values["datetime_utc"] is not None and ts is None)
            or (values["is_estimated"] is not None and flag is None)
            or any(values[k] is not None and measures[k] is None for k in MEASURES)
        )
        out.append(
            (path, no, ts, values["country"], values["zone_name"], values["zone_id"], measures["co2_intensity_direct"],
             measures["co2_intensity_lca"], measures["cfe_pct"], measures["renewable_pct"], values["data_source"], flag,
             values["estimation_method"], text if corrupt else None)
        )
    return out


def test_parse_lines_equals_brute_force(spark):
    folder = data_dir("odd")
    got = parse_lines(read_table(spark, folder, "landed_lines")).collect()
    assert not diff_rows(got, brute_parse_lines(landed_rows(folder)))


def test_union_all_keeps_every_row(spark):
    folder = data_dir("odd")
    readings = pq.read_table(f"{folder}/grid_readings.parquet").to_pylist()
    want = [("readings", r["country"], r["datetime_utc"], r["co2_intensity_direct"], r["cfe_pct"], r["source_file"], r["line_no"]) for r in readings]
    for path, no, line, _ in landed_rows(folder):
        text = _strip(line)
        if no == 1 or text == LANDED_HEADER or not text:
            continue
        fields = _fields(text)
        if len(fields) != 11:
            continue
        f = [(x if x != "" else None) for x in fields]
        want.append(("landed", f[1], f[0], _number(f[4]), _number(f[6]), path, no))
    got = curation.union_all(read_table(spark, folder, "grid_readings"), read_table(spark, folder, "landed_lines")).collect()
    assert not diff_rows(got, want)


def test_incremental_ingest_from_a_landing_folder(spark, tmp_path):
    from gridstats.sources.landed import read_landed_files

    landing = tmp_path / "landing"
    landing.mkdir()
    rows = landed_rows(data_dir("sf0.001"))
    by_file = {}
    for path, no, line, _ in sorted(rows, key=lambda r: (r[0], r[1])):
        by_file.setdefault(path, {})[no] = line
    names = sorted(by_file)
    for i, path in enumerate(names):
        text = "\n".join(by_file[path][n] for n in sorted(by_file[path])) + "\n"
        (landing / f"f{i:03d}.csv").write_text(text, encoding="utf-8")
    state = str(tmp_path / "state")
    with pytest.raises(ingest.StopRequested):
        ingest.incremental_ingest_folder(spark, str(landing), state, files_per_batch=2, stop_after_write=1)
    ingest.incremental_ingest_folder(spark, str(landing), state, files_per_batch=2)
    assert ingest.incremental_ingest_folder(spark, str(landing), state, files_per_batch=2) == 0
    got = ingest.ingested_readings(spark, state)
    want, _ = landed_readings(read_landed_files(spark, str(landing)))
    assert not diff_rows(got.collect(), want.collect())
    assert got.count() > 0


def test_a_line_longer_than_the_parser_buffer_keeps_every_field(spark):
    name = "Zone, " + "long name " * 3000
    line = f'2022-01-01 01:00:00,Valtoria,"{name}",VT-1,200,2,60,4,src,false,'
    rows = landed_readings(lines(spark, [("a.csv", n, line, T0) for n in (2, 3)]))[0].collect()
    assert [(r.zone_name, r.zone_id, r.cfe_pct, r.data_source) for r in rows] == [(name, "VT-1", 60.0, "src")] * 2
    assert int(CSV_FIELD_OPTIONS["inputBufferSize"]) < len(line)
