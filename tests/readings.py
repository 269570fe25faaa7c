"""Comparison of DataFrames with DuckDB SQL, and plain-Python readings of the inputs, for all tests."""

from __future__ import annotations

import math
import os
import xml.etree.ElementTree as ET

import duckdb
import pyarrow.parquet as pq

TABLES = ["landing_files", "registry_staging", "receiver_staging", "registry_mirror",
          "registry_delta", "receiver_mirror", "receiver_delta", "load_runs", "landing_log", "orders", "customer"]

FIELDS = ["vd", "po", "gn", "nm_f", "nm_i", "nm_o", "dc", "sm", "ad", "pm", "d"]


def landing_rows(tables_dir):
    return pq.read_table(os.path.join(tables_dir, "landing_files.parquet")).to_pylist()


def python_records(content):
    """Records of one file the way a plain ElementTree reading sees them."""
    root = ET.fromstring(content)
    out = []
    for i, cl in enumerate(root.findall("cl"), 1):
        def text(e):
            return None if e is None else (e.text or "")
        nm = cl.find("nm")
        rec = {f: text(cl.find(f)) for f in ["vd", "po", "gn", "dc", "sm", "ad", "pm", "d"]}
        for part in "fio":
            rec[f"nm_{part}"] = None if nm is None else text(nm.find(part))
        out.append((i, rec))
    return out


def python_selection(rows, run_date="2024-03-29"):
    y, e = "240328", "240322"
    status = {}
    for r in rows:
        t = r["file_name"].split("_")
        cand = r["file_name"].endswith(".xml") and len(t) >= 4 and t[0] == "SZN"
        status[r["file_id"]] = ("selected" if cand and t[2] == y else
                                "expired" if cand and t[2] == e else "ignored")
    best = {}
    for r in rows:
        if status[r["file_id"]] == "selected":
            k = r["file_name"]
            if k not in best or (r["landed_at"], r["file_id"]) > (best[k]["landed_at"], best[k]["file_id"]):
                best[k] = r
    for r in rows:
        if status[r["file_id"]] == "selected" and best[r["file_name"]]["file_id"] != r["file_id"]:
            status[r["file_id"]] = "ignored"
    return status


def union_find(nodes, links):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    by_link = {}
    for n, link in links:
        by_link.setdefault(link, []).append(n)
    for members in by_link.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    return {n: min(x for x in nodes if find(x) == find(n)) for n in nodes}


def duck(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def _key(r):
    return tuple((x is None, str(x)) for x in r)


def same_bag(a: list[tuple], b: list[tuple]) -> bool:
    return sorted(a, key=_key) == sorted(b, key=_key)


def assert_matches_sql(df, tables_dir: str, sql: str):
    cols, expected = duck(tables_dir, sql)
    assert df.columns == cols, (df.columns, cols)
    got = rows_of(df)
    exp = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(exp), (len(got), len(exp))
    if not same_bag(got, exp):
        g, e = sorted(got, key=_key), sorted(exp, key=_key)
        diff = [(x, y) for x, y in zip(g, e) if x != y][:3]
        raise AssertionError(f"rows differ, first: {diff}")
