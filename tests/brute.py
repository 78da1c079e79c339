"""Plain-Python versions of the sequential jobs, applied step by step.

They loop over commits and batches one at a time, exactly as the rules are
stated, so the one-pass Spark jobs can be compared with them on small tables.
"""

from __future__ import annotations

from collections import defaultdict

from tidemark.schema import ATTRIBUTES, CURRENT, HISTORY, IMAGE, RECORD, STAGED

KEY = "transaction_id"


def read_rows(path: str) -> list[dict]:
    import duckdb

    cur = duckdb.connect().execute(f"SELECT * FROM read_parquet('{path}')")
    names = [d[0] for d in cur.description]
    return [dict(zip(names, r)) for r in cur.fetchall()]


def rec(row: dict, cols=RECORD) -> tuple:
    return tuple(row[c] for c in cols)


def close(row: dict, at, how: str) -> None:
    row.update(end_time=at, is_current=False, dml_type=how)


def open_row(values: dict, at) -> dict:
    row = {c: values[c] for c in RECORD}
    row.update(start_time=at, end_time=None, is_current=True, dml_type="I")
    return row


def apply_commits(history: list[dict], log: list[dict]) -> list[dict]:
    hist = [dict(h) for h in history]
    by_key = defaultdict(list)
    for h in hist:
        by_key[h[KEY]].append(h)
    commits = defaultdict(list)
    for r in log:
        if r[KEY] is not None:
            commits[r["change_version"]].append(r)
    for version in sorted(commits):
        rows = commits[version]
        at = rows[0]["changed_at"]
        per_key: dict = defaultdict(dict)
        for r in rows:
            per_key[r[KEY]][r["change_action"]] = r
        for key, imgs in per_key.items():
            before, after = imgs.get("DELETE"), imgs.get("INSERT")
            if before and after and rec(before, IMAGE) == rec(after, IMAGE):
                continue
            opens = [h for h in by_key[key] if h["is_current"]]
            if after:
                if len(opens) == 1 and rec(opens[0]) == rec(after):
                    continue
                for h in opens:
                    close(h, at, "U")
                new = open_row(after, at)
                hist.append(new)
                by_key[key].append(new)
            else:
                for h in opens:
                    close(h, at, "D")
    return hist


def differs_ignoring_nulls(a: dict, b: dict) -> bool:
    return any(a[c] is not None and b[c] is not None and a[c] != b[c] for c in ATTRIBUTES)


def clean_batch(rows: list[dict]) -> tuple[dict, list[dict]]:
    """Survivor per key and quarantined rows of one batch."""
    quarantined = [r for r in rows if r[KEY] is None]
    distinct = {rec(r, STAGED): r for r in rows if r[KEY] is not None}
    per_key = defaultdict(list)
    for r in distinct.values():
        per_key[r[KEY]].append(r)
    survivors = {}
    for key, rs in per_key.items():
        stamps = [r["timestamp"] for r in rs if r["timestamp"] is not None]
        latest = max(stamps) if stamps else None
        keep = [r for r in rs if r["timestamp"] == latest]
        if len(keep) > 1:
            quarantined += [r for r in rows if r[KEY] == key]
        else:
            survivors[key] = keep[0]
    return survivors, quarantined


def apply_batches(current: list[dict], staged: list[dict], event_time: bool = False):
    """(final table, outcomes per (batch, key), quarantined count per batch, events for the history)."""
    table = [dict(r) for r in current]
    by_key = defaultdict(list)
    for r in table:
        if r[KEY] is not None:
            by_key[r[KEY]].append(r)
    batches = defaultdict(list)
    for r in staged:
        batches[r["batch_id"]].append(r)
    outcomes, quarantine, events = {}, {}, []
    for b in sorted(batches):
        survivors, q = clean_batch(batches[b])
        quarantine[b] = len(q)
        for key, x in survivors.items():
            rows = by_key[key]
            if not rows:
                new = {c: x[c] for c in RECORD}
                new["update_timestamp"] = x["loaded_at"]
                table.append(new)
                rows.append(new)
                outcomes[(b, key)] = "inserted"
                events.append(("open", x))
                continue
            if event_time and any(r["timestamp"] is not None and x["timestamp"] is not None and r["timestamp"] > x["timestamp"] for r in rows):
                outcomes[(b, key)] = "unchanged"
                continue
            changed = False
            for r in rows:
                if differs_ignoring_nulls(r, x):
                    r.update({c: x[c] for c in ATTRIBUTES})
                    changed = True
            outcomes[(b, key)] = "updated" if changed else "unchanged"
            if changed:
                events.append(("forced", x))
    return table, outcomes, quarantine, events


def replay(history: list[dict], log: list[dict], current: list[dict], staged: list[dict]) -> list[dict]:
    hist = apply_commits(history, log)
    _, _, _, events = apply_batches(current, staged)
    by_key = defaultdict(list)
    for h in hist:
        by_key[h[KEY]].append(h)
    for kind, x in events:
        at = x["loaded_at"]
        if kind == "forced":
            for h in by_key[x[KEY]]:
                if h["is_current"]:
                    close(h, at, "U")
        new = open_row(x, at)
        hist.append(new)
        by_key[x[KEY]].append(new)
    return hist


def collapse(history: list[dict]) -> list[dict]:
    out = [dict(h) for h in history if h[KEY] is None]
    per_key = defaultdict(list)
    for h in history:
        if h[KEY] is not None:
            per_key[h[KEY]].append(h)

    def order(h):
        s = h["transaction_status"]
        return (h["start_time"], h["end_time"] is None, h["end_time"] or h["start_time"], s is None, s or "")

    for rows in per_key.values():
        rows = sorted(rows, key=order)
        run = dict(rows[0])
        for prev, h in zip(rows, rows[1:]):
            if rec(prev) == rec(h) and prev["end_time"] is not None and prev["end_time"] == h["start_time"]:
                run.update(end_time=h["end_time"], is_current=h["is_current"], dml_type=h["dml_type"])
            else:
                out.append(run)
                run = dict(h)
        out.append(run)
    return out


def as_tuples(rows: list[dict], cols) -> list[tuple]:
    return [tuple(r[c] for c in cols) for r in rows]


__all__ = ["HISTORY", "CURRENT"]
