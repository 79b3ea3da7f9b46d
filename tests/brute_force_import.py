"""A brute-force import of landed files in plain Python, written independently of the Spark
code and meant only for small test tables.

It reads CSV character by character, opens archives with ``zipfile`` and
applies the routing, root, validation and last-write-wins rules one record at
a time, so the Spark jobs can be compared with it row for row.
"""

from __future__ import annotations

import io
import re
import zipfile
from datetime import datetime

RECORD_COLUMNS = (
    "user_id", "utc_date", "model", "wallet_type", "cost", "currency",
    "api_key_name", "api_key", "type", "price", "amount",
)
COST = ("user_id", "utc_date", "model", "wallet_type", "cost", "currency")
AMOUNT = ("user_id", "utc_date", "model", "api_key_name", "api_key", "type", "price", "amount")
COST_KEY = ("user_id", "utc_date", "model", "wallet_type")
AMOUNT_KEY = ("user_id", "utc_date", "model", "api_key_name", "type")
REQUIRED = {"cost": COST_KEY, "amount": ("user_id", "utc_date", "model")}

COST_NAME = re.compile(r"cost-.+\.csv", re.I | re.S)
AMOUNT_NAME = re.compile(r"amount-.+\.csv", re.I | re.S)


def parse_csv(text: str) -> list[list[str]]:
    """Non-blank records of a CSV text as lists of field values."""
    if text.startswith("\ufeff"):
        text = text[1:]
    records, record, i, n = [], [], 0, len(text)
    line_has_content = False
    while i <= n:
        # start of a field: skip spaces and tabs
        j = i
        while j < n and text[j] in " \t\f":
            j += 1
        if j < n and text[j] == '"':
            close = j + 1
            value = []
            while True:
                q = text.find('"', close)
                if q < 0:
                    raise ValueError("unterminated quote")
                value.append(text[close:q])
                if q + 1 < n and text[q + 1] == '"':
                    value.append('"')
                    close = q + 2
                    continue
                break
            k = q + 1
            while k < n and text[k] in " \t\f":
                k += 1
            field = "".join(value)
            line_has_content = True
            i = k
        else:
            k = j
            while k < n and text[k] not in ",\r\n":
                k += 1
            field = text[i:k].strip(" \t\f")
            if text[i:k].strip(" \t\f"):
                line_has_content = True
            i = k
        record.append(field)
        if i < n and text[i] == ",":
            line_has_content = True
            i += 1
            continue
        # end of record
        if line_has_content:
            records.append(record)
        record, line_has_content = [], False
        if i >= n:
            break
        if text[i] == "\r" and i + 1 < n and text[i + 1] == "\n":
            i += 2
        else:
            i += 1
    return records


def bind(names: list[str], fields: list[str]) -> dict:
    row = {}
    for c in RECORD_COLUMNS:
        pos = max((i for i, h in enumerate(names) if h == c), default=None)
        row[c] = fields[pos] if pos is not None and pos < len(fields) else None
    return row


def document(text: str):
    """(header names, bound records with field counts) of a CSV text."""
    recs = parse_csv(text)
    if not recs:
        return [], []
    names = [h.strip().strip("\ufeff").strip() for h in recs[0]]
    return names, [(len(f), bind(names, f)) for f in recs[1:]]


def base(path: str) -> str:
    return path.rsplit("/", 1)[-1]


def kind_of(path: str) -> str:
    b = base(path)
    if COST_NAME.fullmatch(b):
        return "cost"
    if AMOUNT_NAME.fullmatch(b):
        return "amount"
    if b.lower().endswith(".csv"):
        return "unmatched"
    if b.lower().endswith(".zip"):
        return "archive"
    return "skipped"


def norm(name: str) -> str:
    return name.replace("\\", "/").lstrip("/")


def folder_of(n: str) -> str:
    return n.rsplit("/", 1)[0] if "/" in n else ""


def archive_verdict(path: str, blob: bytes):
    """(file_entries, unsafe_entries, root, entries) of one archive."""
    zf = zipfile.ZipFile(io.BytesIO(blob))
    infos = zf.infolist()
    files = [i for i in infos if not i.filename.endswith("/")]
    unsafe = sum(1 for i in files if ".." in norm(i.filename))
    cost_folders = {folder_of(norm(i.filename)) for i in files if COST_NAME.fullmatch(norm(i.filename).rsplit("/", 1)[-1])}
    b = base(path)
    stem = b[: b.rfind(".")] if b.rfind(".") > 0 else b
    if stem in cost_folders:
        root = stem
    elif "" in cost_folders:
        root = ""
    else:
        subs = [f for f in cost_folders if f and "/" not in f]
        def newest(f):
            times = [datetime(*i.date_time) for i in infos if norm(i.filename).startswith(f + "/")]
            return max(times)
        root = sorted(subs, key=lambda f: (-newest(f).timestamp(), f))[0] if subs else None
    return len(files), unsafe, root, zf


def documents(files):
    """Every importable document: dict(path, entry, mtime, kind, names, records)
    plus per-archive verdicts {path: (file_entries, unsafe, root)}."""
    docs, verdicts = [], {}
    for f in files:
        k = kind_of(f["path"])
        if k in ("cost", "amount"):
            text = f["content"].decode("utf-8", errors="replace")
            names, recs = document(text)
            docs.append(dict(path=f["path"], entry="", mtime=f["modification_time"], kind=k, names=names, records=recs))
        elif k == "archive":
            try:
                n_files, unsafe, root, zf = archive_verdict(f["path"], f["content"])
            except zipfile.BadZipFile:
                verdicts[f["path"]] = (0, 0, None)
                continue
            verdicts[f["path"]] = (n_files, unsafe, root)
            if unsafe or root is None:
                continue
            for info in zf.infolist():
                if info.filename.endswith("/"):
                    continue
                n = norm(info.filename)
                if folder_of(n) != root:
                    continue
                leaf = n.rsplit("/", 1)[-1]
                ek = "cost" if COST_NAME.fullmatch(leaf) else "amount" if AMOUNT_NAME.fullmatch(leaf) else None
                if ek is None:
                    continue
                names, recs = document(zf.read(info).decode("utf-8", errors="replace"))
                docs.append(dict(path=f["path"], entry=info.filename, mtime=f["modification_time"], kind=ek, names=names, records=recs))
    for d in docs:
        req = REQUIRED[d["kind"]]
        d["missing"] = sum(1 for _, r in d["records"] if any(r[c] is None for c in req))
        d["accepted"] = d["missing"] == 0
    return docs, verdicts


def normalize(kind: str, r: dict) -> dict:
    if kind == "cost":
        out = {c: r[c] for c in COST_KEY}
        out["cost"] = r["cost"] if r["cost"] is not None else ""
        out["currency"] = r["currency"] if r["currency"] is not None else ""
        return out
    return {
        "user_id": r["user_id"], "utc_date": r["utc_date"], "model": r["model"],
        "api_key_name": r["api_key_name"] if r["api_key_name"] is not None else "",
        "api_key": r["api_key"],
        "type": r["type"] if r["type"] is not None else "",
        "price": r["price"] if r["price"] else None,
        "amount": r["amount"] if r["amount"] else None,
    }


def merged(stored_rows, docs, kind: str):
    """Last write wins: stored rows first, then records by arrival."""
    cols = COST if kind == "cost" else AMOUNT
    key = COST_KEY if kind == "cost" else AMOUNT_KEY
    out = {}

    def rank(values):
        return tuple((0, "") if v is None else (1, v) for v in values)

    for r in stored_rows:
        k, v = tuple(r[c] for c in key), tuple(r[c] for c in cols)
        # equal stored keys: the greatest values win, NULL lowest
        if k not in out or rank(v) > rank(out[k]):
            out[k] = v
    landed = []
    for d in docs:
        if d["kind"] != kind or not d["accepted"]:
            continue
        for pos, (_, r) in enumerate(d["records"], start=1):
            landed.append(((d["mtime"], d["path"], d["entry"], pos), normalize(kind, r)))
    for _, r in sorted(landed, key=lambda x: x[0]):
        out[tuple(r[c] for c in key)] = tuple(r[c] for c in cols)
    return list(out.values())


def report(files, docs, verdicts):
    rows = []
    for f in files:
        p, k = f["path"], kind_of(f["path"])
        mine = [d for d in docs if d["path"] == p]
        cost_rows = sum(len(d["records"]) for d in mine if d["accepted"] and d["kind"] == "cost")
        amount_rows = sum(len(d["records"]) for d in mine if d["accepted"] and d["kind"] == "amount")
        rejected = sum(1 for d in mine if not d["accepted"])
        if k in ("skipped", "unmatched"):
            status = k
        elif k in ("cost", "amount"):
            status = "rejected" if rejected else "imported"
        else:
            _, unsafe, root = verdicts[p]
            if unsafe:
                status = "unsafe"
            elif root is None:
                status = "no_root"
            else:
                status = "imported" if cost_rows + amount_rows else "empty"
        rows.append((p, status, cost_rows, amount_rows, rejected))
    return rows
