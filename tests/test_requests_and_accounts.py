"""Listing requests and account provisioning checked against one-by-one Python evaluation."""

import math
import os
import re
from collections import defaultdict
from datetime import timezone

import pyarrow.parquet as pq

from docweave.plans import catalogue as jobs
from tests.conftest import data_dir


def table(folder, name):
    return pq.read_table(os.path.join(data_dir(folder), f"{name}.parquet")).to_pylist()


def created_text(ts):
    ts = ts.astimezone(timezone.utc)
    text = ts.strftime("%Y-%m-%d %H:%M:%S") + f".{ts.microsecond:06d}"
    return re.sub(r"\.?0+$", "", text) + "+00"


def api_terms(search):
    if search is None:
        return []
    bits = re.findall(r'[^\s"]*(?:"[^"]*"[^\s"]*)+|\S+', search)
    out = []
    for b in bits:
        b = b.strip(",")
        if len(b) >= 2 and b[0] == '"' and b[-1] == '"':
            out.append(b[1:-1])
        else:
            out.extend(p for p in b.split(",") if p)
    return [t for t in out if t != ""]


def ordering(raw):
    spec, seen = [], set()
    for p in (raw or "").split(","):
        p = p.strip()
        desc = p.startswith("-")
        name = p[1:] if desc else p
        if name in ("title", "rating", "created") and name not in seen:
            seen.add(name)
            spec.append((name, desc))
    return spec


def sort_films(rows, spec):
    rows = sorted(rows, key=lambda f: f["id"])
    for name, desc in reversed(spec):
        present = [f for f in rows if f[name] is not None]
        missing = [f for f in rows if f[name] is None]
        present.sort(key=lambda f: f[name], reverse=desc)
        rows = missing + present if desc else present + missing
    return rows


def test_answer_listing_requests_brute_force(spark, odd):
    films = table("odd", "film_work")
    names = {g["id"]: g["name"] for g in table("odd", "genre")}
    genres = defaultdict(list)
    for link in table("odd", "genre_film_work"):
        if link["genre_id"] in names:
            genres[link["film_work_id"]].append(names[link["genre_id"]])
    fields = {f["id"]: [f["title"].upper(), created_text(f["created"]).upper()]
              + [g.upper() for g in genres[f["id"]]] for f in films}
    want = {}
    for r in table("odd", "api_requests"):
        if r["endpoint"] != "list":
            continue
        terms = [t.upper() for t in api_terms(r["search"])]
        hits = [f for f in films if all(any(t in v for v in fields[f["id"]]) for t in terms)]
        total = max(1, math.ceil(len(hits) / 50))
        raw = r["page"]
        page = None
        if raw is None:
            page = 1
        elif raw == "last":
            page = total
        elif re.fullmatch(r"\s*\+?[0-9]{1,18}\s*", raw) and 1 <= int(raw) <= total:
            page = int(raw)
        if page is None:
            want[r["request_id"]] = ("not_found", None, None, None)
            continue
        ordered = sort_films(hits, ordering(r["ordering"]))
        ids = tuple(f["id"] for f in ordered[(page - 1) * 50: page * 50])
        want[r["request_id"]] = ("ok", len(hits), total, ids)
    got = {}
    for r in jobs.answer_listing_requests(spark, odd).collect():
        ids = tuple(r["film_ids"]) if r["film_ids"] is not None else None
        got[r["request_id"]] = (r["status"], r["count"], r["total_pages"], ids)
    assert got == want


def provision_one_by_one(users, logins):
    emails = {u["email"] for u in users}
    ids = {u["id"] for u in users}
    accounts = [dict(u) for u in users]
    seen = set()
    order = sorted(logins, key=lambda x: (x["received_at"], x["id"], x["email"] or ""))
    for x in order:
        key = tuple(sorted(x.items()))
        if key in seen:
            continue
        seen.add(key)
        if x["email"] is None or x["first_name"] is None or x["last_name"] is None:
            continue
        if x["email"] in emails or x["id"] in ids:
            continue
        emails.add(x["email"])
        ids.add(x["id"])
        accounts.append({"id": x["id"], "email": x["email"], "first_name": x["first_name"],
                         "last_name": x["last_name"], "is_active": x["is_active"],
                         "is_admin": bool(x["is_superuser"])})
    return sorted(tuple(a[k] for k in ("id", "email", "first_name", "last_name", "is_active",
                                       "is_admin")) for a in accounts)


def test_provision_users_one_by_one(spark, odd):
    want = provision_one_by_one(table("odd", "app_user"), table("odd", "account_logins"))
    got = sorted(tuple(r) for r in jobs.provision_users(spark, odd).collect())
    assert got == want


def test_provision_users_stream_equals_batch(spark, odd):
    batch = sorted(tuple(r) for r in jobs.provision_users(spark, odd).collect())
    stream = sorted(tuple(r) for r in jobs.provision_users_stream(spark, odd).collect())
    assert stream == batch


def canonical(raw):
    if raw is None:
        return None
    body = raw[9:] if raw.startswith("urn:uuid:") else raw
    if body.startswith("{") and body.endswith("}") and not raw.startswith("urn:uuid:"):
        body = body[1:-1]
    if re.fullmatch(r"[0-9a-fA-F]{32}|[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-"
                    r"[0-9a-fA-F]{4}-[0-9a-fA-F]{12}", body):
        h = body.replace("-", "").lower()
        return f"{h[:8]}-{h[8:12]}-{h[12:16]}-{h[16:20]}-{h[20:]}"
    return None


def test_film_by_id_against_listing(spark, odd):
    listing = {r["id"]: tuple(r) for r in jobs.film_listing(spark, odd).collect()}
    want = {}
    for r in table("odd", "api_requests"):
        if r["endpoint"] != "detail":
            continue
        row = listing.get(canonical(r["film_id"]))
        want[r["request_id"]] = ("ok",) + row if row else ("not_found",) + (None,) * 10
    got = {r["request_id"]: tuple(r)[1:] for r in jobs.film_by_id(spark, odd).collect()}
    assert got == want
