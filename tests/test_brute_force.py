"""Queries without reference SQL checked against plain-Python versions over the same
rows (collected from small tables), including the tables with odd rows."""

from __future__ import annotations

import json
import re

import pytest
from conftest import data_root, rows
from pyspark.sql import functions as F

from marquee.operators import documents as N
from marquee.operators import filters as Fl
from marquee.operators.integrity import data_dictionary
from marquee.schema import ALL_TABLES
from marquee.tables import load, read_table


def _parse(text):
    if text is None:
        return None, None
    try:
        return json.loads(text), True
    except ValueError:
        return None, False


def _canon(value) -> str:
    return json.dumps(value, sort_keys=True, ensure_ascii=False)


@pytest.fixture(params=["sf0.01", "odd"])
def users(request, spark):
    return read_table(spark, f"{data_root()}/{request.param}", "users")


def test_attach_preferences_brute_force(users):
    got = {u: (p, v) for u, p, v in rows(N.attach_preferences(users), "user_id", "preferences", "is_valid")}
    for uid, text in rows(users, "user_id", "preferences"):
        doc, ok = _parse(text)
        p, v = got[uid]
        assert v == ok, (uid, text)
        assert (p is None) == (not ok)
        if ok:
            assert _canon(json.loads(p)) == _canon(doc)


def test_json_entries_brute_force(users):
    want = []
    for uid, text in rows(users, "user_id", "preferences"):
        doc, _ = _parse(text)
        if isinstance(doc, dict):
            want += [(uid, k, _canon(v)) for k, v in doc.items()]
    got = [(u, k, _canon(json.loads(v))) for u, k, v in rows(N.json_entries(users))]
    assert sorted(got) == sorted(want)


def _flatten(uid, doc):
    out = []
    if not isinstance(doc, dict):
        return out
    for k, v in doc.items():
        if not isinstance(v, (dict, list)):
            out.append((uid, k, _canon(v), "basic"))
    if isinstance(doc.get("notifications"), dict):
        out += [(uid, f"notifications.{k}", _canon(v), "notification") for k, v in doc["notifications"].items()]
    if isinstance(doc.get("favorite_genres"), list):
        for g in doc["favorite_genres"]:
            text = g if isinstance(g, str) else (None if g is None else json.dumps(g))
            out.append((uid, "favorite_genres", _canon(text), "genre"))
    if isinstance(doc.get("parental_control"), dict):
        out += [(uid, f"parental_control.{k}", _canon(v), "parental") for k, v in doc["parental_control"].items()]
    return out


def test_flatten_preferences_brute_force(users):
    want = []
    for uid, text in rows(users, "user_id", "preferences"):
        want += _flatten(uid, _parse(text)[0])
    got = [(u, k, _canon(json.loads(v)) if v is not None else None, t) for u, k, v, t in rows(N.flatten_preferences(users))]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_json_set_and_remove_brute_force(users):
    value = {"enabled": True, "level": "pg13"}
    set_ = dict(rows(N.json_set(users, "parental_control", json.dumps(value), F.col("subscription_type") == "basic"), "user_id", "preferences"))
    rem = dict(rows(N.json_remove(users, "autoplay", F.lit(True)), "user_id", "preferences"))
    for uid, text, tier in rows(users, "user_id", "preferences", "subscription_type"):
        doc, _ = _parse(text)
        if isinstance(doc, dict) and tier == "basic":
            assert _canon(json.loads(set_[uid])) == _canon({**doc, "parental_control": value})
        else:
            assert set_[uid] == text
        if isinstance(doc, dict):
            assert _canon(json.loads(rem[uid])) == _canon({k: v for k, v in doc.items() if k != "autoplay"})
        else:
            assert rem[uid] == text


# Symbols of the strength rule, as listed for it.
_SYMBOLS = set('!@#$%^&*()_+-=[]{};:"\\|,.<>/?')


def _strong(p):
    if not p:
        return False
    return (len(p) >= 8 and any(c.isdecimal() for c in p) and any("a" <= c <= "z" for c in p)
            and any(c in _SYMBOLS for c in p))


def test_password_strength_brute_force(users):
    got = dict(rows(Fl.password_strength_audit(users)))
    for uid, p in rows(users, "user_id", "password_hash"):
        assert got[uid] == _strong(p), p


def test_viewing_time_labels_brute_force(spark):
    views = read_table(spark, f"{data_root()}/odd", "viewing_history")
    got = dict(rows(Fl.viewing_time_labels(views)))
    for vid, s, e in rows(views, "view_id", "start_time", "end_time"):
        if e is None:
            dur = "None"
        else:
            d = e - s
            us = d.days * 86_400_000_000 + d.seconds * 1_000_000 + d.microseconds
            a = abs(us)
            frac = a % 1_000_000
            dur = ("-" if us < 0 else "") + "%02d:%02d:%02d" % (a // 3_600_000_000, a % 3_600_000_000 // 60_000_000, a % 60_000_000 // 1_000_000)
            if frac:
                dur += "." + re.sub("0+$", "", "%06d" % frac)
        assert got[vid] == f"date: {s:%Y-%m-%d}, duration: {dur}"


def test_data_dictionary_brute_force(spark):
    base = f"{data_root()}/odd"
    db = load(spark, base, *ALL_TABLES)
    got = {(t, c): r for t, c, *r in rows(data_dictionary(db, ALL_TABLES))}
    for t in ALL_TABLES:
        pdf = db[t].toPandas()
        for i, f in enumerate(db[t].schema.fields):
            col = pdf[f.name]
            nulls = int(col.isna().sum())
            longest = None
            if f.dataType.typeName() == "string" and col.notna().any():
                longest = int(col.dropna().map(len).max())
            assert got[(t, f.name)] == [i + 1, f.dataType.simpleString(), len(pdf), nulls, longest], (t, f.name)
