"""Catalog jobs whose rules SQL states poorly (word boundaries, chain walks) against plain-Python
versions of the same rules, on the smallest data set and on the odd-rows copy."""

import os

import pyarrow.parquet as pq
import pytest

from runeframe.plans import catalog

from .conftest import data_root

FOLDERS = ["sf0.001", "odd"]


def rows(folder, table, *cols):
    t = pq.read_table(os.path.join(data_root(), folder, f"{table}.parquet"), columns=list(cols))
    return list(zip(*[t.column(c).to_pylist() for c in cols]))


def occurrences(text, name):
    start = text.find(name)
    while start >= 0:
        yield start
        start = text.find(name, start + 1)


def bounded(text, name, is_inner):
    """Whether ``name`` occurs in ``text`` with no inner character directly before or after it."""
    for i in occurrences(text, name):
        before = text[i - 1] if i > 0 else ""
        after = text[i + len(name)] if i + len(name) < len(text) else ""
        if not (before and is_inner(before)) and not (after and is_inner(after)):
            return True
    return False


def letter_or_digit(c):
    return c.isalpha() or c.isdigit()


def word_char(c):
    return c.isalpha() or c.isdigit() or c == "_"


@pytest.mark.parametrize("folder", FOLDERS)
def test_lore_mentions(spark, folder):
    zones = {}
    for (name,) in rows(folder, "zone_catalog", "name"):
        key = name.strip().lower()
        if len(key) >= 3:
            zones[key] = zones.get(key, 0) + 1
    want = set()
    for system, entry_id, text in set(rows(folder, "lore_texts", "system", "entry_id", "text")):
        if text is None:
            continue
        low = text.lower()
        for name, n in zones.items():
            if bounded(low, name, letter_or_digit):
                want.add((system, entry_id, name, n))
    got = catalog.lore_mentions(spark, os.path.join(data_root(), folder)).collect()
    assert len(got) == len(want)
    assert {tuple(r) for r in got} == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_gazetteer_tag(spark, folder):
    names = sorted({n.strip().lower() for (n,) in rows(folder, "zone_catalog", "name") if n.strip()})
    want = {}
    for system, entry_id, text in set(rows(folder, "lore_texts", "system", "entry_id", "text")):
        if text is None:
            continue
        low = text.lower()
        found = [n for n in names if bounded(low, n, word_char)]
        if found:
            key = (system, entry_id)
            want[key] = sorted(set(want.get(key, [])) | set(found))
    got = {(r.system, r.entry_id): list(r.places) for r in catalog.gazetteer_tag(spark, os.path.join(data_root(), folder)).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_recourse_chains(spark, folder):
    edges = dict(rows(folder, "spell_catalog", "spell_id", "recourse_id"))
    want = {}
    for start, nxt in edges.items():
        if nxt is None:
            continue
        path, status = [start], None
        while status is None:
            step = edges.get(path[-1])
            if step is None:
                status = "end"
            elif step not in edges:
                status = "dangling"
            elif step in path:
                status = "cycle"
            elif len(path) - 1 >= 20:
                status = "truncated"
            else:
                path.append(step)
        want[start] = (len(path) - 1, path, status)
    got = {r.spell_id: (r.depth, list(r.path), r.status)
           for r in catalog.recourse_chains(spark, os.path.join(data_root(), folder)).collect()}
    assert got == want
