"""The mirror plan against a plain-Python version computed from the same
crawl manifest, probes, state and inventory."""

import re

import pytest

from lodestat.plans import mirror
from lodestat.sources.tables import read_table


def _py_plan(manifest, probes, state, stored):
    roots = {}
    for r in manifest:
        roots.setdefault(r.root, True)
        if r.error is not None:
            roots[r.root] = False
    ok_roots = {k for k, v in roots.items() if v}

    def prefix(root):
        host = re.match(r"^[^:/?#]+://([^:/?#.]*)", root).group(1)
        seg = [s for s in root.split("://", 1)[1].split("/")[1:] if s][-1]
        return f"mirror/{host}/{seg}/"

    keys = {r.url: (r.root, prefix(r.root) + r.rel_path.replace("\\", "/"))
            for r in manifest if r.url is not None and r.root in ok_roots}
    latest = {}
    for p in probes:
        if p.url not in latest or (p.probed_at, p.probe_id) > (latest[p.url].probed_at, latest[p.url].probe_id):
            latest[p.url] = p
    st = {s.url: s for s in state}
    changes = {}
    for url, (root, key) in keys.items():
        p = latest.get(url)
        ok = p is not None and p.head_status == 200 and p.error is None
        token = (p.last_modified or "") if ok else None
        if not ok:
            action = "error"
        elif url not in st:
            action = "insert"
        elif st[url].last_modified != token:
            action = "update"
        else:
            action = "skip"
        changes[url] = (key, token, st[url].last_modified if url in st else None, action)
    live = {k for _, k in keys.values()}
    listed = {(r.root, r.url) for r in manifest if r.url is not None}
    orphans = {}
    for s in state:
        m = re.match(r"^([^:/?#]+://[^/?#]*/pub/(ts|archive)/)", s.url)
        if m and m.group(1) in ok_roots and (m.group(1), s.url) not in listed:
            orphans[s.url] = (s.object_key, s.object_key in live)
    copied = {u: c for u, c in changes.items() if c[3] in ("insert", "update")
              and latest[u].get_status == 200}
    nxt = {u: (s.object_key, s.last_modified) for u, s in st.items() if u not in orphans}
    nxt.update({u: (c[0], c[1]) for u, c in copied.items()})
    summary = {}
    for u, c in changes.items():
        failed = c[3] == "error" or (c[3] in ("insert", "update") and latest[u].get_status != 200)
        n, f = summary.get(c[3], (0, 0))
        summary[c[3]] = (n + 1, f + int(failed))
    if orphans:
        summary["delete"] = (len(orphans), 0)
    prefixes = {prefix(r): r for r in ok_roots}
    purge = {o.object_key for o in stored if any(o.object_key.startswith(p) for p in prefixes)
             and o.object_key not in live}
    sizes = {o.object_key: o.size for o in stored}
    unversioned = {u: (c[0], u in st, c[3]) for u, c in changes.items() if c[1] == "" and c[3] != "error"}
    size_check = {}
    for u, c in changes.items():
        if c[3] != "skip":
            continue
        remote = latest[u].content_length
        if c[0] not in sizes:
            size_check[u] = "missing"
        elif remote is not None and sizes[c[0]] is not None and remote != sizes[c[0]]:
            size_check[u] = "size"
    return dict(changes=changes, orphans=orphans, next=nxt, summary=summary, purge=purge,
                unversioned=unversioned, size_check=size_check)


@pytest.fixture(scope="module")
def planned(spark, table_dir):
    plan = mirror._plan(spark, table_dir, with_store=True)
    expected = _py_plan(plan.manifest.collect(), read_table(spark, table_dir, "file_probes").collect(),
                        read_table(spark, table_dir, "sync_state").collect(),
                        read_table(spark, table_dir, "stored_objects").collect())
    return plan, expected


def test_changes(planned):
    plan, exp = planned
    got = {r.url: (r.object_key, r.last_modified, r.state_last_modified, r.action) for r in plan.changes.collect()}
    assert got == exp["changes"]


def test_orphans(planned):
    plan, exp = planned
    assert {r.url: (r.object_key, r.live_key) for r in plan.orphans.collect()} == exp["orphans"]


def test_next_state(planned):
    plan, exp = planned
    got = plan.next_state().collect()
    assert len(got) == len(exp["next"])
    assert {r.url: (r.object_key, r.last_modified) for r in got} == exp["next"]


def test_summary_and_purge(planned):
    plan, exp = planned
    assert {r.action: (r.n, r.n_failed) for r in plan.summary().collect()} == exp["summary"]
    assert {r.object_key for r in plan.purge().collect()} == exp["purge"]


def test_unversioned_and_size_check(planned):
    plan, exp = planned
    got = {r.url: (r.object_key, r.mirrored, r.action)
           for r in mirror.unversioned_files(plan.changes, plan.probes, plan.state).collect()}
    assert got == exp["unversioned"]
    got = {r.url: r.problem for r in mirror.mirror_size_check(plan.changes, plan.probes, plan.stored).collect()}
    assert got == exp["size_check"]


def test_outcomes_cover_every_moved_file(planned):
    plan, exp = planned
    out = {r.url: (r.action, r.error, r.kept_object, r.last_modified) for r in plan.outcomes().collect()}
    moved = {u for u, c in exp["changes"].items() if c[3] != "skip"} | set(exp["orphans"])
    assert set(out) == moved
    for u, (obj, live) in exp["orphans"].items():
        assert out[u][0] == "delete" and out[u][2] == live
    probed = {u for u in exp["changes"]} & set(plan.probes.select("url").toPandas()["url"])
    for u, c in exp["changes"].items():
        if c[3] == "error" and u not in probed:
            assert out[u][1] == "no probe"
