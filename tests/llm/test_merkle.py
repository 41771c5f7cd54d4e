"""The Merkle tree and its proofs against a plain construction."""

import hashlib

from meterlens.llm import merkle


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def grow(nodes, proofs):
    """The root over ``nodes [(digest, members)]``; each member's siblings are added to its proof."""
    while len(nodes) > 1:
        runs = [nodes[k : k + 3] for k in range(0, len(nodes), 3)]
        for run in runs:
            for k, (_, members) in enumerate(run):
                for m in members:
                    proofs[m].append(("".join(d for d, _ in run[:k]), "".join(d for d, _ in run[k + 1 :])))
        nodes = [(digest(*(d for d, _ in run)), [m for _, ms in run for m in ms]) for run in runs]
    return nodes[0]


def plain(rows):
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaves = {r["doc_id"]: digest(*(field(r[f]) for f in merkle.FIELDS)) for r in rows}
    proofs, subroots = {d: [] for d in leaves}, {}
    order = lambda s: (s is not None, (s or "").encode())
    for source in sorted({r["source"] for r in rows}, key=order):
        subroots[source] = grow([(leaves[d], [d]) for d in sorted(r["doc_id"] for r in rows if r["source"] == source)], proofs)
    root = grow(list(subroots.values()), proofs)[0]
    return {
        r["doc_id"]: (leaves[r["doc_id"]], subroots[r["source"]][0], root, "".join(f"{a}>{b}/" for a, b in proofs[r["doc_id"]]))
        for r in rows
    }


def rows(n, sources):
    """Made-up rows, a good part of them in the first source."""
    return [
        {"doc_id": 7 * k % 1009, "source": sources[0 if k % 3 else k % len(sources)], "lang": None if k % 4 == 0 else "é",
         "n_chars": k, "text": None if k % 9 == 0 else "" if k % 9 == 1 else f"line {k}\nend", "path": "x", "leaf": 1}
        for k in range(n)
    ]


SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, path string, leaf int"


def test_manifest_equals_plain_construction(spark):
    sources = ["a", None, "", "é", "z", "ab", "A", "b", "c", "d", "e", "-", "="]
    for n, names in ((200, sources), (1, sources), (30, ["only"]), (13, sources)):
        given = rows(n, names)
        got = merkle.manifest(spark.createDataFrame(given, SCHEMA).repartition(3)).collect()
        assert {r.doc_id: tuple(r)[1:] for r in got} == plain(given) and len(got) == n


def test_audit_finds_changed_and_missing_documents(spark):
    given = rows(100, ["a", "b", None])
    docs = spark.createDataFrame(given, SCHEMA)
    back = [{**r, "text": (r["text"] or "").replace("\n", "")} if r["doc_id"] % 2 else r for r in given if r["doc_id"] != 14]
    got = {r.doc_id: r for r in merkle.audit(docs, spark.createDataFrame(back, SCHEMA)).collect()}
    kept = {r["doc_id"]: r for r in back}
    for doc_id, (leaf, subroot, root, path) in plain(given).items():
        r = got[doc_id]
        assert (r.leaf, r.subroot, r.root, r.proof_sha256) == (leaf, subroot, root, digest(path.replace(">", "").replace("/", "")))
        assert r.verified == (doc_id != 14 and kept[doc_id] in given) == (r.folded_root == root)


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([*rows(5, ["a", "b"]), *rows(5, ["a", "b"])], SCHEMA)
    got = merkle.audit(docs, docs).collect()
    assert len(got) == 10 and all(r.verified for r in got)
    assert merkle.audit(docs.limit(0), docs).count() == 0
