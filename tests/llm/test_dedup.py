"""Duplicate removal against brute force."""

import itertools

import numpy as np
import pytest
import xxhash

from meterlens.llm import embeddings, line_dedup, substring_dedup, suffix_dedup
from meterlens.llm.components import connected_components
from meterlens.llm.suffix_sort import suffix_array


def components(nodes, links):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_components_of_a_chain_a_ring_and_pairs(spark):
    links = [(k, k + 1) for k in range(20)] + [(30, 31), (31, 32), (32, 30), (41, 40), (50, 50)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "src long, dst long")).collect()}
    assert got == components({n for link in links for n in link} - {50}, links[:-1])


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_lines_of_many_sites_stay_once(spark):
    rows = [(k, f"own line {k}\n\n shared line\nrare {k % 3}", f"site {k % 12}") for k in range(24)] + [(99, None, None)]
    got = line_dedup.remove_widespread_lines(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    texts = {r.doc_id: r.text for r in got.collect()}
    # 12 sites hold the shared line; each rare line is held by 4
    assert texts.pop(99) is None and texts.pop(0) == rows[0][1]
    assert texts == {k: f"own line {k}\n\nrare {k % 3}" for k in range(1, 24)}


def test_repeated_word_runs_equal_brute_force(odd):
    seen, want = set(), {}
    for row in sorted(odd.select("doc_id", "text").collect()):
        words = (row.text or "").encode().split()
        gone = set()
        for k in range(len(words) - 19):
            run = tuple(words[k : k + 20])
            gone |= set(range(k, k + 20)) if run in seen else set()
            seen.add(run)
        want[row.doc_id] = (" ".join(w.decode() for k, w in enumerate(words) if k not in gone), len(words), len(gone))
    assert {r.doc_id: (r.text, r.n_words, r.n_removed) for r in substring_dedup.remove_repeats(odd).collect()} == want


@pytest.mark.parametrize("most_sorted", [500, 1])
def test_repeated_bytes_equal_brute_force(odd, monkeypatch, most_sorted):
    monkeypatch.setattr(suffix_dedup, "SHARD_TEXTS", most_sorted)  # 1: all by longer anchors
    rows = {r.doc_id: (r.text or "").encode() for r in odd.select("doc_id", "text").collect()}
    counts = {}
    for raw in rows.values():
        for k in range(len(raw) - 399):
            counts[raw[k : k + 400]] = counts.get(raw[k : k + 400], 0) + 1
    for r in suffix_dedup.remove_repeated_bytes(odd).collect():
        raw, gone = rows[r.doc_id], bytearray(len(rows[r.doc_id]))
        for k in range(len(raw) - 399):
            if counts[raw[k : k + 400]] > 1:
                gone[k : k + 400] = b"\1" * 400
        spans = sum(1 for _ in filter(None, bytes(gone).split(b"\0")))
        assert (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) == (
            len(raw), sum(gone), spans, bytes(b for b, g in zip(raw, gone) if not g)
        )


def test_suffixes_are_in_order():
    chosen = np.random.default_rng(5)
    for size in (1, 2, 5, 40, 200):
        for symbols in (1, 2, 5, 5000):
            text = np.append(chosen.integers(1, symbols + 1, size), 0)
            assert suffix_array(text).tolist() == sorted(range(size + 1), key=lambda k: text[k:].tolist())


def test_embedding_links_equal_brute_force(spark):
    chosen = np.random.default_rng(4)
    base = chosen.standard_normal((6, 16))
    rows = [(k, (base[k % 6] + chosen.standard_normal(16) * 0.05).tolist(), k % 2) for k in range(60)]
    rows += [(60, rows[0][1], 0), (61, rows[0][1], None), (62, None, 0), (63, [0.0] * 16, 0), (64, [float("nan")] * 16, 0),
             (65, [None] * 16, 0), (66, [], 0)]
    unit = {k: np.array(v) / np.linalg.norm(v) for k, v, label in rows[:61]}
    label = {k: c for k, _, c in rows}
    links = [(a, b) for a, b in itertools.combinations(unit, 2) if label[a] == label[b] and unit[a] @ unit[b] >= 0.98]
    root = components(label, links)
    got = embeddings.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {r.vec_id: r.component_id for r in got} == root
    assert {r.vec_id: r.n_links for r in got} == {k: sum(k in link for link in links) for k in label}


def test_components_of_a_long_chain_are_a_finished_table(spark):
    """A plan that still joined the mappings of all rounds would broadcast all of them at once."""
    chain = spark.range(300).selectExpr("id AS src", "id + 1 AS dst")
    found = connected_components(chain)
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert {(r.node, r.component) for r in found.collect()} == {(n, 0) for n in range(301)}
