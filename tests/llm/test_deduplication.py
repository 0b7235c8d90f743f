"""Lines, passages and near-duplicates against brute force over small tables."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlens.llm import lines, passages, simhash
from ledgerlens.llm.cuckoo import CuckooFilter
from ledgerlens.llm.fm_index import FmIndex
from tests.llm.helpers import odd_docs, plain_docs


def key_of(line):
    return line.encode().strip(b" \t\n\x0b\x0c\r").lower()


def kept_lines(rows):
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            if i is not None and len(key_of(line).decode()) >= 40:
                holders[key_of(line)].add(i)
    common = {key: max(ids) for key, ids in holders.items() if len(ids) >= 5}
    return Counter((i, "\n".join(x for x in (text or "").split("\n") if i is None or common.get(key_of(x), i) == i)) for i, text in rows)


def test_lines_match_brute_force_and_extra_columns_stay(spark):
    docs = odd_docs(spark)
    out = lines.clean(docs, lines.build(docs), n_lines="n_words")
    assert out.columns == [*docs.columns, "n_words_", "n_dropped"]
    assert Counter((r.doc_id, r.text or "") for r in out.collect()) == kept_lines([(r.doc_id, r.text) for r in docs.collect()])
    assert out.where("n_dropped > 0").count() > 5


def test_added_and_removed_documents_leave_no_trace(spark):
    docs = plain_docs(spark)
    first, rest = docs.where("doc_id % 2 = 0"), docs.where("doc_id % 2 = 1")
    index = lines.add(lines.add(lines.build(first), rest), rest)
    for index, held in ((index, docs), (lines.remove(index, rest), first)):
        found = Counter((r.doc_id, r.text or "") for r in lines.clean(held, index).collect())
        assert found == kept_lines([(r.doc_id, r.text) for r in held.collect()])


def test_cleaning_a_delivery_counts_the_lines_of_all_documents(spark):
    docs = plain_docs(spark)
    delivery = docs.where("doc_id % 3 = 0")
    found = {(r.doc_id, r.text or "") for r in lines.clean(delivery, lines.build(docs)).collect()}
    assert found == {(i, text) for i, text in kept_lines([(r.doc_id, r.text) for r in docs.collect()]) if i % 3 == 0}


@pytest.mark.parametrize("shard_keys", [lines.SHARD_KEYS, 500])
def test_index_grows_far_beyond_its_first_documents(spark, monkeypatch, shard_keys):
    monkeypatch.setattr(lines, "MIN_SHARDS", 1 if shard_keys == 500 else lines.MIN_SHARDS)
    monkeypatch.setattr(lines, "SHARD_KEYS", shard_keys)
    texts = ["\n".join(f"made-up line {i} that stands in all of the documents" for i in range(n)) for n in (70, 4000)]
    first, rest = (spark.createDataFrame([(i, text) for i in ids], "doc_id long, text string") for ids, text in zip((range(5), range(5, 11)), texts, strict=True))
    docs = first.union(rest)
    found = lines.clean(docs, lines.add(lines.build(first), rest))
    assert Counter((r.doc_id, r.text) for r in found.collect()) == kept_lines([(r.doc_id, r.text) for r in docs.collect()])


def test_cuckoo_filter_holds_what_was_added():
    keys = np.random.default_rng(1).integers(-(2**63), 2**63, 40_000)
    held = CuckooFilter.from_bytes(CuckooFilter.of(keys[:20_000]).to_bytes())
    assert held.contains(keys[:20_000]).all() and held.contains(keys[20_000:]).mean() < 0.001
    held.remove(keys[:5_000])
    assert held.contains(keys[5_000:20_000]).all() and held.contains(keys[:5_000]).mean() < 0.01


def kept_words(rows, window):
    seen = Counter()
    split = [(i, (text or "").encode().split()) for i, text in rows]
    for _, words in split:
        seen.update(tuple(words[k : k + window]) for k in range(len(words) - window + 1))
    out = Counter()
    for i, words in split:
        gone = {k + j for k in range(len(words) - window + 1) if seen[tuple(words[k : k + window])] > 1 for j in range(window)}
        out[i, len(words), len(gone), tuple(w for k, w in enumerate(words) if k not in gone)] += 1
    return out


@pytest.mark.parametrize("crowd", [passages.CROWD, 2])
def test_passages_match_brute_force(spark, monkeypatch, crowd):
    monkeypatch.setattr(passages, "CROWD", crowd)
    docs = odd_docs(spark)
    out = passages.remove_repeats(docs)
    assert out.columns == [*docs.columns, "n_words_", "n_removed"]
    found = Counter((r.doc_id, r.n_words_, r.n_removed, tuple((r.text or "").encode().split())) for r in out.collect())
    assert found == kept_words([(r.doc_id, r.text) for r in docs.collect()], passages.WINDOW)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.integers(0, 4), min_size=8, max_size=120), st.integers(2, 8))
def test_index_finds_every_repeated_piece(text, length):
    text = np.array(text)
    starts = np.arange(len(text) - length + 1)
    seen = Counter(tuple(text[s : s + length]) for s in starts)
    assert FmIndex(text, 5, 8).repeated(starts, length).tolist() == [seen[tuple(text[s : s + length])] > 1 for s in starts]


def fingerprint(text):
    words = (text or "").encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("crowd", [simhash.CROWD, 2])
def test_groups_match_brute_force(spark, monkeypatch, crowd):
    monkeypatch.setattr(simhash, "CROWD", crowd)
    docs = plain_docs(spark)
    prints = {r.doc_id: fingerprint(r.text) for r in docs.collect()}
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3)
    found = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash.groups(docs).collect()}
    assert found == {i: (prints[i], group[i]) for i in prints}


def test_one_row_of_each_group_is_kept(spark):
    docs = odd_docs(spark)
    kept = simhash.keep_one(docs)
    assert kept.columns == docs.columns
    firsts = {r.component_id for r in simhash.groups(docs).where("doc_id is not null").collect()}
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == sorted(firsts)


def test_empty_tables(spark):
    docs = odd_docs(spark).limit(0)
    assert lines.clean(docs, lines.build(docs)).isEmpty()
    assert passages.remove_repeats(docs).isEmpty()
    assert simhash.keep_one(docs).isEmpty()
