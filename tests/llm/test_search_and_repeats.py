"""Ranked search, repeated passages and the tree of openings against brute force, on rows made up here."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256
from math import floor, log

import numpy as np
import pytest

from tagflow.llm import prefix_trie, ranked_search, substring_dedup
from tagflow.llm.decontamination import words_of

WORDS = ["ant", "bee", "Cat", "dög", "elk", "fox", "gnu", "hen", "ibis", "jay"]


def test_search_against_scores_of_all_documents(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choices(WORDS, range(10, 0, -1), k=rng.randint(1, 30))) for _ in range(400)]
    texts += [None, "", "... !", texts[3], texts[3], "ANT " * 5000]
    docs = spark.createDataFrame([*enumerate(texts), (None, "ant bee")], "doc_id long, text string").selectExpr("*", "'x' as score", "1 as n")
    items = [(i, " ".join(rng.choices(WORDS, k=rng.randint(1, 6))) + ", cat?") for i in range(12)] + [(20, None), (21, "zebra"), (22, "ant"), (22, "bee"), (None, "fox")]
    found = defaultdict(list)
    for r in ranked_search.search(docs, spark.createDataFrame(items, "item_id long, text string"), 7).collect():
        found[r["item_id"]].append((r["rank"], r["doc_id"], r["score"]))

    bags = [(i, Counter(words_of(t))) for i, t in [*enumerate(texts), (None, "ant bee")]]
    bags = [(i, b) for i, b in bags if b]
    total, holding = sum(b.total() for _, b in bags), Counter(w for _, b in bags for w in b)
    for item in {i for i, _ in items}:
        asked = set().union(*(words_of(t) for i, t in items if i == item))
        scores = []
        for i, bag in bags:
            length = 50 + 50 * bag.total() * len(bags) // total
            score = sum(floor(1000 * log((2 * len(bags) + 2) / (2 * holding[w] + 1))) * (10 ** 9 * bag[w] // (1000 * bag[w] + 20 * length)) for w in asked)
            if score and i is not None:
                scores.append((-score, i))
        assert sorted(found[item]) == [(n, i, -s) for n, (s, i) in enumerate(sorted(scores)[:7], 1)]


def test_search_of_blocks(monkeypatch):
    rng = np.random.default_rng(2)
    for k in (1, 5, 60):
        scores, lists = np.zeros(50, np.int64), []
        for _ in range(6):
            docs = rng.permutation(50)[:rng.integers(0, 50)]
            adds = np.sort(rng.integers(0, 9, len(docs)))[::-1]
            scores[docs] += adds
            lists.append((docs, adds))
        found, best = ranked_search.best_of_block(lists, np.arange(50) * 3, k)
        expected = sorted((-s, i) for i, s in enumerate(scores.tolist()) if s)[:k]
        assert list(zip((-best).tolist(), found.tolist())) == expected


def _repeats(texts: list[str | None], window: int) -> list[tuple[int, int, str]]:
    seen, out = set(), []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for i in range(len(words) - window + 1):
            own = tuple(words[i:i + window])
            gone |= set(range(i, i + window)) if own in seen else set()
            seen.add(own)
        out.append((len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return out


@pytest.mark.parametrize(("window", "common", "shard"), [(20, 50_000, 1_500_000), (9, 3, 500), (3, 2, 50)])
def test_repeated_passages_against_brute_force(spark, monkeypatch, window, common, shard):
    monkeypatch.setattr(substring_dedup, "COMMON", common)
    monkeypatch.setattr(substring_dedup, "SHARD_WORDS", shard)
    monkeypatch.setattr(substring_dedup, "BYTES_AT_ONCE", 300)
    rng = random.Random(window)
    passages = [" ".join(rng.choices(WORDS, k=rng.randint(10, 60))) for _ in range(8)]
    texts = [" \n".join(rng.choice([*passages, *rng.choices(WORDS, k=12)]) for _ in range(rng.randint(0, 9))) for _ in range(120)]
    texts += [None, "", texts[0], "ant " * 700, "ant bee " * 60, "one two three four five six seven eight nine ten " * 3, "x" * 1000 + " " + passages[0], passages[0].replace(" ", "\u2003") + " \x1f ant"]
    order = list(range(len(texts)))
    rng.shuffle(order)
    docs = spark.createDataFrame([(i, texts[i], "x") for i in order], "doc_id long, text string, words string")
    found = {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"]) for r in substring_dedup.drop_repeated_passages(docs.repartition(5), window).collect()}
    assert [found[i] for i in range(len(texts))] == _repeats(texts, window)


def test_repeated_rows_and_missing_ids(spark):
    text = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (None, "new " + text)], "doc_id long, text string")
    found = sorted((r["doc_id"] or 9, r["n_words"], r["n_removed"]) for r in substring_dedup.drop_repeated_passages(docs).collect())
    assert found == [(1, 30, 0), (1, 30, 0), (9, 30, 30), (9, 31, 30)]
    assert substring_dedup.drop_repeated_passages(docs.limit(0)).count() == 0


def _tree(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, ends = defaultdict(set), defaultdict(list)
    for c, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].add(c)
        ends[tuple(turns)].append(c)
    out = set()
    for node, own in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = {n for n in below if len(n) == len(node) + 1}
        leaves = sum(not any(m[:len(n)] == n and len(m) == len(n) + 1 for m in members) for n in below)
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        digest = sha256(",".join(map(str, ends[node])).encode()).hexdigest() if node in ends else None
        out.add((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(children), leaves, saved, digest))
    return out


@pytest.mark.parametrize(("block", "part"), [(1024, 4096), (2, 3)])
def test_conversation_tree_against_brute_force(spark, monkeypatch, block, part):
    monkeypatch.setattr(prefix_trie, "BLOCK", block)
    monkeypatch.setattr(prefix_trie, "IDS_PER_PART", part)
    rng = random.Random(3)
    # Invented turns.
    said = [("user", "hi"), ("assistant", "hé"), ("user", ""), ("", "hi")]
    conversations = {c: rng.choices(said, [4, 2, 1, 1], k=rng.randint(0, 5)) for c in range(60)}
    rows = [(c, n, role or None, text or None) for c, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 0, "user", "lost")], "conv_id long, turn long, role string, text string")
    tree = prefix_trie.conversation_tree(turns, spark.createDataFrame([(c,) for c in conversations], "conv_id long"))
    nodes = tree.nodes.join(prefix_trie.end_digests(tree.ends), prefix_trie.NODE, "left")
    found = [(r["conv_id"], r["depth"], r["parent_conv_id"], r["n_convs"], r["n_children"], r["n_leaves"], r["saved_bytes"], r["ends_sha256"]) for r in nodes.collect()]
    assert set(found) == _tree(conversations) and len(found) == len(set(found))
    assert prefix_trie.conversation_tree(turns.limit(0)).nodes.count() == 0


def test_turn_order_with_nulls_and_ties(spark):
    rows = [(1, 2, "b", "x"), (1, None, "z", "first"), (1, 2, "a", "x"), (1, 2, "a", "x")]
    found = prefix_trie.with_depth(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert sorted((r["depth"], r["role"]) for r in found) == [(1, "z"), (2, "a"), (3, "a"), (4, "b")]
