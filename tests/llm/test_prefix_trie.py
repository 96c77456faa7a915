"""The conversation trie against plain Python on made-up chats."""

import hashlib
import random
import re

from martlet.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, node string"
COLUMNS = ["depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def expected(rows, ids=()):
    convs = {i: [] for i in ids}
    for conv, turn, role, text, _ in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        convs.setdefault(conv, []).append((role or "", text or ""))
    members = {}
    for conv, turns in convs.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    found = []
    for node, own in members.items():
        children = [n for n in members if len(n) == len(node) + 1 and n[:-1] == node]
        subtree = [n for n in members if n[: len(node)] == node]
        saved = sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in subtree if n)
        leaves = sum(not any(len(m) == len(n) + 1 and m[:-1] == n for m in subtree) for n in subtree)
        ends = ",".join(str(c) for c in sorted(own) if len(convs[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        found.append((len(node), min(own), parent, len(own), len(children), leaves, saved, digest))
    return sorted(found, key=str)


def result(df):
    return sorted((tuple(r) for r in df.select(COLUMNS).collect()), key=str)


def test_random_chats_equal_brute_force(spark):
    """Few different turns, so that chats share beginnings of all lengths; some are copies, some very long."""
    rng = random.Random(13)
    chats = []
    for _ in range(90):
        chat = [rng.choice([("user", "hi  there"), ("user", "a b c"), ("bot", ""), ("bot", "x\ty")]) for _ in range(rng.choice([1, 2, 5, 9]))]
        chats.append(rng.choice(chats)[: rng.randint(1, 40)] + chat if chats and rng.random() < 0.6 else chat)
    chats += [chats[3]] * 30 + [chats[7] * 6] * 2
    rows = [(i, t, *turn, "x") for i, chat in enumerate(chats) for t, turn in enumerate(chat)]
    ids = [*range(len(chats)), 500, 501]
    got = prefix_trie(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(i,) for i in ids], "conv_id long"))
    assert result(got) == expected(rows, ids)


def test_odd_rows(spark):
    """Nulls in any column but the id, repeated rows, and ties between turns."""
    rows = [
        (1, None, "user", "a", None), (1, 0, None, None, None), (1, 0, None, None, None), (2, None, "user", "a", None),
        (2, 0, "", "", None), (3, 5, "user", "b", None), (3, 5, "bot", "a", None), (-4, 1, "user", "word " * 50_000, None),
    ]
    assert result(prefix_trie(spark.createDataFrame(rows, SCHEMA))) == expected(rows)


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
