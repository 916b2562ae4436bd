"""Manifests, byte-level BPE and conversation repair against plain versions, on
small tables with nulls, repeats and extra columns.  All texts and chat turns
are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tablesmith.llm import byte_pairs, conversations, merkle


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root and the path of every leaf."""
    paths, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(a, min(a + 16, len(nodes))) for a in range(0, len(nodes), 16)]
        for run in runs:
            for at in run:
                step = "".join(nodes[run[0] : at]), "".join(nodes[at + 1 : run[-1] + 1])
                for leaf in below[at]:
                    paths[leaf].append(step)
        nodes, below = [digest(*(nodes[i] for i in run)) for run in runs], [[x for i in run for x in below[i]] for run in runs]
    return nodes[0], paths


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 17, None: 16, "b": 1}, {"é": 300, "b": 33, "": 2, None: 5}, {f"s{i:02}": 1 for i in range(40)}])
def test_manifest_matches_a_plain_tree(spark, sizes):
    rows = [(i if i else None, group, f"text {i % 7}") for group, n in sizes.items() for i in range(n)]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame(rows, "id long, source string, path string")
    got = merkle.build_manifest(table, F.col("source"), F.col("id"), merkle.record_digest("id", "path"))
    text = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = {g: sorted(((r[0] or 0, digest(text(r[0]), text(r[2]))) for r in rows if r[1] == g)) for g in sizes}
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plain_tree([leaf for _, leaf in groups[g]]) for g in order}
    root, tops = plain_tree([trees[g][0] for g in order])
    expected = {(g, i): (leaf, trees[g][0], root, path + top) for g, top in zip(order, tops) for (i, leaf), path in zip(groups[g], trees[g][1])}
    folded = merkle.fold(F.col("leaf"), F.col("path")).alias("folded")
    for r in got.select("*", folded).collect():
        assert (r["leaf"], r["subroot"], r["root"], [tuple(s) for s in r["path"]]) == expected[r["source"], r["id"] or 0]
        assert r["folded"] == root
    assert merkle.build_manifest(table.limit(0), F.col("source"), F.col("id"), merkle.record_digest("id")).count() == 0


def plain_repair(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """The cheapest edits of (role, fault) turns, by listing the best few for
    every state."""
    few = lambda states: {k: set(heapq.nsmallest(40, v)) for k, v in states.items()}

    def put_in(states):
        out, front = {k: set(v) for k, v in states.items()}, states
        for _ in range(2):
            new = defaultdict(set)
            for (i, _), j in conversations.MOVES.items():
                if _ != "s":
                    new[j] |= {(c + 3, e + "I") for c, e in front.get(i, ())}
            for k, v in new.items():
                out.setdefault(k, set()).update(v)
            front = new
        return few(out)

    states = {0: {(0, "")}}
    for role, fault in turns:
        new = defaultdict(set)
        for i, ways in put_in(states).items():
            new[i] |= {(c + 4, e + "D") for c, e in ways}
            if fault in ("", "truncated"):
                more = 3 if fault else 0
                for (a, to), j in conversations.MOVES.items():
                    if a == i and to == role:
                        new[j] |= {(c + more, e + "K") for c, e in ways}
                    if a == i and to != "s":
                        new[j] |= {(c + more + 3, e + "R") for c, e in ways}
        states = new
    last = put_in(states)
    return min(way for end in (0, 3) for way in last.get(end, ()))


def test_cheapest_edits_match_a_plain_search():
    rng = random.Random(2)
    turns = [[(rng.choice("suua?a"), rng.choice(("", "", "", "blank", "duplicate", "truncated"))) for _ in range(rng.randrange(1, 14))] for _ in range(400)]
    spelled = ["".join(conversations.symbol("sua?".index(r), conversations.FAULTS.index(f)) for r, f in t) for t in turns]
    for t, (counts, cost, edits) in zip(turns, conversations.solve(spelled)):
        assert (cost, edits) == plain_repair(t)
        assert counts[:3] == tuple(sum(f == k for _, f in t) for k in ("blank", "duplicate", "truncated"))
        assert counts[3] == sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(t, t[1:]))


def test_long_conversations_are_solved_in_parts():
    text = "".join(conversations.symbol(r, 0) for r in (1, 2)) * 50_000 + conversations.symbol(1, 0)
    ((_, cost, edits),) = conversations.solve([text])
    assert (cost, edits) == (3, "K" * 100_001 + "I")


def test_conversations_are_repaired(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 4, "user", "Hello?"), (1, 5, "assistant", "Yes!"),
        (2, None, "user", "One."), (2, 1, "user", "Two."), (2, 1, "user", "Two."), (2, 2, None, None),
        (None, 3, "tool", "42."), (None, 4, "assistant", "It is 42. "), (3, 1, "user", " \n"),
    ]
    table = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, place string")
    report, turns = conversations.repair(table)
    assert {r[0]: tuple(r)[1:] for r in report.collect()} == {1: (2, 0, 1, 0, 1, 4, "KKDK"), 2: (0, 1, 1, 0, 3, 11, "KRDD"), None: (0, 0, 0, 0, 1, 3, "RK"), 3: (0, 1, 0, 0, 0, 4, "D")}
    texts = {1: "system:Be kind.\nuser:Hello?\nassistant:Yes!", 2: "user:One.\nassistant:Two.", None: "user:42.\nassistant:It is 42. "}
    assert {r[0]: r[1] for r in conversations.digest_turns(turns).collect()} == {k: digest(t) for k, t in texts.items()}
    report, turns = conversations.repair(table.limit(0))
    assert report.count() == turns.count() == 0


def test_tokens_equal_the_library_and_decode_to_the_text(spark):
    import tiktoken

    ranks = byte_pairs.read_ranks()
    library = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT.pattern, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(3)
    texts = [None, "", " ", "it's 12²³ ½ x", "a\x00b\x1c \x85\xa0 z\n\n  y", "naïve Straße 日本語の文 🙂🙂", "a" * 3000, "".join(rng.choice("etaoinshr") for _ in range(900)), "<|endoftext|>", " ".join("".join(rng.choice("thersing") for _ in range(rng.randrange(1, 15))) for _ in range(3000))]
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, "again and again", "x")] * 2, "doc_id long, text string, ids string")
    vocabulary = byte_pairs.Vocabulary(ranks)
    # Small blocks and a short list of known words, so that every step has work to do.
    got = byte_pairs.encode_documents(table, vocabulary, known_words=50, block_words=1000).collect()
    assert len(got) == len(texts) + 2
    for r in got:
        text = "again and again" if r["doc_id"] is None else texts[r["doc_id"]] or ""
        assert r["ids"] == ",".join(map(str, library.encode_ordinary(text))) and bytes(r["decoded"]).decode() == text
    assert byte_pairs.encode_documents(table.limit(0), vocabulary).count() == 0
