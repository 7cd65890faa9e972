"""Conversation operators against plain Python. All turns are made up for the tests."""

import hashlib
import random
from itertools import product

from geotally.llm import repair
from geotally.llm.digests import running_sha256
from geotally.llm.prefixes import prefix_trie

TURNS = "conv_id long, turn long, role string, text string"


def expected_trie(conversations):
    """Every node by walking all beginnings."""
    members = {}
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv_id)

    def below(node):
        return [n for n in members if n[:len(node)] == node]

    def children(node):
        return [n for n in members if len(n) == len(node) + 1 and n[:len(node)] == node]

    rows = []
    for node, ids in members.items():
        ends = ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(node))
        rows.append((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children(node)),
                     sum(not children(n) for n in below(node)),
                     sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below(node) if n),
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def made_up(seed, n, texts=4, longest=7):
    rng = random.Random(seed)
    out = {}
    for c in range(n):
        turns = [(rng.choice(["user", "assistant", ""]), f"täxt {rng.randrange(texts)}") for _ in range(rng.randrange(longest))]
        if c and rng.random() < 0.4:
            turns = out[rng.choice(list(out))][:rng.randrange(1, longest)] + turns
        out[c * 3 - 40] = turns
    return out


def turn_rows(conversations):
    return [(c, i, role, text) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]


def test_trie_matches_plain_python(spark):
    for seed, texts in ((1, 2), (2, 50), (3, 100_000)):
        conversations = made_up(seed, 60, texts)
        ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
        rows = spark.createDataFrame(turn_rows(conversations), TURNS)
        for sketch_bytes in (1, 1 << 20):
            # a sketch that is too small screens nothing and changes nothing
            got = prefix_trie(rows, ids, max_sketch_bytes=sketch_bytes)
            assert sorted(map(tuple, got.collect()), key=str) == expected_trie(conversations)


def test_trie_of_odd_rows(spark):
    # nulls, repeated rows, an extra column with a name that the operator uses, no rows
    rows = spark.createDataFrame([(1, None, None, "x"), (1, 0, "user", None), (1, 0, "user", None), (None, 0, "user", "y"),
                                  (2, None, "", "x"), (2, 5, "user", "z" * 1_000_000)], TURNS).selectExpr("*", "'q' as last")
    want = expected_trie({1: [("", "x"), ("user", ""), ("user", "")], 2: [("", "x"), ("user", "z" * 1_000_000)]})
    assert sorted(map(tuple, prefix_trie(rows).collect()), key=str) == want
    assert prefix_trie(rows.limit(0)).count() == 0
    assert [tuple(r)[:5] for r in prefix_trie(rows.limit(0), spark.createDataFrame([(7,), (7,)], "conv_id long")).collect()] == [
        (7, 0, None, 1, 0)]


def cheapest_by_search(symbols):
    """The cheapest edits by trying all, with up to two insertions in a row."""
    best = None

    def may_go_on(roles):
        body = roles[1:] if roles[:1] == "s" else roles
        return body == ("ua" * len(body))[:len(body)]

    ways = {("", ""): 0}  # roles so far, edits so far
    for symbol in [*symbols, None]:
        for _ in range(2):
            for (roles, edits), cost in list(ways.items()):
                for role in "ua":
                    key = roles + role, edits + "I"
                    if may_go_on(key[0]):
                        ways[key] = min(ways.get(key, 99), cost + repair.INSERT)
        if symbol is None:
            break
        after = {}
        for (roles, edits), cost in ways.items():
            options = [("D", "", repair.DELETE)]
            if symbol != repair.GONE:
                extra = repair.TRUNCATED if symbol.isupper() else 0
                options += [("K", symbol.lower(), extra), ("R", "u", 1 + extra), ("R", "a", 1 + extra)]
            for edit, role, price in options:
                key = roles + role, edits + edit
                if may_go_on(key[0]):
                    after[key] = min(after.get(key, 99), cost + price)
        ways = after
    for (roles, edits), cost in ways.items():
        body = roles[1:] if roles[:1] == "s" else roles
        if (not roles or body) and len(body) % 2 == 0:
            best = min(best or (99, ""), (cost, edits))
    return best


def test_edits_are_the_cheapest_and_alphabetically_first():
    for n in range(4):
        for symbols in product("suaoUAS-", repeat=n):
            assert repair.cheapest_edits("".join(symbols)) == cheapest_by_search(symbols), symbols


def test_work_grows_with_the_turns():
    cost, edits = repair.cheapest_edits("ua" * 50_000 + "u")
    assert (cost, edits) == (2, "K" * 100_000 + "D")


def test_repair_reports_faults_and_repairs_turns(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 1, "user", "Hi!"), (1, 4, "assistant", "Hello. \n"),
            (1, 5, "assistant", "And then"), (2, None, None, None), (3, 0, "assistant", "One."), (3, 1, "assistant", "Two."),
            (None, 0, "user", "lost"), (4, 0, "user", "x" * 1_000_000 + ".")]
    turns = spark.createDataFrame(rows, TURNS).selectExpr("*", "'q' as digest")
    audits = repair.audited(turns)
    got = {r["conv_id"]: tuple(r)[1:] for r in audits.collect()}
    assert got == {1: (2, 0, 1, 1, 2, 4, "KKDKD"), 2: (0, 1, 0, 0, 0, 2, "D"), 3: (0, 0, 0, 0, 1, 1, "RK"), 4: (0, 0, 0, 0, 0, 2, "D")}
    fixed = repair.repaired(turns, audits)
    assert sorted(tuple(r) for r in fixed.collect()) == [
        (1, 0, "K", "system", "Be kind."), (1, 1, "K", "user", "Hi!"), (1, 2, "K", "assistant", "Hello. \n"),
        (3, 0, "R", "user", "One."), (3, 1, "K", "assistant", "Two.")]
    assert repair.audited(turns.limit(0)).count() == repair.repaired(turns.limit(0), audits.limit(0)).count() == 0


def test_running_hash_of_groups_across_batches(spark):
    rows = spark.range(25_000).selectExpr("id div 12000 as k", "cast(id as string) as t").coalesce(1)
    want = {k: hashlib.sha256(",".join(str(i) for i in range(k * 12000, min(25_000, k * 12000 + 12000))).encode()).hexdigest()
            for k in range(3)}
    assert {r["k"]: r["sha256"] for r in running_sha256(rows, ["k"], "t", ",").collect()} == want
