"""Conversation repair, the trie of openings and url verdicts against plain readings of their rules.

All turns, texts and urls are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tillsight.llm import host_trust, ordered, prefix_trie, turn_grammar, turn_repair

TURNS = "conv_id long, turn long, role string, text string, cost string"
AFTER = {"": "u", "s": "u", "a": "u", "u": "a"}
NAMES = {"u": "user", "a": "assistant"}


def all_repairs(turns, slack=7):
    """The cheapest of all edits of (role, text, fault) turns: cost, letters, repaired turns."""
    found = {("", 0, "", ())}
    for role, text, fault in turns:
        nxt = set()
        for state, cost, audit, out in found:
            for _ in range(3):
                nxt.add((state, cost + 3, audit + "D", out))
                if fault not in ("blank", "duplicate"):
                    cut = fault == "truncated"
                    new = AFTER[state]
                    nxt.add((new, cost + 2 + cut, audit + "R", (*out, (NAMES[new], text))))
                    first = (role or "")[:1]
                    if first and (first == AFTER[state] or (first == "s" and state == "")):
                        nxt.add((first, cost + cut, audit + "K", (*out, (role, text))))
                state, cost, audit = AFTER[state], cost + 2, audit + "I"
                out = (*out, (NAMES[state], ""))
        least = min(cost for _, cost, _, _ in nxt)
        found = {f for f in nxt if f[1] <= least + slack}
    ends = []
    for state, cost, audit, out in found:
        while state in ("s", "u"):
            state, cost, audit = AFTER[state], cost + 2, audit + "I"
            out = (*out, (NAMES[state], ""))
        ends.append((cost, audit, out))
    return min(ends)


def with_faults(turns):
    """Turns as (turn, role, text) in order, each with its first fault."""
    seen, out = set(), []
    for _, role, text in sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] or "",
                                                      t[2] or "")):
        visible = (text or "").split()
        fault = ("blank" if not visible else "duplicate" if (role, text) in seen
                 else "truncated" if visible[-1][-1] not in ".!?" else None)
        seen.add((role, text))
        out.append((role, text, fault))
    return out


def chats(seed, n, longest):
    rng = random.Random(seed)
    texts = ["Hello there.", "How so?", "It goes on and", " ", None, "", "Fine!\n", "É à ü."]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None]
    return {c: [(rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(texts))
                for _ in range(rng.randint(1, longest))] for c in range(n)}


def table(spark, given):
    rows = [(c, *turn, "x") for c, turns in given.items() for turn in turns]
    return spark.createDataFrame(rows, TURNS).repartition(3)


def test_repairs_are_the_cheapest_of_all(spark):
    given = chats(1, 60, 6)
    report, turns = turn_repair.repair_conversations(table(spark, given))
    reports = {r["conv_id"]: r for r in report.collect()}
    repaired = defaultdict(list)
    for r in turns.collect():
        repaired[r["conv_id"]].append((r["role"], r["text"]))
    assert len(reports) == len(given)
    for c, chat in given.items():
        faults = with_faults(chat)
        cost, audit, out = all_repairs(faults)
        row = reports[c]
        assert (row["cost"], row["audit"], repaired[c]) == (cost, audit, list(out))
        counts = Counter(fault for *_, fault in faults)
        assert all(row[f] == counts[f] for f in ("blank", "duplicate", "truncated"))
        numbers = {t for t, *_ in chat if t is not None}
        assert row["gaps"] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        pairs = zip(faults, faults[1:])
        assert row["illegal"] == sum(
            (a[0] or "")[:1] + (b[0] or "")[:1] not in ("su", "ua", "au") for a, b in pairs)


@pytest.mark.parametrize("block", [2, 5])
def test_blocks_do_not_change_a_repair(spark, block):
    faults = turn_repair.turn_faults(table(spark, chats(2, 30, 25)))
    whole, _ = turn_repair.plan_repairs(faults)
    parts, _ = turn_repair.plan_repairs(faults, block)
    assert sorted(whole.collect()) == sorted(parts.collect())


def test_rules_are_shared_between_sequences():
    grammar = turn_grammar.Grammar()
    rules = grammar.compress(["uaua" * 64, "uaua" * 64 + "u", "s" + "uaua" * 64])
    assert len(grammar.cost) < len(turn_grammar.TURNS) + 20
    assert grammar.audit(int(rules[0]), turn_grammar.EMPTY, turn_grammar.ASSISTANT) == "K" * 256


def test_conversation_tables_without_rows(spark):
    none = spark.createDataFrame([], TURNS)
    report, turns = turn_repair.repair_conversations(none)
    nodes, ends = prefix_trie.prefix_trie(none)
    assert [t.count() for t in (report, turns, nodes, ends)] == [0, 0, 0, 0]


def test_digests_of_joined_texts(spark):
    rows = spark.createDataFrame([(1, 2, "b"), (1, 1, "a"), (2, 1, None), (1, 3, "c")],
                                 "key long, place long, value string")
    got = ordered.joined_digests(rows.repartition("key").sortWithinPartitions("key", "place"),
                                 "key", "value", ", ")
    want = {1: "a, b, c", 2: ""}
    assert dict(got.collect()) == {k: hashlib.sha256(v.encode()).hexdigest()
                                   for k, v in want.items()}


def test_queue_returns_all_items_in_order_from_disk():
    rng = random.Random(3)
    queue, items = prefix_trie.SpillingQueue(10), [(rng.randint(0, 500), n) for n in range(1000)]
    for item in items:
        queue.push(item)
    low = list(queue.pop_up_to((250, 2000)))
    assert low == sorted(i for i in items if i[0] <= 250)
    assert list(queue.pop_up_to((999,))) == sorted(i for i in items if i[0] > 250)


@pytest.mark.parametrize("queue_items", [2, 1000])
def test_trie_of_openings(spark, queue_items):
    given = {c: [(t, r, x) for t, (_, r, x) in enumerate(turns)]
             for c, turns in chats(4, 80, 3).items()}
    given[80] = given[3]
    lone = spark.createDataFrame([(500,), (80,)], "conv_id long")
    nodes, ends = prefix_trie.prefix_trie(table(spark, given), lone, queue_items)

    members, paths = defaultdict(list), {500: ()}
    paths |= {c: tuple((r or "", x or "") for _, r, x in turns) for c, turns in given.items()}
    for c, path in paths.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].append(c)
    want = {}
    for path, here in members.items():
        below = [p for p in members if p[:len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(q[:-1] == p for q in members if q)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p)
        want[min(here), len(path)] = (min(members[path[:-1]]) if path else None, len(here),
                                      len(children), len(leaves), saved)
    rows = nodes.collect()
    assert len(rows) == len(want)
    assert {(r["conv_id"], r["depth"]): tuple(r)[3:] for r in rows} == want
    last = {r["key"]: r for r in rows}
    assert {r["conv_id"]: last[r["key"]]["depth"] for r in ends.collect()} == {
        c: len(path) for c, path in paths.items()}


# ------------------------------------------------------------------- url verdicts

RULES = [("bad.test", "", "block"), ("good.test", "/", "allow"), ("good.test", "/ads/", "block")]


def test_longest_rule_decides_and_links_settle_the_rest(spark):
    def links(*hosts):
        return "".join(f'<A HREF="https://{h}/x">x</a> <a href=/here>y</a>' for h in hosts)

    pages = spark.createDataFrame([
        (1, "http://WWW.Good.test/a?b", links("friend.test")), (2, "http://good.test/ads/1", None),
        (3, "http://good.test", ""), (4, "https://x.bad.test", None),
        (5, "http://farm.test/", links("x.bad.test", "X.BAD.test")), (6, "http://friend.test/#a", ""),
        (7, None, None), (8, "no host", "<a href='//farm.test'>"), (8, "no host", ""),
        (9, "http://notbad.test/" + "a" * 50_000, "")],
        "page_id long, url string, html string").withColumn("host", F.lit("clash"))
    rows = host_trust.judge_urls(pages, RULES, min_distrust=0.3).collect()
    got = {r["page_id"]: (r["host"], r["path"][:6], r["rule"], r["verdict"]) for r in rows}
    assert len(rows) == 10
    assert got == {
        1: ("www.good.test", "/a", "good.test/", "allow"),
        2: ("good.test", "/ads/1", "good.test/ads/", "block"),
        3: ("good.test", "", None, "block"),  # half of its host's pages are blocked
        4: ("x.bad.test", "", "bad.test", "block"),
        5: ("farm.test", "/", None, "block"),
        6: ("friend.test", "/", None, "allow"),
        7: ("", "", None, "allow"), 8: ("", "", None, "allow"),
        9: ("notbad.test", "/aaaaa", None, "allow")}
    assert host_trust.judge_urls(pages.limit(0), RULES).count() == 0


def test_trust_follows_links_and_distrust_goes_against_them(spark):
    hosts = spark.createDataFrame(
        [("seed", 4, 4, 0), ("near", 1, 0, 0), ("far", 1, 0, 0), ("lone", 1, 0, 0), ("bad", 1, 0, 1)],
        "host string, pages long, allowed long, blocked long")
    links = spark.createDataFrame([("seed", "near", 3), ("near", "far", 1), ("far", "bad", 1)],
                                  "source string, target string, n long")
    scores = {r["host"]: r for r in host_trust.host_scores(hosts, links).collect()}
    assert 1 == scores["seed"]["trust"] > scores["near"]["trust"] > scores["far"]["trust"] > 0
    assert 1 == scores["bad"]["distrust"] > scores["far"]["distrust"] > scores["near"]["distrust"] > 0
    assert scores["lone"]["trust"] == scores["lone"]["distrust"] == 0
