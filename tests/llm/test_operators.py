"""Each corpus operator against a plain reading of its rules, on small made-up rows."""

from __future__ import annotations

import random
import re
import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillsight.llm import (
    contamination,
    digest_index,
    licenses,
    line_dedup,
    packing,
    passages,
    personal_data,
    quality,
    simhash,
    toxicity,
)
from tillsight.llm.components import connected_components

VOCABULARY = [f"word{i}" for i in range(400)]


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(VOCABULARY) for _ in range(n))


def documents(spark, rows):
    """Documents with an extra column and others named like those that operators make."""
    return spark.createDataFrame(
        [(i, t, "x", 1.5) for i, t in rows], "doc_id long, text string, key string, score double")


ODD = [(1, None), (2, ""), (3, "   \n\n "), (4, "One"), (5, "one"), (5, "one"), (None, "one two"),
       (6, "É " * 3000), (7, "a" * 50_000)]


def index_name() -> str:
    return f"digests_{uuid.uuid4().hex[:12]}"


# ------------------------------------------------------------ decontamination

def test_contaminated_words_and_items(spark):
    rng = random.Random(1)
    item = prose(rng, 14)
    docs = documents(spark, [(10, f"{prose(rng, 5)} {item.upper()}! {prose(rng, 5)}"),
                             (11, prose(rng, 40)), (12, "short item here, short item"), *ODD])
    bench = spark.createDataFrame([(7, item), (8, item), (9, "Short item"), (1, None), (2, "")],
                                  "item_id long, text string")
    rows = {r["doc_id"]: r for r in contamination.find_contamination(docs, bench).collect()}
    assert (rows[10]["n_words"], rows[10]["n_hit"], rows[10]["items"]) == (24, 14, ["7", "8"])
    assert rows[11]["n_hit"] == 0 and rows[11]["items"] == []
    assert (rows[12]["n_hit"], rows[12]["items"]) == (4, ["9"])
    assert rows[1]["n_words"] == rows[2]["n_words"] == 0
    assert len(rows) == len({i for i, _ in ODD}) + 3

    clean = contamination.decontaminate(docs, bench)
    assert clean.columns == docs.columns
    assert clean.count() == docs.count() - 2
    cut = contamination.decontaminate(docs, bench, remove="spans")
    texts = {r["doc_id"]: r["text"] for r in cut.collect()}
    assert texts[12] == "here, " and texts[4] == "One" and len(texts[10].split()) == 10
    assert contamination.find_contamination(docs, bench.limit(0)).filter("n_hit > 0").count() == 0
    assert contamination.find_contamination(docs.limit(0), bench).count() == 0


# -------------------------------------------------------------- personal data

def test_fixed_formats_match_plain_patterns():
    plain = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    rng = random.Random(2)
    for _ in range(3000):
        # Deliberately random characters that make up near-addresses.
        text = "".join(rng.choice("a1.@-+_% (5") for _ in range(40))
        got = personal_data.fixed_spans(text)
        want = [(*m.span(), k) for k, p in plain.items() for m in re.finditer(p, text)
                if (k != "ip" or all(int(x) <= 255 for x in m[0].split(".")))
                and (k != "phone" or 10 <= sum(c.isdigit() for c in m[0]) <= 15)]
        assert [s for s in got if s[2] != "card"] == sorted(
            want, key=lambda s: (s[0], personal_data.FORMATS.index(s[2])))


def test_votes_settle_likely_personal_data(spark):
    # Invented credentials, numbers and names.
    docs = documents(spark, [
        *((i, f"the password=ab{i}cdef0123456789abcd and card 4111 1111 1111 1111") for i in range(30)),
        *((100 + i, f"invoice total 12 345 {600 + i} for version") for i in range(30)), *ODD])
    rows = {r["doc_id"]: r for r in personal_data.find_personal_data(docs).collect()}
    assert [s["kind"] for s in rows[3]["fixed"]] == [] and len(rows[10]["fixed"]) == 1
    assert [s["kind"] for s in rows[10]["likely"]] == ["credential"]
    assert rows[110]["likely"] == []
    assert personal_data.find_personal_data(docs.limit(0)).count() == 0


def test_candidates_are_whole_and_names_need_no_title():
    # Invented credentials and names.
    key = "k9" * 152
    text = f"token {key} for Mrs. Anne-Marie O'Connor Featherstonehaughington, then Maria Núñez left"
    found = {text[s:e]: kind for s, e, kind, _ in personal_data.likely_spans(text, [])}
    assert found == {key: "credential", "Anne-Marie O'Connor Featherstonehaughington": "person",
                     "Maria Núñez": "person"}
    assert not list(personal_data.likely_spans("Maria went home. The Mary of old", []))


# ------------------------------------------------------------------- packing

def test_packing_is_a_round_trip(spark):
    from tokenizers import Tokenizer

    rng = random.Random(3)
    rows = [(i, prose(rng, rng.randint(0, 900))) for i in range(200)] + [
        (1000, None), (1001, ""), (1002, "ß∂ 12 's  \n\n x" * 50)]
    pieces = packing.pack_documents(documents(spark, rows)).collect()
    ids, filled = {}, {}
    for p in sorted(pieces, key=lambda p: (p["doc_id"], p["start"])):
        part = np.frombuffer(p["ids"], "<u4").tolist()
        assert p["start"] == len(ids.setdefault(p["doc_id"], []))
        ids[p["doc_id"]] += part
        filled.setdefault(p["sequence_id"], []).append((p["offset"], len(part)))
    reader = Tokenizer.from_file(packing.default_tokenizer())
    for i, text in rows:
        assert ids[i] == [*reader.encode(text or "", add_special_tokens=False).ids, 0]
    for parts in filled.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= packing.SEQUENCE_TOKENS
    assert packing.pack_documents(documents(spark, []).limit(0)).count() == 0


def test_best_fit_takes_the_tightest_open_sequence():
    rng = random.Random(4)
    for _ in range(50):
        sizes = [rng.randint(1, 40) for _ in range(60)]
        room: list[int] = []
        for size in sorted(sizes, reverse=True):
            fits = [r for r in room if r >= size]
            if fits:
                room.remove(min(fits))
                room.append(min(fits) - size)
            else:
                room.append(40 - size)
        got = packing.best_fit(sizes, 40)
        assert sorted(i for s in got for i in s) == list(range(60))
        assert sorted(40 - sum(sizes[i] for i in s) for s in got) == sorted(room)


# --------------------------------------------------------------- classifiers

def test_quality_learns_to_tell_repeated_text(spark):
    rng = random.Random(5)
    rows = [(i, prose(rng, 120) if i % 2 else f"{rng.choice(VOCABULARY)} " * 120) for i in range(240)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(160)] + [(200, None), (None, 1)],
                                   "doc_id long, quality int")
    docs = documents(spark, rows + ODD)
    net = quality.fit_quality(docs, labels)
    scored = quality.score_quality(docs, net, score_col="good").collect()
    held_out = [(r["good"] >= 0.5) == r["doc_id"] % 2 for r in scored if 160 <= (r["doc_id"] or 0)]
    assert np.mean(held_out) > 0.95
    assert len(scored) == len(rows + ODD) and all(0 <= r["good"] <= 1 for r in scored)
    blank = quality.fit_quality(docs, labels.limit(0))
    assert quality.score_quality(docs, blank, score_col="good").agg(F.max("good")).first()[0] == 0.5


def test_toxicity_learns_words_and_reads_disguises(spark):
    rng = random.Random(6)
    rows = [(i, prose(rng, 60) + (" grumbold" * 3 if i % 2 else "")) for i in range(400)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)], "doc_id long, toxic int")
    docs = documents(spark, rows + ODD)
    model = toxicity.fit_toxicity(docs, labels)
    scored = toxicity.score_toxicity(docs, model, score_col="bad").collect()
    assert np.mean([(r["bad"] >= 0.3) == r["doc_id"] % 2 for r in scored if (r["doc_id"] or 0) >= 300]) > 0.95
    plain = toxicity.ToxicityModel()
    bad, disguised, harmless, none = plain.score(
        ["you idiot", "you 1d1оt", "put it in the trash can", None])
    assert bad == disguised > harmless == pytest.approx(none, abs=0.01)
    assert toxicity.fit_toxicity(docs, labels.limit(0)).lexicon == plain.lexicon


# --------------------------------------------------------------- duplicates

def test_digest_index_keeps_one_row_per_text_across_batches(spark):
    name = index_name()
    first = documents(spark, [(1, "Same"), (2, "same"), (3, "other"), (4, None), (5, "")])
    rows = {r["doc_id"]: r for r in digest_index.find_duplicates(first, name).collect()}
    assert [rows[i]["keep_id"] for i in range(1, 6)] == [2, 2, 3, 5, 5]
    assert [rows[i]["kept"] for i in range(1, 6)] == [False, True, True, False, True]
    assert rows[1]["group_size"] == 2
    second = documents(spark, [(6, "SAME"), (7, "new"), (7, "new"), (None, "No id")])
    kept = digest_index.drop_duplicates(second, name)
    assert sorted((r["text"] for r in kept.collect())) == ["No id", "new"]
    assert kept.columns == second.columns and spark.table(name).count() == 5
    assert digest_index.find_duplicates(second.limit(0), index_name()).count() == 0


def test_duplicates_of_a_table_without_an_index(spark):
    rng = random.Random(10)
    rows = [(rng.choice([None, *range(40)]), rng.choice(["Aa", "aA", "É", "é", "b", "", None, "c c"]))
            for _ in range(120)] + ODD
    groups = {}
    for i, text in rows:
        plain = "".join(c.lower() if c.isascii() else c for c in text or "")
        groups.setdefault(plain, []).append(i)
    want = []
    for ids in groups.values():
        keep = max((i for i in ids if i is not None), default=None)
        want += [(i, keep, len(ids), i == keep) for i in ids]
    tables = spark.catalog.listTables()
    found = digest_index.find_duplicates(documents(spark, rows))
    got = [(r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in found.collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert digest_index.drop_duplicates(documents(spark, rows)).count() == len(groups)
    assert digest_index.find_duplicates(documents(spark, rows).limit(0)).count() == 0
    assert spark.catalog.listTables() == tables


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(7)
    base = [prose(rng, 300) for _ in range(20)]
    rows = [(100 + i * 10 + k, text + f" tail{k}" * (k > 0)) for i, text in enumerate(base)
            for k in range(4)]
    rows += [(i, t) for i, t in ODD if i != 5]
    got = {r["doc_id"]: r for r in simhash.near_duplicates(documents(spark, rows)).collect()}
    prints = {i: simhash.fingerprint(t) for i, t in rows if i is not None}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= simhash.RADIUS:
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[a] == group[group[a]] for a in group):
            break
    assert {i: got[i]["component"] for i in prints} == group
    assert got[None]["component"] is None
    kept = simhash.drop_near_duplicates(documents(spark, rows))
    assert kept.count() == len(set(group.values())) + 1


def test_tree_search_finds_every_fingerprint_within_the_radius():
    rng = random.Random(8)
    values = list({rng.getrandbits(10) for _ in range(300)})
    tree = simhash.BKTree()
    for v in values:
        tree.add(v)
    for v in values[:50]:
        assert sorted(tree.within(v, 2)) == sorted(w for w in values if (v ^ w).bit_count() <= 2)


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    df = spark.createDataFrame(edges + [(None, 3)], "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(df, "a", "b").collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}}


# ------------------------------------------------------------------ licenses

def test_license_phrases_and_notices(spark):
    notice = ("Permission is granted, free of charge, to any person obtaining a copy of this "
              "software and associated files")
    rng = random.Random(9)
    far = f"{prose(rng, 79)} MIT\nLicense {prose(rng, 60)} mit license"
    docs = documents(spark, [(10, far), (11, notice), (12, "license of mit"), *ODD])
    rows = {r["doc_id"]: r for r in licenses.scan_licenses(docs).collect()}
    assert (rows[10]["n_phrases"], rows[10]["first_word"], rows[10]["last_word"]) == (2, 79, 141)
    assert rows[10]["phrase_labels"] == ["mit"] and rows[10]["score"] == 1
    assert rows[11]["labels"] == ["mit"] and rows[11]["phrase_labels"] == []
    assert 0.8 <= rows[11]["score"] < 1
    assert rows[12]["labels"] == [] and rows[12]["score"] == 0 and rows[1]["n_words"] == 0
    assert licenses.scan_licenses(docs.limit(0)).count() == 0


def test_templates_of_any_length(spark):
    rng = random.Random(12)
    whole = " ".join(rng.sample(VOCABULARY, 300))
    templates = (licenses.Template("own", whole), licenses.Template("mit", "mit license", True, 1.0))
    words = whole.split()
    changed = " ".join(w if i % 6 else "other" for i, w in enumerate(words))
    scattered = " ".join(f"{w} " + "filler " * 5 for w in words)
    docs = documents(spark, [
        (10, f"{'before ' * 333} {changed} after"), (11, " ".join(words[:200])), (12, scattered),
        (13, "mit " + "filler " * 300 + "license, " + "filler " * 70 + "MIT license"), *ODD])
    rows = {r["doc_id"]: r for r in licenses.scan_licenses(docs, templates).collect()}
    assert [rows[i]["labels"] for i in (10, 11, 12, 13)] == [["own"], [], [], ["mit"]]
    assert rows[10]["score"] == pytest.approx(250 / 300) and rows[13]["first_word"] == 372


# -------------------------------------------------------- lines and passages

def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("edits, segments", [(1, 2), (1, 4), (2, 3), (2, 4)])
def test_similar_lines_match_all_pairs(spark, edits, segments):
    rng = random.Random(10)
    lines = set()
    for _ in range(12):
        line = "".join(rng.choice("abc é") for _ in range(rng.randint(24, 30))).strip() + "."
        for _ in range(12):
            changed = list(line)
            for _ in range(rng.randint(0, 3)):
                at = rng.randrange(len(changed))
                changed[at:at + rng.randint(0, 1)] = rng.choice(["", "x", "y"])
            lines.add("".join(changed))
    lines = sorted(x for x in lines if len(x) >= line_dedup.MIN_CHARS)
    df = spark.createDataFrame(list(enumerate(lines)), "line long, text string")
    got = {tuple(r) for r in line_dedup.similar_lines(df, edits, segments).collect()}
    want = {(i, j) for i in range(len(lines)) for j in range(i + 1, len(lines))
            if edit_distance(lines[i], lines[j]) <= edits}
    assert got == want and want


@pytest.mark.parametrize("edits, segments", [(1, 4), (2, 4)])
def test_short_lines_match_all_pairs(spark, edits, segments):
    rng = random.Random(17)
    lines = sorted({"".join(rng.choice("abé ") for _ in range(rng.randint(1, 21))).strip() or "a"
                    for _ in range(60)} | {"a", "b", "ab", "abé", "b" * 19, "b" * 20})
    df = spark.createDataFrame(list(enumerate(lines)), "line long, text string")
    got = {tuple(r) for r in line_dedup.similar_lines(df, edits, segments).collect()}
    assert got == {(i, j) for i in range(len(lines)) for j in range(i + 1, len(lines))
                   if edit_distance(lines[i], lines[j]) <= edits}


def test_repeated_lines_keep_the_first(spark):
    line = "This line is long enough to be compared."
    docs = documents(spark, [(10, f"{line}\nown\n{line}"), (11, f"x\n{line[:-1]}!"), *ODD])
    rows = {r["doc_id"]: r for r in line_dedup.repeated_lines(docs).collect()}
    assert rows[10]["removed"] == [2] and rows[11]["removed"] == [1] and rows[1]["n_lines"] == 0
    texts = {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert texts[10] == f"{line}\nown" and texts[11] == "x" and texts[1] is None


def test_similar_paragraphs_join_as_all_pairs_do():
    rng = random.Random(12)
    base = prose(rng, 60).split()
    texts = {}
    for key in range(150):
        words = list(base)
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(60)] = rng.choice(VOCABULARY)
        texts[key] = " ".join(words)

    def classes(links):
        label = {key: key for key in texts}
        for a, b in links:
            old, new = label[a], label[b]
            label = {k: new if v == old else v for k, v in label.items()}
        return {frozenset(k for k in label if label[k] == v) for v in label.values()}

    def similar(a, b):
        a, b = ({tuple(w[i:i + 5]) for i in range(len(w) - 4)}
                for w in (texts[a].split(), texts[b].split()))
        return len(a & b) / len(a | b) >= 0.8

    links = list(passages.similar_links(texts.items()))
    assert all(similar(a, b) for a, b in links) and len(links) < len(texts)
    want = classes((a, b) for a in texts for b in range(a) if similar(a, b))
    assert classes(links) == want and len(want) > 1


def test_large_groups_of_near_copies_stay_linked(spark, monkeypatch):
    monkeypatch.setattr(passages, "GROUP_WORDS", 500)
    rng = random.Random(13)
    base = [prose(rng, 20) for _ in range(10)]
    rows = []
    for i in range(30):
        words = " ".join(base).split()
        for at in range(i % 7, 200, 67):
            words[at] = f"changed{i}"
        rows.append((i + 1, " ".join(words)))
    got = passages.repeated_passages(documents(spark, rows)).collect()
    assert {r["component"] for r in got} == {1}


def test_all_paragraphs_of_a_large_group_meet(spark, monkeypatch):
    monkeypatch.setattr(passages, "GROUP_WORDS", 1000)
    rows = [(key, 0, 100, [5, 6]) for key in range(40)] + [(50, 0, 100, [7]), (51, 0, 100, [7])]
    blocks = {}
    for r in passages._colliding(spark.createDataFrame(
            rows, "key long, start int, end int, bands array<long>")).collect():
        blocks.setdefault((r["band"], r["block"]), []).append(r["key"])
    met = {(a, b) for keys in blocks.values() for a in keys for b in keys if a < b}
    assert met == {(a, b) for a in range(40) for b in range(a + 1, 40)} | {(50, 51)}
    assert max(map(len, blocks.values())) < 40


def test_ranges_cover_every_shared_word(spark):
    rng = random.Random(15)
    before, passage, after = prose(rng, 30), prose(rng, 50), prose(rng, 30)

    def among(*parts):
        return " ".join(f"{prose(rng, 60)} {part}" for part in parts) + f" {prose(rng, 60)}"

    texts = {1: among(passage), 2: among(f"{before} {passage} {after}"),
             3: among(f"{before} {passage} {after}", passage),
             4: among(f"{passage} {after}", f"{passage} {after}"), 5: among(prose(rng, 50))}
    windows = {doc: [tuple(words[i:i + 24]) for i in range(len(words) - 23)]
               for doc, words in ((doc, text.split()) for doc, text in texts.items())}

    def covered(doc, others):
        known = {w for other in others for w in windows[other]}
        return {i + k for i, w in enumerate(windows[doc]) if w in known for k in range(24)}

    for r in passages.repeated_passages(documents(spark, texts.items())).collect():
        doc = r["doc_id"]
        for ranges, others in ((r["repeats"], set(texts) - {doc}), (r["removed"], range(1, doc))):
            assert {i for start, end in ranges for i in range(start, end)} == covered(doc, others)


def test_near_copies_of_wrapped_text_are_linked(spark):
    rng = random.Random(14)

    def wrapped(words, width):
        return "\n".join(" ".join(words[i:i + width]) for i in range(0, len(words), width))

    words = prose(rng, 200).split()
    changed = [f"changed{i}" if i % 45 == 20 else word for i, word in enumerate(words)]
    docs = documents(spark, [(1, f"{wrapped(words, 12)}\n\n{prose(rng, 10)}"),
                             (2, f"{prose(rng, 10)}\n\n{wrapped(changed, 14)}"),
                             (3, wrapped(prose(rng, 200).split(), 12))])
    got = {r["doc_id"]: r for r in passages.repeated_passages(docs).collect()}
    assert [got[i]["component"] for i in (1, 2, 3)] == [1, 1, 3]
    assert (10, 210) in got[2]["removed"] and not got[1]["removed"]


def test_shared_passages_are_found_wherever_they_stand(spark):
    rng = random.Random(11)
    rows, shared = [], prose(rng, 51)
    for i in range(10):
        rows.append((100 + i, f"{prose(rng, rng.randint(0, 60))} {shared} {prose(rng, 30)}"))
    rows += [(200 + i, prose(rng, 100)) for i in range(10)]
    near = prose(rng, 90).split()
    rows += [(300, " ".join(near)), (301, " ".join(near[:20] + ["changed"] + near[21:]))]
    lines = "\n".join(prose(rng, 10) for _ in range(6))
    rows += [(400, f"{prose(rng, 5)} {lines}"), (401, f"{lines}\n{prose(rng, 8)}")]
    docs = documents(spark, rows + ODD)
    got = {r["doc_id"]: r for r in passages.repeated_passages(docs).collect()}
    assert {got[100 + i]["component"] for i in range(10)} == {100}
    assert got[100]["removed"] == [] and all(got[100 + i]["removed"] for i in range(1, 10))
    assert all(got[200 + i]["component"] == 200 + i and not got[200 + i]["repeats"] for i in range(10))
    assert got[301]["component"] == 300 and got[401]["component"] == 400
    assert None not in got and got[1]["repeats"] == []


def test_text_that_fills_a_chunk_may_end_the_batch(spark):
    shared = prose(random.Random(16), 60)
    filled = shared.ljust(passages.CHUNK_CHARS, "x")
    docs = documents(spark, [(1, shared), (2, filled)]).coalesce(1)
    got = {r["doc_id"]: r["component"] for r in passages.repeated_passages(docs).collect()}
    assert got == {1: 1, 2: 1}
