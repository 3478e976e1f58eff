"""Operators against brute force and on odd rows. All texts are made up."""

import itertools
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tradelens.llm import language_model, lines, mixing, neighbours, packing, phrases, quality, simhash, surrogates, toxicity
from tradelens.llm.queries import tokenizer_path

SCHEMA = "doc_id long, text string, source string, mix string"
WORDS = "river stone light winter garden paper silver quiet window market letter engine harbour violet".split()


def prose(seed: int, count: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(["", "s", "ly"]) for _ in range(count))


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, prose(i, 30), f"s{i % 4}", "x") for i in range(40)]
    rows += [(40, prose(1, 30), "s1", None), (41, prose(2, 30) + " more", None, None), (42, None, None, None), (43, "", "s1", None)]
    rows += [(44, prose(5, 9000), "s2", None), (45, "one", "s3", None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_packing_restores_every_document(documents, nothing):
    rows = packing.pack_documents(documents, tokenizer_path(), capacity=256, group_size=20).collect()
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for doc in documents.collect():
        pieces = sorted((r for r in rows if r["doc_id"] == doc["doc_id"]), key=lambda r: r["start"])
        ids = np.frombuffer(b"".join(r["token_ids"] for r in pieces), "<u4").tolist()
        assert ids == [*plain.encode(doc["text"] or "", add_special_tokens=False).ids, 1]
    for _, own in itertools.groupby(sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])), key=lambda r: r["sequence_id"]):
        end = 0
        for piece in own:
            assert piece["offset"] == end
            end += piece["length"]
        assert end <= 256
    assert packing.pack_documents(nothing, tokenizer_path()).count() == 0


def test_first_fit_matches_a_plain_search():
    lengths = np.random.default_rng(1).integers(1, 100, 300)
    bins, _ = packing.first_fit_decreasing(lengths, 100)
    room = [100] * 300
    for i in np.argsort(-lengths, kind="stable"):
        first = next(b for b, r in enumerate(room) if r >= lengths[i])
        assert bins[i] == first
        room[first] -= lengths[i]


def test_mixing_meets_targets_and_repeats(documents, nothing):
    rows = mixing.mix_sources(documents).select("source", "mix.*").collect()
    for source in {r["source"] for r in rows}:
        own = [r for r in rows if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 1
        assert all(r["taken"] <= 3 * r["size"] for r in own)
    again = mixing.mix_sources(documents.repartition(7)).select("source", "mix.*").collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))
    repeated = mixing.repeat_mixed(mixing.mix_sources(documents))
    words = repeated.select(F.sum(F.size(F.filter(F.split("text", " "), lambda w: w != "")))).first()[0]
    assert words == sum(r["taken"] for r in rows)
    assert mixing.mix_sources(nothing).count() == 0


def test_budget_sharing_respects_limits():
    assert mixing.share_budget([10, 100, 100], [1, 1, 1], 210, 3) == [30, 90, 90]


def test_lines_match_brute_force(spark, nothing):
    draw = random.Random(3)
    texts = []
    for i in range(60):
        rows = [prose(draw.randrange(12), 30).split() for _ in range(3)]
        for row in rows:
            if draw.random() < 0.5:
                row[draw.randrange(30)] = draw.choice(WORDS)
        texts.append("\n".join(["short line", *(" ".join(r) for r in rows)]))
    found = lines.drop_repeated_lines(spark.createDataFrame([*enumerate(texts), (60, None)], "doc_id long, text string")).collect()
    earlier, want = [], {60: []}
    for i, text in enumerate(texts):
        want[i] = []
        for n, line in enumerate(text.split("\n")):
            own = set(line.split())
            if own and any(len(own & e) / len(own | e) >= 0.8 for e in earlier):
                want[i].append(n)
            if own:
                earlier.append(own)
    assert {r["doc_id"]: r["removed_lines"] for r in found} == want
    assert lines.drop_repeated_lines(nothing).count() == 0


def test_a_line_with_one_changed_word_is_removed(spark):
    words = [f"w{i}" for i in range(30)]
    changed = [*words[:15], "other", *words[16:]]
    rows = [(1, " ".join(words)), (2, "new\n" + " ".join(changed)), (3, "a b c d"), (4, "a b c e"), (5, "A  b c D\n\na b c d e")]
    found = lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["text"], r["removed_lines"]) for r in found if r["removed_lines"]} == {2: ("new", [1]), 5: ("", [0, 2])}


def test_long_unrelated_lines_are_not_compared_in_full(spark, monkeypatch):
    draw = random.Random(8)
    texts = [" ".join(draw.sample([f"w{i}" for i in range(3000)], 300)) for _ in range(40)]
    compared, written = [], lines._written

    def counted(rows):
        kept = written(rows)
        if "id_2" in kept.columns:
            compared.extend(kept.select("id_2", "id").collect())
        return kept

    monkeypatch.setattr(lines, "_written", counted)
    near = texts[0].replace(texts[0].split()[150], "other", 1)
    found = lines.drop_repeated_lines(spark.createDataFrame([*enumerate(texts), (40, near)], "doc_id long, text string")).collect()
    assert [r["doc_id"] for r in found if r["removed_lines"]] == [40]
    assert set(map(tuple, compared)) == {(0, 40)}


def test_lines_matched_by_their_first_candidate_are_not_joined_again(spark, monkeypatch):
    texts = [" ".join([f"g{g}w{i}" for i in range(29)] + [f"n{n}"]) for n in range(3) for g in range(20)]
    joined, written = [], lines._written

    def counted(rows):
        kept = written(rows)
        if {"token", "summary_0"} <= set(kept.columns):
            joined.append(kept.count())
        return kept

    monkeypatch.setattr(lines, "_written", counted)
    found = lines.drop_repeated_lines(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()
    assert {r["doc_id"] for r in found if r["removed_lines"]} == set(range(20, 60))
    assert joined == [0]


def test_texts_that_lose_lines_are_not_joined(spark, monkeypatch):
    rows = [(i, f"only here {i}\n\nseen in every text") for i in range(40)]
    joined, slots_in_use = [], lines._slots_in_use

    def counted(rows, *others):
        if rows.columns == ["__id", "__text_key"]:
            joined.append(rows.count())
        return slots_in_use(rows, *others)

    monkeypatch.setattr(lines, "_slots_in_use", counted)
    found = lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["removed_lines"] for r in found} == {i: [2] if i else [] for i in range(40)}
    assert joined == [0]


def test_lines_marked_by_mistake_stay(spark, monkeypatch):
    rows = [(i, f"only here {i}\n\nseen in every text") for i in range(40)] + [(40, None), (41, ""), (None, "x"), (None, "x\nX"), (7, "x")]
    frame, slots_in_use = spark.createDataFrame(rows, "doc_id long, text string"), lines._slots_in_use
    exact = sorted(map(str, lines.drop_repeated_lines(frame).collect()))

    def crowded(*arguments):
        bits = slots_in_use(*arguments).value.copy()
        bits[: len(bits) * 3 // 4] = 255
        return spark.sparkContext.broadcast(bits)

    monkeypatch.setattr(lines, "_slots_in_use", crowded)
    assert sorted(map(str, lines.drop_repeated_lines(frame).collect())) == exact


@pytest.mark.parametrize("at_once", [2, 1024])
def test_only_similar_lines_stay_for_the_join(monkeypatch, at_once):
    monkeypatch.setattr(lines, "COMPARED_AT_ONCE", at_once)
    draw = random.Random(5)
    texts = [draw.sample([f"w{i}" for i in range(1000)], draw.randrange(90, 130)) for _ in range(300)]
    texts += [[*text[: -draw.randrange(1, 9)], f"new{i}"] for i, text in enumerate(texts[:40])]
    found = lines.Lines(np.arange(340), np.zeros(340, np.int32), [" ".join(t).encode() for t in texts])
    entries = lines.prefix_entries(found, np.zeros(lines.COUNTERS, np.uint8), 0.8)
    entries = entries[np.argsort(entries["token"], kind="stable")]
    may = entries[lines.with_candidates(entries, np.unique(entries["token"], return_inverse=True)[1], 0.8)]
    words = {i: set(may["token"][may["id"] == i].tolist()) for i in range(340)}
    assert all(words[i] & words[300 + i] for i in range(40))
    if at_once == 1024:
        assert {i for i in words if words[i]} == {*range(40), *range(300, 340)}


def test_simhash_components_match_brute_force(documents, nothing):
    rows = {r["id"]: r for r in simhash.simhash_components(documents).collect()}
    root = {i: i for i in rows}
    for _ in rows:
        for a, b in itertools.combinations(rows, 2):
            if ((rows[a]["fingerprint"] ^ rows[b]["fingerprint"]) & (2**64 - 1)).bit_count() <= 2:
                root[a] = root[b] = min(root[a], root[b])
    assert {i: r["component_id"] for i, r in rows.items()} == root
    assert root[42] == root[43] == 42 and root[40] == 1
    assert simhash.drop_near_copies(nothing).count() == 0


def test_trie_join_finds_every_near_pair():
    draw = random.Random(2)
    values = {draw.getrandbits(64) for _ in range(30)}
    values |= {v ^ 1 << draw.randrange(64) ^ 1 << draw.randrange(64) for v in list(values) for _ in range(10)}
    keys = np.sort(np.array(list(values), np.uint64))
    found = {(x, y) if x < y else (y, x) for a, b in simhash.trie_links(keys, 0, 2) for x, y in zip(a.tolist(), b.tolist())}
    assert found == {(i, j) for i, j in itertools.combinations(range(len(keys)), 2) if (int(keys[i]) ^ int(keys[j])).bit_count() <= 2}


def test_toxicity_learns_words_and_tolerates_insertions(documents):
    insults = ["zorgle", "blatwit"]
    texts = [prose(i, 40) + (f" {insults[i % 2]} " if i % 3 == 0 else " ") + prose(i + 999, 20) for i in range(240)]
    model = toxicity.fit_toxicity(texts, [int(i % 3 == 0) for i in range(240)])
    toxic, clean = model.probability(model.highest([f"{prose(500, 20)} {w} {prose(501, 20)}" for w in ("zorgle", "zor*gle")])), model.probability(model.highest([prose(502, 50), "", None]))
    assert toxic.min() > 0.5 > clean.max()
    assert documents.select(toxicity.toxicity_score(model, F.col("text")).alias("s")).where("s between 0 and 1").count() == documents.count()


def test_quality_trees_separate_junk():
    good, junk = [prose(i, 50 + i).encode() for i in range(120)], [prose(i, 50 + i).upper().encode() for i in range(120)]
    x = np.array([quality.statistics(t) for t in good + junk], np.float32)
    y = np.array([1.0] * 120 + [0.0] * 120)
    model = quality.fit_trees(x[::2], y[::2])
    assert ((model.probability(x[1::2]) > 0.5) == (y[1::2] > 0)).all()
    assert 0 <= model.probability(np.array([quality.statistics(b"")], np.float32))[0] <= 1


def test_quality_without_labels_is_undecided(spark, documents, nothing):
    for labels in ([], [(1, None)], [(999, 1)]):
        model = quality.train_quality(documents, spark.createDataFrame(labels, "doc_id long, quality int"))
        scores = documents.select(quality.quality_score(model, F.col("text")).alias("s"))
        assert {r["s"] for r in scores.collect()} == {0.5}
    assert nothing.select(quality.quality_score(model, F.col("text"))).count() == 0


def test_random_letters_are_less_likely_than_any_text(spark):
    draw = random.Random(9)
    letters = [" ".join("".join(draw.choice("abcdefghijklm") for _ in range(6)) for _ in range(40)) for _ in range(20)]
    rows = [*enumerate([prose(i, 40) for i in range(200)]), *enumerate(letters, 1000)]
    scored = language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 150).collect()
    assert max(r["score"] for r in scored if r["id"] >= 1000) < min(r["score"] for r in scored if 150 <= r["id"] < 1000)


def test_base_score_is_exact(documents, nothing):
    rows = {r["id"]: r for r in language_model.score_texts(documents, F.col("doc_id") % 3 != 0).collect()}
    tokens = {r["doc_id"]: [*(r["text"] or "").split(), None] for r in documents.collect()}
    seen = [t for i, own in tokens.items() if i % 3 for t in own]
    counts = {t: seen.count(t) for t in set(seen)}
    for i, own in tokens.items():
        want = sum(np.log10((counts.get(t, 0) + 0.1) / (len(seen) + 0.1 * (len(counts) + 1))) for t in own)
        assert rows[i]["base_score"] == pytest.approx(want) and rows[i]["n_known"] == sum(t in counts for t in own)
    assert language_model.score_texts(nothing, F.lit(True)).count() == 0


def test_model_keeps_pairs_seen_once(spark):
    texts = ["amber boat", "cedar dune", "boat cedar", "amber dune"]
    rows = spark.createDataFrame([*enumerate([*texts, "amber boat", "boat amber"])], "doc_id long, text string")
    score = {r["id"]: r["score"] for r in language_model.score_texts(rows, F.col("doc_id") < 4).collect()}
    assert score[4] == pytest.approx(score[0]) and score[4] > score[5] + 0.1


def test_filter_segments_hold_every_pair():
    hashes = np.random.default_rng(5).integers(0, 1 << 40, 200_000).astype(np.uint64)
    counts = np.random.default_rng(6).geometric(0.5, len(hashes))
    found = language_model.FilterSegment.filled(hashes[::2], counts[::2]).classes(hashes)
    assert (found[::2] >= np.searchsorted(language_model.CLASS_STARTS, counts[::2], side="right")).all()
    assert (found[1::2] > 0).mean() < 0.03


def test_phrase_fingerprints_follow_shared_text():
    a, b, c = (phrases.signature(t.encode()) for t in (prose(1, 400), prose(1, 400)[:1500] + prose(2, 150), " ".join(str(i) for i in range(400))))
    alike = lambda x, y: np.mean(np.frombuffer(x, "<u2") == np.frombuffer(y, "<u2"))
    assert alike(a, a) == 1 and alike(a, b) > 0.3 > alike(a, c)


def test_neighbours_reach_brute_force(spark):
    x = np.random.default_rng(4).standard_normal((400, 16)).astype(np.float32)
    x[7] = x[3]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(400, None), (401, [0.0] * 16), (402, [float("nan")] * 16)]
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("id") % 20 == 0).collect()
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    hits = sum(r["id"] in np.argsort(-(unit @ unit[r["query_id"]]))[1:6] for r in found)
    assert len(found) == 100 and hits >= 90


def test_surrogates_hide_and_stay_distinct(spark, nothing):
    # Made-up personal data.
    texts = ["Write ann.lee@mail.example.com", "ann.lee@mail.example.com or bob@mail.example.com", "Mrs. Anna Keller, Ms. Keller", None, "plain 1.5 text", "4111 1111 1111 1111"]
    rows = surrogates.replace_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "key").orderBy("doc_id").collect()
    out = [r["text"] for r in rows]
    assert [r["replaced"] for r in rows] == [1, 2, 2, 0, 0, 1] and out[3:5] == texts[3:5]
    first, second = out[1].split(" or ")
    assert out[0] == f"Write {first}" and first != second and "ann" not in out[0]
    assert out[2].split(",")[0].split()[-1] == out[2].split()[-1] != "Keller"
    assert surrogates.replace_personal_data(nothing, "key").count() == 0
