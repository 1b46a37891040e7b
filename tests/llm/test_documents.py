"""Operators on documents against plain versions, on small made-up rows with odd ones among them."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vintagelens.llm import jaccard_join
from vintagelens.llm.decontamination import documents_without_passages, find_benchmark_passages
from vintagelens.llm.jaccard_join import near_duplicate_classes, one_document_per_class
from vintagelens.llm.language_id import documents_in_known_language, identify_languages, learn_languages
from vintagelens.llm.secret_scan import find_secrets
from vintagelens.llm.source_mixing import mix_sources, mixed_documents
from vintagelens.llm.stored import stored
from vintagelens.llm.token_files import WordEncoder, read_token_files, token_index, write_token_files
from vintagelens.llm.toxicity import ToxicityModel, learn_toxicity, score_toxicity, train_toxicity_model
from vintagelens.session import scratch_path

# The columns beside doc_id, text and source have names that operators use inside.
SCHEMA = "doc_id long, text string, source string, lang string, id long, node long, n int, size int"


def made_up_texts() -> list[str | None]:
    rng = np.random.default_rng(3)
    words = [f"w{k}" for k in range(400)]
    base = [" ".join(rng.choice(words, size=int(n))) for n in rng.integers(30, 700, size=12)]
    near = []
    for text in base[:6]:
        for _ in range(4):
            changed = text.split()
            for k in rng.integers(0, len(changed), size=max(1, len(changed) // 90)):
                changed[k] = "changed"
            near.append(" ".join(changed))
    odd = [None, "", " \n\t ", "one", "One", "two words", "???", "é È", "a b c", "A  B\nC", "x" * 50_000, "long " * 30_000]
    return base + near + [base[0]] * 5 + odd


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, None if k % 7 == 0 else f"s{k % 3}", "en", 1, 2, 3, 4) for k, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def brute_classes(texts: list[str | None], n: int, percent: int) -> dict[int, tuple[int, int]]:
    sets = []
    for text in texts:
        words = (text or "").lower().replace("È", "È").split() if (text or "").isascii() else (text or "").split()
        sets.append({tuple(words[k : k + n]) for k in range(max(1, len(words) - n + 1))} if words else set())
    place = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= percent * len(sets[a] | sets[b]):
            old, new = max(place[a], place[b]), min(place[a], place[b])
            place = [new if p == old else p for p in place]
    return {k: (len(s), p) for k, (s, p) in enumerate(zip(sets, place, strict=True))}


@pytest.mark.parametrize(("n", "percent"), [(3, 90), (5, 80)])
def test_near_duplicates_equal_a_comparison_of_all_pairs(docs, n, percent):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_classes(docs, n, percent).collect()}
    expected = brute_classes(made_up_texts(), n, percent)
    assert found == expected
    kept = one_document_per_class(docs, n, percent)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {k for k, (_, place) in expected.items() if k == place}


def test_texts_with_a_passage_added_are_linked_at_the_threshold(spark):
    rng = np.random.default_rng(11)
    rows = []
    for k in range(3000):
        held = int(rng.integers(205, 480))
        whole = held * 100 // 80  # the shorter text has 80 hundredths of the shingles, or just more
        words = [f"{k}.{j}" for j in range(whole + 4)]
        rows += [(2 * k, " ".join(words)), (2 * k + 1, " ".join(words[: held + 4]))]
    found = near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string"), 5, 80).collect()
    assert [r.doc_id for r in found if r.component_id != r.doc_id // 2 * 2] == []


def test_texts_without_near_copies_leave_few_rows_in_files(spark, monkeypatch):
    kept = []

    def counted(rows):
        kept.append(stored(rows))
        return kept[-1]

    monkeypatch.setattr(jaccard_join, "stored", counted)
    rows = [(k, " ".join(f"{k}.{j}" for j in range(400))) for k in range(200)]
    found = near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string"), 5, 80).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(k, k) for k in range(200)]
    assert sum(made.count() for made in kept) <= 5 * len(rows)


def test_parities_rule_out_chance_pairs_and_keep_similar_ones(spark):
    some = np.random.default_rng(5).integers(0, 2**64, 1100, dtype=np.uint64)
    sets = [some[:500], some[40:560], some[600:]]  # the first two share 460 of 560, in parities of two lengths
    rows = [(k, len(s), jaccard_join._parities(s).tolist()) for k, s in enumerate(sets)]
    classes = spark.createDataFrame(rows, "node long, n long, parities array<long>")
    pairs = spark.createDataFrame([(0, 1), (0, 2), (1, 2)], "a long, b long")
    assert [tuple(r) for r in jaccard_join._possible(pairs, classes, 80).collect()] == [(0, 1)]


def test_benchmark_passages_are_found_with_their_offsets(spark):
    item = "Which one of these small boats did first sail around the cape in winter?"
    rows = [
        (1, "Before, WHICH one-of these small boats... did first sail around it"),
        (2, "x " + item.upper() + " after"), (3, "two  WORDS!"), (4, None), (5, ""), (6, "which one of these small boats did first sail"),
    ]
    held = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (7, item), (8, "two words"), (9, None), (10, "!")], "item_id long, text string")
    for size in (1 << 20, 20):  # in one automaton, and in several
        found = {r.doc_id: r for r in find_benchmark_passages(held, items, automaton_bytes=size).collect()}
        assert [found[k].n_hit for k in range(1, 7)] == [10, 14, 2, 0, 0, 0]
        assert [found[k].items for k in (1, 2, 3, 4)] == [["7"], ["7"], ["8"], []]
        start, end = found[1].spans[0]
        assert rows[0][1][start:end] == "WHICH one-of these small boats... did first sail around"
        assert {r.doc_id for r in documents_without_passages(held, items, automaton_bytes=size).collect()} == {4, 5, 6}


def test_mix_meets_its_targets_and_repeats_itself(docs):
    docs = docs.filter(F.length(F.coalesce("text", F.lit(""))) < 10_000)  # one text could outweigh its source's target
    mixed = mix_sources(docs).toPandas()
    assert len(mixed) == docs.count() and (mixed.taken <= 2 * mixed["size"]).all()
    by_source = mixed.groupby("target").agg(taken=("taken", "sum"), room=("source_size", "first"))
    assert abs(by_source.index.to_numpy().sum() - 1.5 * mixed["size"].sum()) < 1
    assert (by_source.index <= 2 * by_source.room + 1e-6).all()
    assert (abs(by_source.taken - by_source.index) <= 60).all()
    again = mix_sources(docs.repartition(3)).toPandas()
    assert dict(zip(mixed.doc_id, mixed.taken)) == dict(zip(again.doc_id, again.taken))
    assert mixed_documents(docs).count() == mixed.copies.sum()
    assert mix_sources(docs.limit(0)).count() == 0


def test_mixed_documents_do_not_travel(spark):
    rows = [(k, f"{k} " + "w " * (k % 90), "abc"[k % 3] if k % 7 else None) for k in range(3000)]
    rows += [(5, "one more of this id", "a"), (5, None, "b"), (None, "no id", "c"), (8, rows[8][1], rows[8][2])]
    held = spark.createDataFrame(rows, "doc_id long, text string, source string").transform(stored)
    mixed = mixed_documents(held)
    copies = {}
    for row in mix_sources(held).collect():
        copies[row.doc_id] = min(row.copies, copies.get(row.doc_id, row.copies))
    assert Counter(map(tuple, mixed.collect())) == Counter({r: n * copies[r[0]] for r, n in Counter(rows).items() if copies[r[0]]})
    # Far fewer rows than documents are looked up, and no exchange deals the texts by key.
    assert "hashpartitioning" not in mixed._jdf.queryExecution().executedPlan().toString()


def test_rates_are_the_closest_to_even_chances_that_meet_the_targets(spark):
    sizes = np.random.default_rng(2).integers(0, 300, 600)
    rows = [(k, "w " * int(n), "abc"[k % 3]) for k, n in enumerate(sizes)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), weights=(3, 1, 4)).toPandas()
    for target, held in mixed.groupby("target"):
        assert abs((held.rate * held["size"]).sum() - target) <= 1e-4 * target + 0.5
        assert abs(held.taken.sum() - target) <= 5
        if target < 2 * held.source_size.iloc[0]:
            # At the optimum, the log odds of a copy are a multiple of the words.
            inner = held[held["size"] > 0]
            slopes = np.log(inner.rate / (2 - inner.rate)) / inner["size"]
            assert np.ptp(slopes) < 1e-6
            assert (abs(inner.copies - inner.rate) < 1).mean() > 0.95


def test_token_files_give_back_every_id(spark, docs):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = scratch_path(spark, "test-tokens")
    write_token_files(docs, path, file)
    stored = {r.doc_id: r.ids for r in read_token_files(spark, path).collect()}
    index = {r.doc_id: r for r in token_index(spark, path).collect()}
    tokenizer, start = Tokenizer.from_file(file), 0
    for k, text in enumerate(made_up_texts()):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert stored[k] == ids
        assert (index[k].start, index[k].n_tokens, index[k].ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        start += len(ids)


def test_repeated_documents_are_stored_once_and_read_as_often(spark):
    rows = [(1, "one two")] * 3 + [(2, None)] * 2 + [(1, "other")] + [(None, "x")] * 2 + [(5, "five")]
    held = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    file, found = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), []
    for repeated in (False, True):
        path = scratch_path(spark, "test-copies")
        write_token_files(held, path, file, repeated=repeated)
        found.append((sorted(map(str, read_token_files(spark, path).drop("shard").collect())), sorted(map(str, token_index(spark, path).collect()))))
        assert spark.read.orc(path).count() == (6 if repeated else 9)
    assert found[0] == found[1]


def test_words_by_themselves_get_the_ids_of_whole_texts():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    # Made-up runs of pieces that change when they meet: special tokens, marks, odd white space, signs.
    pieces = ["<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>", "İ", "I\u0307", "e\u0301", "\u0301", "\u0338", "ß", "Σ", "É", "\u212a", "\u212b", "日本", "'S", "don't", "it's."]
    pieces += ["a", "Hello", "x1", "½", "Ⅷ", "!", "...", '"', "-", "=", "<", ">", "|", " ", "  ", "\t", "\r\n", "\x0b", "\x1c", "\x85", "\xa0", "\u3000", "\u200b", "\u2028", "😀", "\x00"]
    rng = np.random.default_rng(6)
    texts = ["".join(rng.choice(pieces, size=int(n))) for n in rng.integers(0, 14, 20_000)]
    ids, at = WordEncoder(tokenizer).encode(pa.array(texts), 2)
    whole = tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [text for k, text in enumerate(texts) if ids[at[k] : at[k + 1]].tolist() != [*whole[k].ids, 2]] == []


def test_labels_outside_the_learning_fold_change_no_score(spark):
    words = [f"tarenmordal{k}" for k in range(30)]
    rows = [(k, " ".join([*words[k % 20 : k % 20 + 9], *(["grumbolt"] if k % 3 == 0 else [])]), int(k % 3 == 0)) for k in range(300)]
    held = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    models = []
    for flip in (False, True):
        labels = [(k, 1 - y if flip and k % 5 == 0 else y) for k, _, y in rows]
        models.append(learn_toxicity(held, spark.createDataFrame(labels, "doc_id long, toxic int"), F.col("doc_id") % 5 != 0))
    assert models[0].landmarks and vars(models[0]).keys() == vars(models[1]).keys()
    scores = [model.score(pa.array([text for _, text, _ in rows])) for model in models]
    assert (scores[0] == scores[1]).all()


def test_rows_that_repeat_an_id_are_judged_one_by_one(spark):
    item = "which one of these small boats did first sail around the cape"
    held = spark.createDataFrame([(1, item), (1, "two words"), (1, item), (None, "nothing")], "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, "two words")], "item_id long, text string")
    found = [sorted((r.n_hit, r["items"]) for r in find_benchmark_passages(held, items, automaton_bytes=size).collect()) for size in (1 << 20, 20)]
    assert found[0] == found[1] == [(0, []), (2, ["8"]), (12, ["7"]), (12, ["7"])]


def test_languages_are_told_apart_and_texts_without_letters_are_rejected(spark):
    words = {"en": "the of and that with this from which", "de": "der und die nicht ein auf sich für", "fr": "les des une dans pour qui avec être"}
    rng = np.random.default_rng(1)
    rows = [(k, " ".join(rng.choice(words[c].split(), size=20)), c) for k, c in enumerate(list(words) * 40)]
    rows += [(900, None, "en"), (901, "12 --", "en"), (902, "", None), (903, "…", None)]
    held = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = learn_languages(held, F.col("doc_id") % 4 != 2)
    found = {r.doc_id: r for r in identify_languages(held, model).collect()}
    assert all(found[k].lang_pred == lang for k, _, lang in rows[:120] if k % 4 == 2)
    assert all((found[k].lang_pred, found[k].score, found[k].accepted) == ("und", 0.0, False) for k in range(900, 904))
    assert documents_in_known_language(held, model).count() == 120
    assert learn_languages(held.limit(0), F.lit(True)).languages == ["und"]


def test_secrets_have_exact_places_and_owners_decide_on_others(spark):
    # All credentials here are made up for the test.
    hexes, own, shared = "0123456789abcdef" * 2, "Zx81Qw72Er63Ty54Ui45", "Ab12Cd34Ef56Gh78Ij90"
    rows = [
        (1, f"é😀 Password: 'abcdef' token=abc {hexes} AKIA{'A1' * 8}", "a"), (2, f"key {own} and {shared}", "a"), (3, shared, "b"), (4, None, None),
        (5, "token=token: abcdef", "c"), (6, "", "c"),
    ]
    held = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r.doc_id: r for r in find_secrets(held).collect()}
    text = rows[0][1]
    places = [(m.start(), m.end()) for m in (re.search("Password: 'abcdef", text), re.search(hexes, text), re.search("AKIA[A1]+", text))]
    assert found[1].spans == ",".join(f"{k}:{a}:{b}" for k, (a, b) in zip(("assign", "hex", "access"), places, strict=True))
    assert (found[1].n_assign, found[1].n_access, found[1].n_hex) == (1, 1, 1)
    assert found[2].spans == f"owned:4:{4 + len(own)}"
    assert [found[k].spans for k in (3, 4, 5, 6)] == ["", "", "", ""]


def test_a_value_all_over_one_owner_is_an_example(spark):
    # Both credentials are made up for the test.
    copied, own = "Qa12Ws34Ed56Rf78Tg90", "Zx81Qw72Er63Ty54Ui45"
    rows = [(k, f"{copied} {own}" if k < 2 else copied, "a") for k in range(40)]
    found = {r.doc_id: r for r in find_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert [found[k].spans for k in (0, 1, 2, 39)] == ["owned:21:41", "owned:21:41", "", ""]
    assert [(found[k].n_live, found[k].n_example) for k in (0, 39)] == [(1, 0), (0, 0)]


def test_long_tokens_are_read_to_their_end(spark):
    # All tokens are made up for the test.
    tokens = ["Ab1_" * 85 + "Zz", "x" * 70 + "Y" * 70 + "7", "aB3/" * 30_000]
    rows = [(k, f"é {token}. {'x' * 300}", "a") for k, token in enumerate(tokens)]
    found = {r.doc_id: r.spans for r in find_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert found == {k: f"owned:2:{2 + len(token)}" for k, token in enumerate(tokens)}


def test_toxic_texts_are_found_with_signs_put_in(spark):
    rng = np.random.default_rng(5)
    plain = [f"{a}{b}" for a in ("ta", "mor", "lin", "se") for b in ("ren", "dal", "vik", "po", "sun")]
    rows = [(" ".join([*rng.choice(plain, size=15), *(["grumbolt"] if k % 3 == 0 else [])]), int(k % 3 == 0)) for k in range(150)]
    model = train_toxicity_model(rows)
    texts = ["taren mordal grumbolt", "taren grum.bolt mordal", "taren mordal", None, ""]
    held = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.predicted for r in score_toxicity(held, model).collect()}
    assert found == {0: 1, 1: 1, 2: 0, 3: 0, 4: 0}
    assert score_toxicity(held, ToxicityModel([])).filter("predicted = 1").count() == 0
    # Distorted on purpose: many signs put in, and the word at the end or in the middle of a long one.
    forms = ["g.r.u.m.b.o.l.t", "gr*u*mb-o_lt", "g...r...u...m...b...o...l...t", "g1r2u3m4b5o6l7t", "tarenmordallinvikgrumbolt", "taren.mordal.grumbolt.linvik.sepo"]
    found = model.score(pa.array([f"taren {form} mordal" for form in [*forms, "tarenmordallinviksepo", "t.a.r.e.n"]]))
    assert (found >= 0.5).tolist() == [True] * len(forms) + [False] * 2
