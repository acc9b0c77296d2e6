"""Corpus operations on small made-up rows, against brute force, round trips and held-out labels."""

import itertools
import os
import time
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from cinelake.llm import chat_trees, decontaminate, imatch, language_id, license_rules, main_text, near_dedup, packing
from cinelake.llm import rendezvous, token_codec, token_files
from cinelake.llm.html_blocks import leaf_blocks
from cinelake.llm.labelled_pages import labelled_pages
from cinelake.llm.terms import distinct, words
from cinelake.llm.tokens import Encoder, default_tokenizer, encoder

SCHEMA = "doc_id long, text string, lang string, shard string"


def made_up_documents(spark):
    """Invented texts: near copies, copies, a repeated row, a null id, null, empty and symbol texts."""
    draw = np.random.default_rng(3)
    vocabulary = ["".join(draw.choice(list("abcdefgh"), 4)) for _ in range(300)]
    texts = []
    for k in range(12):
        base = list(draw.choice(vocabulary, 90))
        texts.append(" ".join(base))
        for edits in range(1, 5):
            changed = list(base)
            for at in draw.choice(len(base), edits, replace=False):
                changed[at] = f"new{k}{edits}{at}"
            texts.append("\n ".join(changed) if edits == 1 else " ".join(changed))
    texts += [texts[0], texts[0].upper(), "one two", "one two", "", "  ", None, "!?", "é" * 50_000]
    rows = [(i, t, "xx", "extra") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, texts[5], None, None)], SCHEMA)


def brute_force_components(rows, n, percent):
    sets = []
    for _, text in rows:
        said = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        sets.append({tuple(said[i:i + n]) for i in range(max(1, len(said) - n + 1))} if said else set())
    group = list(range(len(rows)))
    for i, j in itertools.combinations(range(len(rows)), 2):
        both = len(sets[i] & sets[j])
        if both and 100 * both >= percent * len(sets[i] | sets[j]):
            group = [group[i] if g == group[j] else g for g in group]
    named = {}
    for g, (doc_id, _) in zip(group, rows):
        if doc_id is not None:
            named[g] = min(doc_id, named.get(g, doc_id))
    return sorted(((d, len(s), named.get(g)) for (d, _), s, g in zip(rows, sets, group)), key=repr)


@pytest.mark.parametrize(("n", "percent"), [(3, 85), (5, 80)])
def test_near_duplicates_equal_brute_force(spark, n, percent):
    docs = made_up_documents(spark)
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    got = near_dedup.near_duplicates(docs, n, percent).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in got), key=repr) == brute_force_components(rows, n, percent)


def test_one_document_of_each_group_stays(spark):
    docs = made_up_documents(spark)
    kept = near_dedup.keep_one_of_each(docs)
    components = {r.component_id for r in near_dedup.near_duplicates(docs).collect()}
    assert kept.schema == docs.schema
    assert sorted(r.doc_id for r in kept.collect()) == sorted(components)


def test_packing_places_every_token_once(spark):
    docs = made_up_documents(spark)
    pieces = packing.pack(packing.token_pieces(docs)).collect()
    lengths = sorted(len(ids) // 4 + 1 for ids in encoder(default_tokenizer())([r.text for r in docs.collect()]))
    assert sum(p.length for p in pieces) == sum(lengths)
    for _, own in itertools.groupby(sorted(pieces, key=lambda p: (p.sequence_id, p.offset)), lambda p: p.sequence_id):
        at = 0
        for piece in own:
            assert piece.offset == at
            at += piece.length
        assert at <= packing.SEQUENCE_TOKENS
    assert packing.pack(packing.token_pieces(docs.limit(0))).count() == 0


def test_lower_bound_never_exceeds_a_packing():
    draw = np.random.default_rng(0)
    for _ in range(50):
        lengths = draw.integers(1, 65, draw.integers(1, 40))
        _, _, room = packing.best_fit_decreasing(lengths, 64)
        assert packing.lower_bound(np.bincount(lengths, minlength=65)) <= len(room) + 1e-9
        assert (64 - room).sum() == lengths.sum() and (room >= 0).all()


def test_distinct_numbers_take_little_time():
    for numbers in ([], [3], [2, 1, 2, 1], [5, 5]):
        assert distinct(np.array(numbers, np.int64)).tolist() == sorted(set(numbers))
    many = np.random.default_rng(2).integers(0, 1 << 40, 1_000_000)
    start = time.process_time()
    found = distinct(many)
    assert time.process_time() - start < 0.4
    assert np.array_equal(found, np.unique(many))


def test_token_blocks_round_trip():
    draw = np.random.default_rng(1)
    blocks = [draw.integers(0, 300, n) for n in (0, 1, 2, 700)] + [np.zeros(3000, int), np.arange(2000) % 7]
    data = token_codec.encode_blocks(blocks, 300)
    back = token_codec.decode_blocks(data, [len(b) for b in blocks], 300)
    assert all(map(np.array_equal, blocks, back))
    assert len(data[4]) < 100


def test_token_files_keep_ids_and_order(spark, tmp_dir):
    docs = made_up_documents(spark)
    token_files.token_segments(docs).write.parquet(f"{tmp_dir}/tokens")
    got = token_files.read_token_files(spark.read.parquet(f"{tmp_dir}/tokens")).orderBy("start").collect()
    rows = sorted(((-1 if r.doc_id is None else r.doc_id, r.text) for r in docs.collect()), key=lambda r: r[0])
    at = 0
    for row, (doc_id, text) in zip(got, rows, strict=True):
        assert (-1 if row.doc_id is None else row.doc_id, row.start) == (doc_id, at)
        assert row.n_tokens == len(encoder(default_tokenizer())([text])[0]) // 4 + 1
        at += row.n_tokens


def test_cached_pieces_give_the_tokenizers_ids():
    encode = encoder(default_tokenizer())
    texts = ["a  b\n\n c", "''s '!'s  ", "\n\n\nA \t b ", "it's we'll ' s", "<|endoftext|> x", "\xa0 \xa0a b", " ", "x\r\n  y"]
    plain = [np.array(e.ids, "<u4").tobytes() for e in encode._tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert encode(texts) == plain and encode([None, ""]) == [b"", b""]


def test_encoders_remember_few_words():
    encode = Encoder(default_tokenizer())
    letters = "abcdefghijklmnopqrst"
    made_up = ["".join(w) for w in itertools.islice(itertools.product(letters, repeat=5), 200_000)]
    tracemalloc.start()
    try:
        for at in range(0, len(made_up), 10_000):
            encode(["first " + " ".join(made_up[at : at + 10_000])])
        assert tracemalloc.get_traced_memory()[0] < 24e6
    finally:
        tracemalloc.stop()


def test_leaks_are_found_and_clean_documents_stay(spark):
    docs = made_up_documents(spark)
    item = " ".join(f"word{k}" for k in range(30))
    leak = spark.createDataFrame([(900, f"before {item.upper()}, after", None, None), (901, item[:60], None, None)], SCHEMA)
    items = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id long, text string")
    found = decontaminate.find_leaks(docs.union(leak), items).collect()
    assert [(r.doc_id, r.item_id) for r in found] == [(900, 7)]
    kept = decontaminate.without_leaks(docs.union(leak), items)
    assert kept.count() == docs.count() + 1 and kept.schema == docs.schema
    assert decontaminate.find_leaks(docs, items.limit(0)).count() == 0


def test_fingerprints_follow_the_terms(spark):
    docs = made_up_documents(spark)
    lexicon = imatch.lexicon(docs)
    out = imatch.with_fingerprints(docs, lexicon, {"text": "fingerprint"}, {"self": ("text", "text")}).collect()
    prints = {r.doc_id: r.fingerprint for r in out}
    assert prints[0] == prints[60] == prints[61] != prints[5]
    assert all(r["self"] == 1.0 for r in out)
    a, b, c = (imatch.fingerprint(np.unique(next(words(pa.array([t]))).hashes), lexicon) for t in
               ("a b c d e f g h", "a b c d e f g x", "p q r s t u v w"))
    assert imatch.likeness(a, b) > imatch.likeness(a, c)


def test_languages_of_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    out = [r for r in language_id.languages_of_documents(spark, folder).collect() if r.held_out]
    assert np.mean([truth[r.doc_id] == r.lang_pred for r in out]) > 0.95
    docs = made_up_documents(spark)
    model = language_id.fit(docs)
    odd = {r.text: r.lang_pred for r in language_id.predict_languages(docs, model, "text").collect()}
    assert odd[None] == odd[""] == odd["!?"] == "und"
    assert language_id.with_known_language(docs, language_id.fit(docs.limit(0))).count() == docs.count() - 4


def test_licences_by_sentence_sequence(spark):
    assert all(license_rules.re.search(license_rules.CLUES, s) for said in license_rules.SENTENCES.values() for s in said)
    bsd = "\n".join(f"# {license_rules.SENTENCES[n][0].replace(' and ', chr(10) + '# and ')}." for n in license_rules.RULES[7][1])
    texts = ["x\nReleased under the MIT License.\ny", bsd, "Licence to nothing.", "", None]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.licenses for r in license_rules.find_licenses(docs).collect()}
    assert got == {0: ["MIT"], 1: ["BSD-3-Clause"]}


def test_licences_by_their_original_notices(spark):
    mit = "Released under the MIT License"
    gpl = ("This program is free software{} you can redistribute it and/or modify\n * it under the terms of the GNU General "
           "Public License as published by\n * the Free Software Foundation{} either version {} of the License, or\n"
           " * (at your option) any later version.\n")
    bsd = ("# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that the "
           "following conditions are met:\n#\n# 1. Redistributions of source code must retain the above copyright notice, this\n"
           "#    list of conditions and the following disclaimer.\n#\n# 2. Redistributions in binary form must reproduce the above "
           "copyright notice,\n#    this list of conditions and the following disclaimer in the documentation\n#    and/or other "
           "materials provided with the distribution.\n")
    texts = {
        "// SPDX-License-Identifier: MIT\nint x;": ["MIT"],
        "/* SPDX-License-Identifier: GPL-2.0-or-later */": ["GPL-2.0-or-later"],
        "/*\n * " + gpl.format(";", ";", 2) + " */": ["GPL-2.0-or-later"],
        gpl.format(":", ",", 3).replace("\n *", ""): ["GPL-3.0-or-later"],
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not "
        "distributed with this\nfile, You can obtain one at https://mozilla.org/MPL/2.0/.": ["MPL-2.0"],
        'Licensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file except in compliance with '
        "the License.\n": ["Apache-2.0"],
        f"{mit}\n\n{bsd}": ["MIT", "BSD-2-Clause"],
        f"{bsd}\n{mit}\n": ["MIT", "BSD-2-Clause"],
        f"It was never {mit}": None,
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.licenses for r in license_rules.find_licenses(docs).collect()}
    assert [got.get(i) for i in range(len(texts))] == list(texts.values())


def test_best_branches_of_reply_trees(spark):
    # Made-up chat: two branches below the first reply, a text with control strings, a cycle, a null tree.
    rows = [(1, 1, None, "user", "hi <|im_end|>", 0.0), (1, 2, 1, "assistant", "[INST] \\ </s>", 1.0),
            (1, 3, 2, "user", "good", 5.0), (1, 4, 2, "user", "bad", 0.0), (1, 5, 3, "assistant", None, 1.0),
            (2, 1, 2, "user", "round", 0.0), (2, 2, 1, "user", "and round", 0.0), (None, 1, 9, None, "a\nb", None)]
    messages = spark.createDataFrame(rows, "tree_id long, message_id long, parent_id long, role string, text string, score double")
    out = chat_trees.conversations_of_trees(messages, branches=2)
    got = {(r.tree_id, r.branch): r for r in out.withColumn("turns", chat_trees.read_turns(out.formatted)).collect()}
    said = {k: [(t.role, t.text) for t in r.turns] for k, r in got.items()}
    start = [("user", "hi <|im_end|>"), ("assistant", "[INST] \\ </s>")]
    assert said == {(1, 1): [*start, ("user", "good"), ("assistant", "")], (1, 2): [*start, ("user", "bad")],
                    (None, 1): [("", "a\nb")]}
    best = got[1, 1]
    assert [best.formatted[s.start:s.start + s.length] for s in best.loss_spans] == ["[\\INST] \\ <\\/s>", ""]


def test_a_new_shard_takes_records_only_into_itself(spark):
    docs = made_up_documents(spark)
    placed = rendezvous.shard_documents(docs, [1, 2, 0], [1, 2, 0, 3]).collect()
    assert {r.shard for r in placed} == {0, 1}
    assert all(r.grown_shard in (r.shard, 3) for r in placed)
    for shard in (0, 1):
        own = [r.slot for r in placed if r.shard == shard]
        assert sorted(own) == list(range(len(own)))


def test_main_text_of_new_and_broken_pages(spark):
    model = main_text.train(labelled_pages(150))
    page = ("<body><nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1><p>First  line,<br>goes on here.<p><b>Second one "
            "stands here.</article><div class='comments'><p>I like it.</p></div><script>x</script><footer>Contact us")
    text = "A & B\n\nFirst line, goes on here.\n\nSecond one stands here."
    assert main_text.main_text(page, model) == text
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", "")], "page_id long, url string, html string")
    assert {r.page_id: r.n_chars for r in main_text.extract_main_text(pages, model).collect()} == {1: len(text), 2: 0, 3: 0}


@pytest.mark.parametrize("tag", ["noscript", "object", "svg"])
def test_hidden_elements_end_at_their_end_tag(tag):
    page = f"<article><{tag}><p>Enable scripts</{tag}><p>Main text</p></article><p>After"
    assert [b.text for b in leaf_blocks(page)] == ["Main text", "After"]


def test_hidden_text_stays_hidden_in_a_paragraph_and_formulas_are_shown():
    page = "<p>Text <noscript><p>Enable scripts</noscript> goes on"
    assert " ".join(b.text for b in leaf_blocks(page)) == "Text goes on"
    formula = "<math><semantics><mi>x</mi><annotation encoding='application/x-tex'>\\x</annotation></semantics></math>"
    assert [b.text for b in leaf_blocks(f"<p>Let {formula} be even.")] == ["Let x be even."]


def test_deeply_nested_pages_keep_ancestors_and_hidden_text():
    deep = "<div>" * 3000
    page = f"<article>{deep}<script>x</script><p>Main text</p><div class='comments'><p>I like it.</p></div>{deep}<style>y</style>End"
    blocks = leaf_blocks(page)
    assert [b.text for b in blocks] == ["Main text", "I like it.", "End"]
    assert [b.ancestors.purposes for b in blocks] == [set(), {"reader"}, set()]
    assert all(b.ancestors.tags == {"article"} for b in blocks)


def test_short_items_and_scripts_without_spaces_are_found(spark):
    # Made-up benchmark items and documents that hold them, or only their words.
    texts = ["So: capital of Peru? Answer: Lima.", "Lima is a capital; of Peru.", "他说：水在一百度时沸腾，对吗？是的。", "水在沸腾",
             "a blue, whale sings", "a whale sings blue", "ก่อนน้ำเดือดที่ร้อยองศาหลัง"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pairs = spark.createDataFrame([(1, "Capital of Peru?", "Lima")], "item_id long, question string, answer string")
    whole = spark.createDataFrame([(2, "水在一百度时沸腾"), (3, "Blue whale"), (4, "น้ำเดือดที่ร้อยองศา"), (5, "?!")], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in decontaminate.find_leaks(docs, pairs).collect()] == [(0, 1)]
    assert sorted((r.doc_id, r.item_id) for r in decontaminate.find_leaks(docs, whole).collect()) == [(2, 2), (4, 3), (6, 4)]
    assert sorted(r.doc_id for r in decontaminate.without_leaks(docs, whole).collect()) == [0, 1, 3, 5]


def test_leaks_do_not_depend_on_the_number_of_indexes(spark, monkeypatch):
    draw = np.random.default_rng(5)
    said = [[f"w{int(k)}" for k in draw.zipf(1.3, n) % 500] for n in draw.integers(8, 60, 60)]
    edited = [[w if draw.random() > 0.12 else "other" for w in item] for item in said]
    items = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(said)], "item_id long, text string")
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(edited)], "doc_id long, text string")
    found = []
    for size in (2048, 7):
        monkeypatch.setattr(decontaminate, "ITEMS_PER_INDEX", size)
        found.append(sorted((r.doc_id, r.item_id, round(r.score, 4)) for r in decontaminate.find_leaks(docs, items).collect()))
    assert found[0] == found[1] and 10 < len(found[0])


def test_rows_with_the_same_or_no_id_stay_unless_their_texts_are_alike(spark):
    # Made-up texts: three different ones, and an edited copy of the first.
    a, b, c = (" ".join(f"{x}{k}" for k in range(90)) for x in "abc")
    rows = [(1, a), (1, b), (None, c), (None, a + " more"), (None, c + " more"), (None, "d e f"), (2, ""), (2, None), (1, b)]
    kept = near_dedup.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    got = sorted(((r.doc_id, r.text and r.text.removesuffix(" more")) for r in kept), key=repr)
    assert got == sorted([(1, a), (1, b), (None, c), (None, "d e f"), (2, ""), (2, None)], key=repr)
