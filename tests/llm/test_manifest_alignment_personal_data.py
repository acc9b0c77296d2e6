"""Dataset proofs, token alignment, personal data and token ids against brute-force versions."""

import hashlib
import os
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cinelake.llm import license_rules, main_text, manifest, near_dedup, packing, personal_data, token_alignment, token_files
from cinelake.llm.labelled_pages import labelled_pages
from cinelake.llm.tokens import BYTE_CHARACTERS, default_tokenizer
from conftest import data

DOCUMENT = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    fields = row.doc_id, row.source, row.lang, row.n_chars, text
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields])


def climbed(digests):
    """The top of a tree and, per leaf, its siblings before and after it on each level."""
    ways, at, level = [[] for _ in digests], list(range(len(digests))), digests
    while len(level) > 1:
        runs = [level[i : i + 8] for i in range(0, len(level), 8)]
        for way, place in zip(ways, at):
            way.append((runs[place // 8][: place % 8], runs[place // 8][place % 8 + 1 :]))
        at, level = [place // 8 for place in at], [digest(*run) for run in runs]
    return level[0], ways


@pytest.mark.parametrize("numbers", [{"en": 1}, {"en": 70, None: 9, "de": 1, "é": 8}, {f"l{k}": 1 for k in range(10)}])
def test_proofs_equal_a_tree_built_by_hand(spark, numbers):
    rows = [(i * 3 % 50 if i % 7 else None, "s", lang, i, None if i % 5 == 0 else f"Text é {i}") for lang, n in numbers.items()
            for i in range(n)]
    rows += rows[:1] if len(rows) > 10 else []  # a repeated row
    documents = spark.createDataFrame(rows, DOCUMENT).withColumn("leaf", F.lit("another"))
    changed = F.when(F.col("n_chars") % 3 == 0, F.lower("text")).otherwise(F.col("text"))
    got = sorted(tuple(r) for r in manifest.prove(manifest.build(documents, manifest.leaf_digest(text=changed))).drop("doc_id").collect())
    groups = {}
    for r in documents.collect():
        groups.setdefault(r.lang, []).append(r)
    order = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    subtrees = []
    for lang in order:
        own = sorted(groups[lang], key=lambda r: (r.doc_id is not None, r.doc_id or 0, leaf(r, r.text)))
        subtrees.append((own, *climbed([leaf(r, r.text) for r in own])))
    root, above = climbed([s[1] for s in subtrees])
    expected = []
    for (own, subroot, ways), top in zip(subtrees, above):
        for r, way in zip(own, ways):
            folded = leaf(r, r.text.lower() if r.text and r.n_chars % 3 == 0 else r.text)
            for before, after in way + top:
                folded = digest(*before, folded, *after)
            proof = digest(*[s for before, after in way + top for s in before + after])
            expected.append((leaf(r, r.text), subroot, root, proof, folded, folded == root))
    assert got == sorted(expected)


def test_an_empty_table_has_no_root_and_no_proofs(spark):
    empty = manifest.build(spark.createDataFrame([], DOCUMENT))
    assert empty.root is None and manifest.prove(empty).isEmpty()


def piece_model():
    return sentencepiece.SentencePieceProcessor(model_file=token_alignment.default_piece_model())


def tokens_of(text, a, b):
    """(ids, ends) in both vocabularies, or None if a vocabulary loses a byte."""
    byte_of = {c: k for k, c in BYTE_CHARACTERS.items()}
    out = []
    for ids, spelled in (
        (a.encode(" " + text, add_special_tokens=False).ids, lambda i: bytes(byte_of[c] for c in a.id_to_token(i))),
        (b.encode(text), lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()),
    ):
        pieces = [spelled(i) for i in ids]
        if b"".join(pieces) != (" " + text).encode():
            return None
        out.append((ids, np.cumsum([len(p) for p in pieces]).tolist()))
    return out


def test_alignment_equals_comparing_all_tokens(spark, monkeypatch):
    monkeypatch.setattr(token_alignment, "PAIRS_AT_ONCE", 150)  # several shares of pairs
    draw = np.random.default_rng(8)
    parts = ["a", "the", " ", "  ", "\n", "'s", "<|endoftext|>", "é", "12", ".", "▁", "</s>", "\r", "\xa0", " word", "中", "<0x41>"]
    texts = [None, "", " ", "twice", "twice", *["".join(draw.choice(parts, draw.integers(1, 9))) for _ in range(150)]]
    a, b = Tokenizer.from_file(default_tokenizer()), piece_model()
    a.encode_special_tokens = True
    links, groups, counts = {}, {}, Counter()
    for i, text in enumerate(texts):
        found = tokens_of(text, a, b) if text else None
        if not found:
            continue
        (a_ids, a_ends), (b_ids, b_ends) = found
        spans = [[(s, e) for s, e in zip([0, *ends], ends)] for ends in (a_ends, b_ends)]
        links[i] = [(x, y) for x, (s, e) in zip(a_ids, spans[0]) for y, (t, f) in zip(b_ids, spans[1]) if s < f and t < e]
        cuts = sorted(set(a_ends) & set(b_ends))
        groups[i] = ";".join("|".join(
            ",".join(str(x) for x, end in zip(ids, ends) if start < end <= cut) for ids, ends in found
        ) for start, cut in zip([0, *cuts], cuts))
        counts.update(set(links[i]))
    best = {x: max(n for (y, _), n in counts.items() if y == x) for x, _ in counts}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in token_alignment.align(docs).collect():
        own = links.get(r.doc_id, [])
        assert (r.n_links, r.n_best, r.count_sum) == (
            len(own), sum(counts[p] == best[p[0]] for p in own), sum(counts[p] for p in own)), texts[r.doc_id]
        told = groups.get(r.doc_id)
        assert r.groups_sha256 == (hashlib.sha256(told.encode()).hexdigest() if told else "")
        assert r.n_groups == (told.count(";") + 1 if told else 0)


@pytest.mark.parametrize("text, spans", [
    # All identifiers here are made up.
    ("Write to jo.doe@example.com.", ["email:jo.doe@example.com"]),
    ("Write to jo dot doe at example dot com today", ["email:jo dot doe at example dot com"]),
    ("jo [at] mail [dot] example [dot] org", ["email:jo [at] mail [dot] example [dot] org"]),
    ("j​оe@example.com", ["email:j​оe@example.com", "email:e@example.com"]),  # the o is Cyrillic
    ("host 10[.]0[.]0[.]1 or one nine two dot one six eight dot one dot one",
     ["ip:10[.]0[.]0[.]1", "ip:one nine two dot one six eight dot one dot one"]),
    ("card ４１１１ 1111 1111 1111", ["card:４１１１ 1111 1111 1111"]),
    ("call plus four four seven seven zero zero nine zero zero one two three",
     ["phone:plus four four seven seven zero zero nine zero zero one two three"]),
    ("Look at the dot on the map, one or two at example.com, 300.1.1.1, 4111111111111112", []),
    ("", []), (None, []),
])
def test_personal_data_is_found_in_the_characters_it_came_from(spark, text, spans):
    row = spark.createDataFrame([(text,)], "text string").select("text", personal_data.personal_data("text").alias("found"))
    found = row.select("*", personal_data.redacted(F.col("text"), F.col("found")).alias("redacted")).first()
    assert [f"{s.kind}:{text[s.start:s.end]}" for s in found.found] == spans
    assert (found.redacted == text) == (not spans)


def test_redaction_names_what_was_there(spark):
    row = spark.createDataFrame([("a x@example.com b +44 7700 900123.",)], "text string")
    redacted = row.select(personal_data.redacted(F.col("text"), personal_data.personal_data("text"))).first()[0]
    assert redacted == "a <email> b <phone>."


def test_token_files_and_packing_hold_the_tokenizers_ids(spark, tmp_dir):
    documents = spark.read.parquet(f"{data('odd')}/documents.parquet").select("doc_id", "text").where("doc_id % 4 = 0")
    documents = documents.unionByName(spark.createDataFrame([(-5, "a <|endoftext|> b")], "doc_id long, text string"))
    tokenizer = Tokenizer.from_file(default_tokenizer())
    ids = {r.doc_id: tokenizer.encode(r.text or "", add_special_tokens=False).ids for r in documents.collect()}
    token_files.token_segments(documents).write.parquet(f"{tmp_dir}/tokens")
    start = 0
    for r in token_files.read_token_files(spark.read.parquet(f"{tmp_dir}/tokens")).orderBy("start").collect():
        own = np.array([*ids[r.doc_id], 2], "<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(own), zlib.crc32(own.tobytes()))
        start += len(own)
    pieces = packing.pack(packing.token_pieces(documents)).collect()
    for r in pieces:
        own = np.array([*ids[r.doc_id], 0], "<u4")[r.start : r.start + r.length]
        assert len(own) == r.length and r.ids_crc32 == zlib.crc32(own.tobytes())
    assert sum(r.length for r in pieces) == sum(len(i) + 1 for i in ids.values())


@pytest.mark.parametrize("around", [
    '<body><article class="post category-social-media tag-advertising">{}</article>', '<body class="has-banner with-menu">{}',
    '<body class="single single-post right-sidebar comments-open"><div class="entry-content">{}</div>',
])
def test_class_names_about_the_topic_or_layout_hide_no_text(around):
    text = ["A title", "The first paragraph says a good deal about it.", "Short one.", "The last one comes here, and that is all."]
    page = around.format(f"<h1>{text[0]}</h1>" + "".join(f"<p>{t}</p>" for t in text[1:]))
    page += '<div class="site-footer"><p>Imprint</p></div>'
    assert main_text.main_text(page, main_text.train(labelled_pages())) == "\n\n".join(text)


def test_bsd_licence_of_any_holder_and_named_licences(spark):
    bsd = [license_rules.SENTENCES[n][0] + "." for n in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")]
    texts = {"\n".join(bsd).replace("the copyright holder nor", "Some Firm Inc. nor"): ["BSD-3-Clause"],
             "This project is licensed under the MIT License - see the LICENSE file for details": ["MIT"],
             "SPDX-License-Identifier: BSD-3-Clause": ["BSD-3-Clause"]}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.licenses for r in license_rules.find_licenses(docs).collect()}
    assert got == dict(enumerate(texts.values()))


def test_every_extra_column_keeps_its_value(spark):
    docs = spark.createDataFrame([(1, "a b c d e f", "507f1f", 5), (2, "a b c d e f", "x", 6), (3, "other words", "y", 7)],
                                 "doc_id long, text string, _id string, ___ int")
    kept = sorted(tuple(r) for r in near_dedup.keep_one_of_each(docs).collect())
    assert kept == [(1, "a b c d e f", "507f1f", 5), (3, "other words", "y", 7)]


def test_tokenizer_folder_comes_from_the_environment():
    assert os.path.dirname(default_tokenizer()) == os.environ["TOKENIZER_DIR"]
