"""Corpus jobs over whole tables, compared with plain Python."""

import hashlib
import math
import os
import struct
import zlib

import pytest

from intentarena.llm import jobs, licenses, passages
from tests.llm import plain


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def docs(spark, folder):
    return [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]


def test_mix_meets_its_targets(spark, folder):
    rows = jobs.source_mix(spark, folder).collect()
    source = {r.doc_id: r.source for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    assert len(rows) == len(source)
    by = {}
    for r in rows:
        size, target, taken, most = by.get(source[r.doc_id], (0, 0, 0, 0))
        by[source[r.doc_id]] = size + r.size, r.target, taken + r.taken, max(most, r.size)
        assert r.taken <= 3 * r.size
    total = sum(x[0] for x in by.values())
    assert math.isclose(sum(x[1] for x in by.values()), total)
    names = sorted(by, key=lambda s: (s is None, s or ""))
    level = {t / (i % 3 + 1) for i, (s, t, _, _) in enumerate(by[n] for n in names) if t < 3 * s * (1 - 1e-9)}
    assert max(level) - min(level) < 1e-6 * max(level)
    for size, target, taken, most in by.values():
        assert abs(taken - target) <= max(most, 0.01 * size)
    assert sorted(map(tuple, rows)) == sorted(map(tuple, jobs.source_mix(spark, folder).collect()))


def test_packing_keeps_every_token(spark, folder, docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = jobs.packed_documents(spark, folder).collect()
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault(p.doc_id, []).append(p)
        by_sequence.setdefault(p.sequence_id, []).append(p)
    assert len(by_doc) == len(docs)
    for doc_id, text in docs:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        own = sorted(by_doc[doc_id], key=lambda p: p.piece)
        assert [p.piece for p in own] == list(range(len(own))) and sum(p.length for p in own) == len(ids)
        assert all(p.length == 2048 for p in own[1:])
        for p in own:
            part = ids[p.start : p.start + p.length]
            assert p.ids_crc32 == zlib.crc32(struct.pack(f"<{len(part)}I", *part))
    for own in by_sequence.values():
        at = 0
        for p in sorted(own, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= 2048
    assert len(by_sequence) <= 1.02 * math.ceil(sum(p.length for p in pieces) / 2048) + 1


def test_url_verdicts(spark, folder):
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url").collect()
    want = sorted((p.page_id, *plain.url_verdict(p.url, jobs.URL_RULES)) for p in pages)
    assert sorted(map(tuple, jobs.url_verdicts(spark, folder).collect())) == want


def test_license_phrases_and_likeness(spark, folder, docs):
    found = {r.doc_id: r for r in jobs.license_labels(spark, folder).collect()}
    assert len(found) == len(docs)
    for doc_id, text in docs:
        r = found[doc_id]
        want = plain.phrase_report(text, licenses.PHRASES)
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == want
        assert set(r.base_labels.split(",")) <= set(r.labels.split(",")) | {""}
        assert ("gpl-3" in r.labels) == ("GNU General Public License, version 3" in text)


def test_nearest_vectors(spark, folder):
    vectors = [(r.vec_id, [math.floor(1024 * x) for x in r.embedding]) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    found = {}
    for r in sorted(jobs.nearest_vectors(spark, folder).collect(), key=lambda r: r["rank"]):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert found == plain.nearest(vectors, 10)


def test_toxicity_on_held_out_documents(spark, folder):
    toxic = {r.doc_id: r.toxic for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = jobs.toxicity_scores(spark, folder).collect()
    assert all(0 <= r.score <= 1 and r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in rows)
    held = [(r.predicted, toxic[r.doc_id]) for r in rows if r.held_out and r.doc_id in toxic]
    hits = sum(p and t for p, t in held)
    assert hits >= 0.8 * sum(t for _, t in held) and hits >= 0.8 * sum(p for p, _ in held)


def test_personal_data(spark, folder, docs):
    found = {r.doc_id: r for r in jobs.personal_data(spark, folder).collect()}
    for doc_id, text in docs:
        spans = plain.personal_data(text)
        r = found[doc_id]
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(sum(s[0] == k for s in spans) for k in ("email", "ip", "card", "phone"))
        base = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        assert r.base_sha256 == hashlib.sha256(base.encode()).hexdigest()
        assert r.spans.startswith(base)


def test_near_duplicate_groups(spark, folder, docs):
    want = plain.components(docs, 2, 80)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jobs.near_duplicate_groups(spark, folder).collect()}
    assert found == want


def test_repeated_passages_stay_once(spark, folder, docs):
    rows = {r.doc_id: r for r in jobs.texts_without_repeats(spark, folder).collect()}
    lines = {}
    for doc_id, text in docs:
        for line in set((text or "").split("\n")):
            if len(line.split()) > 50:
                lines.setdefault(line, []).append(doc_id)
    for line, holders in lines.items():
        if len(holders) > 1:
            assert [d for d in holders if line in rows[d].text] in ([min(holders)], [])
    for doc_id, text in docs:
        r, kept, at = rows[doc_id], [], 0
        for span in r.removed:
            kept.append(text[at : span.start])
            at = span.end
        assert r.text == "".join(kept) + text[at:]
    assert {d: r.text for d, r in rows.items()} == plain.without_repeats(docs, r"[^\n.!?]*(?:[.!?]+|\n)|[^\n.!?]+", 25)


def test_every_repeated_line_goes(spark, folder, docs):
    found = passages.remove_repeats(spark.read.parquet(f"{folder}/documents.parquet")).collect()
    assert {r.doc_id: r.text for r in found} == plain.without_repeats(docs)
