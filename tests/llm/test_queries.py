"""Result columns of the corpus queries against plain versions, and the whole pipeline, on the smallest tables."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import corpus_pipeline
import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from dialtone.llm import queries

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
RULES = [("assign", re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                               re.IGNORECASE | re.ASCII), 12),
         ("access", re.compile(r"()AKIA[A-Z0-9]+"), 18), ("hex", re.compile(r"()[0-9a-f]+"), 16)]


@pytest.fixture(scope="module")
def texts(spark, small_dir):
    return {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}


def checksum(doc_id, folds):
    return zlib.crc32(str(doc_id).encode()) % folds


def test_fingerprints_and_components(spark, small_dir, texts):
    found = {r["doc_id"]: r for r in queries.duplicate_components(spark, small_dir).collect()}
    prints = {}
    for doc_id, text in texts.items():
        words = WORD.findall(text.encode().lower())
        shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = np.array([xxhash.xxh64_intdigest(s, 42) for s in shingles], np.uint64)
        set_bits = [int((hashes >> np.uint64(b) & np.uint64(1)).sum()) * 2 > len(hashes) for b in range(64)]
        prints[doc_id] = sum(1 << b for b, on in enumerate(set_bits) if on)
        assert found[doc_id]["fingerprint"] == f"{prints[doc_id]:016x}"
    component = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            least = min(component[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4)
            changed |= least < component[a]
            component[a] = min(component[a], least)
    assert {i: r["component_id"] for i, r in found.items()} == component


def test_digest_of_rule_based_credentials(spark, small_dir, texts):
    for r in queries.document_credentials(spark, small_dir).collect():
        spans = []
        for order, (kind, rule, least) in enumerate(RULES):
            for m in rule.finditer(texts[r["doc_id"]]):
                if len(m[1] or m[0]) >= least:
                    spans.append((m.start(), order, f"{kind}:{m.start()}:{m.end()}"))
        listed = [text for *_, text in sorted(spans)]
        assert r["base_sha256"] == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert [r["n_assign"], r["n_access"], r["n_hex"]] == [sum(s.startswith(k) for s in listed) for k, *_ in RULES]
        assert set(listed) <= set(r["spans"].split(",")) | {""}


def test_pieces_hold_every_token_once(spark, small_dir, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in queries.packed_documents(spark, small_dir).collect():
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert pieces.keys() == texts.keys()
    for doc_id, own in pieces.items():
        ids, at = np.array([*tokenizer.encode(texts[doc_id], add_special_tokens=False).ids, 1], "<u4"), 0
        for r in sorted(own, key=lambda r: r["start"]):
            assert r["start"] == at and r["doc_tokens"] == len(ids)
            at += r["length"]
            assert r["ids_crc32"] == zlib.crc32(ids[r["start"]:at].tobytes())
        assert at == len(ids)
    for parts in sequences.values():
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 2048


def test_mix_takes_whole_copies_near_the_targets(spark, small_dir, texts):
    rows = queries.source_mixture(spark, small_dir).collect()
    assert {r["doc_id"]: r["size"] for r in rows} == {i: len(WORD.findall(t.encode())) for i, t in texts.items()}
    assert all(r["taken"] in (0, r["size"], 2 * r["size"]) for r in rows)
    assert all(r["target"] <= 2 * r["source_size"] for r in rows)


def test_held_out_flags_and_predictions(spark, small_dir, texts):
    toxic = queries.document_toxicity(spark, small_dir).collect()
    assert {r["doc_id"]: r["held_out"] for r in toxic} == {i: checksum(i, 4) == 2 for i in texts}
    assert all(r["predicted"] == (r["score"] >= 0.3) and 0 <= r["score"] <= 1 for r in toxic)
    languages = queries.document_languages(spark, small_dir).collect()
    assert {r["doc_id"]: r["held_out"] for r in languages} == {i: checksum(i, 5) == 0 for i in texts}
    assert all((r["lang_pred"] == "und") == (not re.search(r"[^\W\d_]", texts[r["doc_id"]])) for r in languages)


def test_pipeline_from_documents_to_sequences(spark, small_dir, texts):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    columns, kept = docs.columns, docs
    for _, stage in corpus_pipeline.STAGES[:3]:
        before, kept = {r["doc_id"] for r in kept.collect()}, stage(spark, kept, small_dir)
        assert kept.columns == columns and {r["doc_id"] for r in kept.collect()} <= before
    clean = {r["doc_id"]: r["text"] for r in kept.collect()}
    assert 0 < len(clean) < len(texts) and not any(re.search(r"AKIA[A-Z0-9]{14}", t) for t in clean.values())
    packed = Counter(r["doc_id"] for r in corpus_pipeline.run(spark, small_dir).collect())
    assert packed and packed.keys() <= clean.keys()
