"""What each corpus job returns, against plain Python over small tables, and over empty ones."""

import hashlib
import os
import re
import zlib

import numpy as np
import pytest

import corpus_pipeline
from rillflow.llm import (byte_bpe, decontamination, embedding_dedup, filter_interactions, jaccard_join, language_id, quality,
                          repeated_passages, secret_scan, sharding, source_divergence, toxicity)
from rillflow.sources.tables import read_table

JOBS = [jaccard_join.similar_documents_job, toxicity.score_toxicity_job, language_id.identify_languages_job,
        decontamination.find_leaks_job, quality.score_quality_job, byte_bpe.tokenize_job, secret_scan.find_secrets_job,
        sharding.shard_documents_job, embedding_dedup.link_embeddings_job, source_divergence.compare_sources_job,
        filter_interactions.audit_filters_job, repeated_passages.remove_repeats_job]
TABLES = {"documents": "doc_id long, text string, lang string, source string",
          "labels": "doc_id long, quality int, toxic int", "benchmark": "item_id long, text string",
          "embeddings": "vec_id long, embedding array<float>, label int"}


def made_up_documents():
    """Made-up rows: two vocabularies, credentials, nulls, equal texts and a repeated row."""
    rng = np.random.default_rng(11)
    rows = []
    for i in range(160):
        words = [("ab%d" if i % 2 else "xy%d") % rng.integers(60) for _ in range(int(rng.integers(5, 60)))]
        if i % 9 == 0:
            words.insert(2, f"password={rng.bytes(6).hex()} AKIA{'Q7' * 9} token: short {rng.bytes(14).hex()} é")
        rows.append((i, " ".join(words), "aa" if i % 2 else "bb", f"s{i % 3}"))
    return [*rows, (200, None, "aa", None), (201, "", None, "s1"), (202, " \n", "aa", "s1"), (203, rows[3][1], "aa", "s2"), rows[5]]


def save(spark, folder, **rows):
    for name, schema in TABLES.items():
        spark.createDataFrame(rows.get(name, []), schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    documents = made_up_documents()
    labels = [(d[0], d[0] % 2, int(d[0] % 4 == 0)) for d in dict.fromkeys(documents)]
    passages = [(7, documents[10][1]), (8, "nothing like it in any text at all"), (9, None)]
    return save(spark, str(tmp_path_factory.mktemp("tables")), documents=documents, labels=labels, benchmark=passages)


def remainder(doc_id, divisor):
    return zlib.crc32(str(doc_id).encode()) % divisor


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty_tables_give_no_rows(spark, tmp_path, job):
    assert job(spark, save(spark, str(tmp_path))).count() == 0


def test_every_stage_takes_an_empty_table(spark, tmp_path):
    folder = save(spark, str(tmp_path))
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, read_table(spark, folder, "documents"), folder).count() == 0, name


@pytest.mark.parametrize("job,limit", [(toxicity.score_toxicity_job, 0.5), (quality.score_quality_job, 0.3)])
def test_scores_cover_every_row(spark, base, job, limit):
    found = job(spark, base).collect()
    assert sorted(r.doc_id for r in found) == sorted(d[0] for d in made_up_documents())
    for r in found:
        assert r.held_out == (remainder(r.doc_id, 5) == 0) and 0 <= r.score <= 1 and r.predicted == int(r.score >= limit)


def test_languages_cover_every_row(spark, base):
    found = language_id.identify_languages_job(spark, base).collect()
    texts = {d[0]: d for d in made_up_documents()}
    assert len(found) == len(made_up_documents())
    for r in found:
        assert r.held_out == (remainder(r.doc_id, 3) == 1) and 0 <= r.score <= 1
        assert r.lang_pred == (texts[r.doc_id][2] if (texts[r.doc_id][1] or "").strip() else "und")


def test_fixed_spans_equal_the_patterns(spark, base):
    kinds = {"assign": (re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 6),
             "access": (re.compile(r"AKIA[A-Z0-9]+"), 20), "hex": (re.compile(r"[0-9a-f]+"), 24)}
    expected = []
    for doc_id, text, *_ in made_up_documents():
        spans = [(m.start(), n, f"{kind}:{m.start()}:{m.end()}") for n, (kind, (pattern, least)) in enumerate(kinds.items())
                 for m in pattern.finditer(text or "") if len(m[m.re.groups]) >= least]
        counts = [sum(n == k for _, n, _ in spans) for k in range(3)]
        expected.append((doc_id, *counts, hashlib.sha256(",".join(s[2] for s in sorted(spans)).encode()).hexdigest()))
    found = secret_scan.find_secrets_job(spark, base).select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256")
    assert sorted(map(tuple, found.collect())) == sorted(expected) and any(row[1] and row[2] and row[3] for row in expected)


def test_shards_have_every_row_once(spark, base):
    found = sharding.shard_documents_job(spark, base).collect()
    texts = [(d[0], (d[1] or "").encode()) for d in made_up_documents()]
    assert sorted((r.doc_id, r.size, r.text_crc32) for r in found) == sorted((i, len(t) + 8, zlib.crc32(t)) for i, t in texts)
    for shard in {r.shard for r in found}:
        slots = sorted(r.slot for r in found if r.shard == shard)
        assert 0 <= shard < 24 and slots == list(range(len(slots)))


def test_leaks_equal_laying_each_passage_over_each_text(spark, base):
    """A passage is found where 13 of its words in a row, or all of a shorter one, agree in four of five."""
    def split(text):
        return re.findall(r"[^\W_]+", (text or "").lower())

    expected = set()
    for item_id, passage in [(7, made_up_documents()[10][1]), (8, "nothing like it in any text at all")]:
        passage = split(passage)
        span = min(13, len(passage))
        for doc_id, text, *_ in made_up_documents():
            text = split(text)
            if any(sum(a == b for a, b in zip(passage[i:i + span], text[j:j + span])) >= 0.8 * span
                   for i in range(len(passage) - span + 1) for j in range(len(text) - span + 1)):
                expected.add((doc_id, item_id))
    found = decontamination.find_leaks_job(spark, base)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected and expected
