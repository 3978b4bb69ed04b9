"""The named queries and the pipeline over whole folders of tables, one of them with nulls and repeated rows."""

import base64
import hashlib
import os
import zlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from tickframe.llm import queries
from tickframe.storage import scratch_path

#: Table and first columns of the queries that return one row for each row of a table.
ONE_ROW_EACH = {
    queries.archive_round_trip: ("pages", "page_id payload_bytes:bigint payload_digest:string record_type:string refers_to"),
    queries.simhash_groups: ("documents", "doc_id fingerprint:string component_id"),
    queries.held_out_language_scores: (
        "documents",
        "doc_id held_out:boolean n_tokens:bigint n_known:bigint train_tokens:bigint base_score:double score:double",
    ),
    queries.text_quality: (
        "documents",
        "doc_id n_words:bigint word_chars:bigint n_symbols:bigint n_dup_lines:bigint n_repeat_words:bigint base_failed:boolean kept:boolean",
    ),
    queries.toxicity_scores: ("documents", "doc_id held_out:boolean score:double predicted:int"),
    queries.url_verdicts: ("pages", "page_id host:string path:string rule:string verdict:string"),
    queries.word_piece_counts: ("documents", "doc_id"),
    queries.license_notices: (
        "documents",
        "doc_id n_words:bigint n_base:bigint first_word:bigint last_word:bigint base_labels:string labels:string score:double",
    ),
}


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("query", ONE_ROW_EACH, ids=lambda q: q.__name__)
def test_one_row_for_each_row_of_the_table(spark, tables, query):
    table, columns = ONE_ROW_EACH[query]
    source = spark.read.parquet(f"{tables}/{table}.parquet")
    key = "page_id" if table == "pages" else "doc_id"
    found = query(spark, tables)
    types = dict(found.dtypes)
    for name, _, kind in (c.partition(":") for c in columns.split()):
        assert types[name] == (kind or dict(source.dtypes)[key]), name
    assert Counter(r[0] for r in found.select(key).collect()) == Counter(r[0] for r in source.select(key).collect())


def test_archive_query_follows_its_rule(spark, tables):
    pages = [(r.page_id, (r.html or "").encode()) for r in spark.read.parquet(f"{tables}/pages.parquet").collect()]
    first = {}
    for page, payload in pages:
        if page is not None:
            first[payload] = min(page, first.get(payload, page))
    want = Counter()
    for page, payload in pages:
        leads = payload not in first or first[payload] == page
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        want[page, len(payload), digest, "response" if leads else "revisit", None if leads else first[payload]] += 1
    assert Counter(tuple(r)[:5] for r in queries.archive_round_trip(spark, tables).collect()) == want


def test_toxicity_query_finds_held_out_documents(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    toxic = {r.doc_id: r.toxic for r in spark.read.parquet(f"{tables}/labels.parquet").collect()}
    rows = queries.toxicity_scores(spark, tables).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and r.predicted == (r.score >= 0.3) for r in rows)
    held = [r for r in rows if r.held_out and toxic.get(r.doc_id) is not None]
    clean = [r for r in held if not toxic[r.doc_id]]
    assert sum(r.predicted for r in clean) <= 0.03 * len(clean)


def _rows_of(matrix):
    """For each row of a packed matrix the documents that have a piece in it."""
    rows = [[] for _ in range(matrix.n_rows)]
    for begin, doc, offset in zip(matrix.segment_ends, matrix.doc_ids, matrix.doc_offsets):
        if offset >= 0:
            rows[begin // matrix.length].append((doc, offset))
    return rows


def test_pipeline_packs_what_its_stages_keep(spark, tables, monkeypatch):
    source, given = spark.read.parquet(f"{tables}/documents.parquet"), {}

    def watched(name, stage):
        def call(spark, docs, tables_dir):
            given[name] = docs
            return stage(spark, docs, tables_dir)

        return name, call

    monkeypatch.setattr(corpus_pipeline, "STAGES", [watched(*s) for s in corpus_pipeline.STAGES])
    packed = corpus_pipeline.run(spark, tables).collect()
    assert list(given) == ["quality", "near_duplicates", "benchmark_leaks", "mix", "pack"]
    assert all(docs.columns == source.columns for docs in given.values())
    kept = [{r.doc_id for r in docs.select("doc_id").collect()} for docs in given.values()]
    assert all(later <= earlier for earlier, later in zip(kept, kept[1:]))
    owners = {doc for m in packed for doc in m.doc_ids if doc is not None}
    assert owners and owners == kept[-1] - {None}
    for m in packed:
        assert len(np.frombuffer(m.ids, "<i4")) == m.n_rows * m.length == m.segment_ends[-1]


def test_pipeline_bears_tables_without_rows(spark, tables):
    root = scratch_path(spark, "no-documents")
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{tables}/{name}.parquet").limit(0).write.parquet(f"{root}/{name}.parquet")
    assert corpus_pipeline.run(spark, root).count() == 0


def test_pipeline_never_packs_a_document_twice_into_one_row(spark):
    """Little text in a heavy leaf is taken four times."""
    rng = np.random.default_rng(3)
    word = lambda: "".join(rng.choice(list("abcdefghijklmnop"), 6))
    rows = [(i, " ".join(word() for _ in range(80)) + ".", "en" if i < 60 else "it", f"src{i % 2}", 560) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    times = Counter(r.doc_id for r in mixed.collect())
    assert max(times.values()) == 4
    packed = corpus_pipeline.pack_tokens(spark, mixed, "").collect()
    assert Counter(doc for m in packed for row in _rows_of(m) for doc, at in row if at == 0) == times
    for m in packed:
        pieces = [p for row in _rows_of(m) for p in row]
        assert len(pieces) == len(set(pieces))
