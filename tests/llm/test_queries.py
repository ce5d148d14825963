"""The corpus queries over a whole small table: one row per document, or one
per piece, and the figures that two queries share agree."""

from __future__ import annotations

import hashlib

import pytest

from bracketeer.llm import queries


@pytest.fixture(scope="module")
def results(spark, sf_dir):
    names = ["language_predictions", "personal_data", "exact_copies", "packed_sequences", "near_copies", "balanced_shards",
             "encoding_round_trip", "quality_ledger", "token_totals", "repeated_passages"]
    return {n: getattr(queries, n)(spark, sf_dir).toPandas().sort_values("doc_id").reset_index(drop=True) for n in names}


def test_queries_cover_every_document(spark, sf_dir, results):
    docs = queries.documents(spark, sf_dir).toPandas().sort_values("doc_id")
    for name, found in results.items():
        if name != "packed_sequences":
            assert found["doc_id"].tolist() == docs["doc_id"].tolist(), name
    assert set(results["packed_sequences"]["doc_id"]) == set(docs["doc_id"])


def test_shared_figures_agree(results):
    tokens, trip = results["token_totals"], results["encoding_round_trip"]
    assert tokens["n_tokens"].tolist() == trip["n_tokens"].tolist()
    assert tokens["n_bytes"].tolist() == results["repeated_passages"]["n_bytes"].tolist()
    assert (results["balanced_shards"]["size"] - 1).tolist() == tokens["n_bytes"].tolist()
    assert results["near_copies"]["fingerprint"].str.fullmatch("[0-9a-f]{16}").all()


def test_personal_data_digest(results):
    found = results["personal_data"]
    assert found[["n_email", "n_ip", "n_card", "n_phone"]].sum().min() > 0
    for r in found.itertuples():
        base = [s for s in r.spans.split(",") if s.split(":")[0] in ("email", "ip", "card", "phone")]
        assert r.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert len(base) == r.n_email + r.n_ip + r.n_card + r.n_phone
