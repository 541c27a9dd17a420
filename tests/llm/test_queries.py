"""Tests for the queries and the pipeline against the sample corpus."""

import re
from hashlib import sha256
from zlib import crc32

import duckdb
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from cohortkit.llm import queries
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    pack_token_ids,
    passes_luhn,
    generate_text,
    collect_sorted_tuples,
)
from tests.support import assert_same_rows, create_df, to_mapping, to_records


@pytest.fixture(scope="module")
def texts(sample_delivery) -> dict:
    return to_mapping(
        pq.read_table(f"{sample_delivery}/documents.parquet"), "doc_id", "text"
    )


@pytest.mark.parametrize("query", [queries.repeated_passages, queries.benchmark_leaks])
def test_queries_match_reference_sql(spark, sample_delivery, query):
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{sample_delivery}/{name}.parquet").create_view(
                name
            )
        expected = connection.sql(
            queries.load_reference_sql(query.__name__)
        ).to_arrow_table()
    assert_same_rows(query(spark, sample_delivery), expected)


def test_token_queries_match_reference_tokenizer(spark, sample_delivery, texts):
    counting_tokenizer, training_tokenizer = (
        Tokenizer.from_file(queries.tokenizer_path(name))
        for name in (queries.COUNTING_TOKENIZER, queries.TRAINING_TOKENIZER)
    )
    counts, checksums, digests, start = [], [], [], 0
    for id_, text in sorted(texts.items()):
        count, ids = (
            len(counting_tokenizer.encode(text)),
            training_tokenizer.encode(text).ids,
        )
        decoded = training_tokenizer.decode(ids, skip_special_tokens=False).encode()
        counts.append((id_, len(text.encode()), count, count > 1024))
        checksums.append((id_, start, len(ids) + 1, crc32(pack_token_ids([*ids, 2]))))
        digests.append(
            (
                id_,
                len(ids),
                *(sha256(x).hexdigest() for x in (pack_token_ids(ids), decoded)),
            )
        )
        start += len(ids) + 1
    assert collect_sorted_tuples(
        queries.token_counts(spark, sample_delivery), "*"
    ) == sort_rows(counts)
    assert collect_sorted_tuples(
        queries.token_store_checksums(spark, sample_delivery), "*"
    ) == sort_rows(checksums)
    assert collect_sorted_tuples(
        queries.bpe_round_trip(spark, sample_delivery), "*"
    ) == sort_rows(digests)


def test_language_model_beats_unigram_baseline_on_held_out_texts(
    spark, sample_delivery
):
    held_out = to_records(
        queries.language_model_scores(spark, sample_delivery).filter("held_out")
    )
    assert sum(row["score"] - row["base_score"] for row in held_out) > 0


def test_classifier_is_accurate_on_held_out_labels(spark, sample_delivery):
    scores = queries.quality_scores(spark, sample_delivery).filter("held_out")
    labeled_scores = scores.join(
        queries.table(spark, sample_delivery, "labels"), "doc_id"
    )
    positive_rates = to_mapping(
        labeled_scores.groupBy("quality").avg("predicted"), "quality", "avg(predicted)"
    )
    assert positive_rates[1] >= 0.98 and positive_rates[0] <= 0.1


def test_fingerprints_match_for_equal_texts_and_rarely_collide(
    spark, sample_delivery, texts
):
    fingerprints = to_mapping(
        queries.document_fingerprints(spark, sample_delivery), "doc_id", "fingerprint"
    )
    distinct_count = len(set(texts.values()))
    assert len({(texts[id_], fingerprints[id_]) for id_ in texts}) == distinct_count
    assert len(set(fingerprints.values())) > 0.97 * distinct_count


def test_each_stage_takes_effect(spark, sample_delivery, texts, tmp_path):
    result = corpus_pipeline.run(spark, sample_delivery, str(tmp_path))
    tables = [pq.read_table(tmp_path / name) for name, _ in corpus_pipeline.STAGES[:-1]]
    columns = queries.table(spark, sample_delivery, "documents").columns
    assert all(table.column_names == columns for table in tables)
    filtered, deduplicated, decontaminated, pseudonymized = (
        to_mapping(table, "doc_id", "text") for table in tables
    )
    assert (
        texts.items() > filtered.items() > deduplicated.items() > decontaminated.items()
    )
    assert (
        decontaminated.keys()
        == pseudonymized.keys()
        == to_mapping(result, "doc_id", "n_tokens").keys()
    )
    assert len(set(deduplicated.values())) == len(deduplicated)

    benchmark_items = pq.read_table(f"{sample_delivery}/benchmark.parquet")[
        "text"
    ].to_pylist()
    contaminated_ids = {
        id_
        for id_, text in deduplicated.items()
        if any(item in text for item in benchmark_items)
    }
    assert contaminated_ids and not contaminated_ids & decontaminated.keys()
    pii_pattern = re.compile(r"\S+@\S+|\+1 \(\d+\) [\d-]+|\b\d{16}\b|\b(?:\d+\.){3}\d+")
    for id_, text in decontaminated.items():
        pii_values = [
            x for x in pii_pattern.findall(text) if not x.isdigit() or passes_luhn(x)
        ]
        assert (pseudonymized[id_] == text) == (not pii_values)
        assert not any(value in pseudonymized[id_] for value in pii_values)


@pytest.mark.parametrize("rows", [[], make_edge_case_rows()], ids=["empty", "odd"])
def test_pipeline_handles_empty_and_edge_case_tables(spark, tmp_path, rows):
    docs = documents(spark, rows)
    tables = {
        "documents": docs.withColumn("n_chars", docs["doc_id"]),
        "labels": create_df(spark, "doc_id long, quality int", [(1, 1), (2, None)]),
        "benchmark": create_df(
            spark,
            "item_id long, text string",
            [(1, generate_text(4, 40)), (None, None)],
        ),
    }
    for name, table in tables.items():
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    output_ids = [
        id_
        for (id_,) in collect_sorted_tuples(
            corpus_pipeline.run(spark, str(tmp_path)), "doc_id"
        )
    ]
    assert sorted(output_ids) == ([-2, *range(2, 11), 50] if rows else [])


def test_invalid_utf8_decodes_to_replacement_character(spark, sample_delivery):
    # Deliberately corrupted text: 0xFF never occurs in UTF-8.
    raw = create_df(
        spark,
        "doc_id long, text binary",
        [(1, b"a \xff b"), (2, "a \ufffd b".encode())],
    )
    docs = raw.withColumn("text", raw["text"].cast("string"))
    assert collect_sorted_tuples(
        corpus_pipeline.deduplicate(spark, docs, sample_delivery), "doc_id"
    ) == [(1,)]
    assert (
        len(set(collect_sorted_tuples(queries.encode_and_decode(docs), "ids_sha256")))
        == 1
    )
