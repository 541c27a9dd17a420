from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortkit.llm import language_model, repeats
from cohortkit.llm.language_model_fit import fit_katz
from cohortkit.llm.ngram_tables import NGRAMS
from cohortkit.llm.support import corpus
from cohortkit.llm.support.blocks import RecordType
from cohortkit.llm.support.groups import salted_join
from cohortkit.llm.support.words import Words
from tests.llm.corpus import documents, generate_text, words_of
from tests.support import column


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("ab \t\n\v\x1c\xa0é"), min_size=1))
def test_word_splitting_and_window_hashing(texts):
    words = Words.of(pa.array(["skipped", *texts])[1:])
    decoded = words.vocabulary.take(words.indices).to_pylist()
    assert [decoded[a:b] for a, b in pairwise(words.offsets)] == [*map(words_of, texts)]
    _, starts = words.windows(2)
    windows = [tuple(decoded[start : start + 2]) for start in starts]
    hashes = words.run_hashes(starts, starts + 2).tolist()
    assert len(set(windows)) == len(set(hashes)) == len(set(zip(windows, hashes)))


def test_chunking_preserves_texts_and_order(monkeypatch):
    monkeypatch.setattr(corpus, "CHUNK_BYTES", 100)
    texts = ["", *["x" * 30] * 20, "y" * 950, "", "z"]
    chunks = [
        x["text"].to_pylist()
        for x in corpus.text_chunks([pa.record_batch({"text": texts})])
    ]
    assert sum(chunks, []) == texts
    assert all(0 < len(chunk) <= 6 for chunk in chunks)


def test_unpack_returns_only_matching_record_type():
    first_type = RecordType("first", key=np.uint64, share=float)
    second_type = RecordType("second", flag=bool)
    buckets = np.array([2**40, 3, 2**40])
    keys = np.array([2**64 - 1, 0, 7], np.uint64)
    blocks = first_type.pack(buckets, keys, np.array([0.1, 0.2, 0.3]))
    assert blocks["bucket"].to_pylist() == [3, 2**40]
    assert [x.tolist() for x in first_type.unpack(blocks[1:])] == [
        [2**64 - 1, 7],
        [0.1, 0.3],
    ]
    assert [x.tolist() for x in second_type.unpack(blocks)] == [[]]


def test_salted_join_distributes_hot_key_across_partitions(spark, spread_out):
    df = spark.range(9_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    joined_df = salted_join(df, df.groupBy("key").count(), "key", "id")
    partition_sizes = Counter(
        column(joined_df.selectExpr("spark_partition_id() AS task"), "task")
    )
    assert partition_sizes.total() == 9_000 and max(partition_sizes.values()) < 2_200


def compute_max_partition_share(blocks: pa.Table, record_type: RecordType) -> float:
    bucket_sizes = Counter()
    for index, bucket in enumerate(blocks["bucket"].to_pylist()):
        bucket_sizes[bucket] += len(record_type.unpack(blocks.slice(index, 1))[0])
    return max(bucket_sizes.values()) / bucket_sizes.total()


def test_passage_in_every_document_does_not_skew_buckets():
    chunk = pa.record_batch(
        {"doc_id": range(2_000), "text": [generate_text(1, 13)] * 2_000}
    )
    blocks = pa.Table.from_batches(repeats._emit_occurrences(13, 16, chunk))
    assert compute_max_partition_share(blocks, repeats._OCCURRENCES) < 0.1


def test_frequent_ngrams_do_not_skew_language_model_buckets(spark, tmp_path):
    texts = [f"very common a{n} common b{n} very common" for n in range(2_000)]
    model = fit_katz(documents(spark, enumerate(texts)), str(tmp_path), max_frequent=10)
    chunk = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    requests = pa.Table.from_batches(
        language_model._build_lookup_requests(model.shared, chunk)
    )
    assert compute_max_partition_share(model.orders[1].ngrams().toArrow(), NGRAMS) < 0.1
    assert compute_max_partition_share(requests, language_model._REQUESTS) < 0.1
