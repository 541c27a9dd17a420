from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from cohortkit.llm.token_store import TokenStore, write_token_store
from cohortkit.llm.wavelet import WaveletMatrix
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    pack_token_ids,
    collect_sorted_tuples,
)

END_TOKEN_ID = 2


@pytest.mark.parametrize("length", [0, 1, 63, 64, 65, 128, 1000])
@pytest.mark.parametrize("largest", [0, 1, 6, 255, 49_407, 200_000])
def test_wavelet_matrix_queries_match_numpy(length, largest):
    ids = np.random.default_rng(length).integers(0, largest + 1, length)
    matrix = WaveletMatrix.from_bytes(WaveletMatrix.of(ids).to_bytes(), length)
    assert (
        matrix.all_ids().tolist()
        == matrix.access(np.arange(length)).tolist()
        == ids.tolist()
    )
    query_tokens = [*ids[:5].tolist(), 0, largest, largest + 1, 2**20, -1]
    start, stop = length // 3, length - length // 4
    assert matrix.count(np.array(query_tokens), start, stop).tolist() == [
        (ids[start:stop] == token).sum() for token in query_tokens
    ]
    for token in query_tokens:
        assert (
            matrix.occurrences(token).tolist() == np.flatnonzero(ids == token).tolist()
        )


def test_store_round_trips_and_searches_token_stream(
    spark, spread_out, tokenizer_path, library_ids, tmp_path
):
    write_token_store(
        documents(spark, make_edge_case_rows()),
        tokenizer_path,
        str(tmp_path),
        END_TOKEN_ID,
    )
    store = TokenStore.open(spark, str(tmp_path))

    stream, expected = [], []
    for id_, text in sorted(
        make_edge_case_rows(), key=lambda row: (row[0] is None, row[0], row[1] or "")
    ):
        ids = [*library_ids(text), END_TOKEN_ID]
        expected.append((id_, len(stream), len(ids), pack_token_ids(ids)))
        stream += [
            (token, len(stream) + offset, id_, offset)
            for offset, token in enumerate(ids)
        ]
    assert store.n_tokens == len(stream)
    assert collect_sorted_tuples(store.documents(), "*") == sort_rows(expected)

    query_tokens = [END_TOKEN_ID, stream[500][0], stream[-5][0], 60_000]
    assert collect_sorted_tuples(store.occurrences(query_tokens), "*") == sort_rows(
        x for x in stream if x[0] in query_tokens
    )
    for start, stop in [(3, 400), (len(stream) - 300, len(stream) + 9), (7, 7)]:
        token_slice = [(position, token) for token, position, *_ in stream[start:stop]]
        counts = Counter(token for _, token in token_slice if token in query_tokens)
        assert collect_sorted_tuples(store.tokens(start, stop), "*") == sort_rows(
            token_slice
        )
        assert collect_sorted_tuples(
            store.counts(query_tokens, start, stop), "*"
        ) == sort_rows(counts.items())

    files = [pq.read_metadata(file) for file in (tmp_path / "shards").glob("*.parquet")]
    assert len(files) > 1 and {file.num_rows for file in files} == {1}


def test_handles_missing_empty_and_existing_store(spark, tokenizer_path, tmp_path):
    with pytest.raises(FileNotFoundError):
        TokenStore.open(spark, str(tmp_path))
    store = write_token_store(
        documents(spark, []), tokenizer_path, str(tmp_path), END_TOKEN_ID
    )
    assert (store.n_tokens, store.documents().collect()) == (0, [])
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(
            documents(spark, [(1, "text")]), tokenizer_path, str(tmp_path), END_TOKEN_ID
        )
