import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from factvintage.llm.packing import (
    balance_bins,
    pack_bins,
    pack_documents,
    build_padded_sequences,
)
from factvintage.llm.queries import tokenizer_file
from factvintage.llm.tokens import BatchEncoder
from tests.llm.corpus import EDGE_CASE_TEXTS, table, words

EDGE_CASE_FRAGMENTS = [
    *"aZ1.'é×漢🙂 \n\t\x1c\x85\xa0 ́",
    "'s",
    "'ll",
    "  ",
    "\n\n",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = tokenizer_file().with_name(request.param).read_text("utf-8")
    return BatchEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=5,
    )
)
def test_batch_encoder_matches_reference_tokenizer(encoders, texts):
    batch_encoder, tokenizer = encoders
    actual = [
        ids.tolist()
        for ids in batch_encoder.encode(pa.array(["sliced off", *texts])[1:])
    ]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_differencing_method_matches_known_partitions():
    assert [load for load, _ in balance_bins([8, 7, 6, 5, 4], 2)] == [16, 14]
    assert [load for load, _ in balance_bins([8, 7, 6, 5, 4], 3)] == [11, 11, 8]


def test_bin_count_increases_until_all_items_fit():
    assert [len(pack_bins([8, 7, 6, 5, 4], capacity)) for capacity in (16, 15, 8)] == [
        2,
        3,
        5,
    ]


def test_documents_round_trip_through_densely_packed_sequences(spark):
    rng = random.Random(5)
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(words(rng, 120_000)),
        " a" * 1023,
        " a" * 1024,
        " a" * 511,
    ]
    texts += [" ".join(words(rng, rng.randrange(600))) for _ in range(600)]
    rows = [*enumerate(texts), (9, texts[9]), (9, "same id"), (None, "no id")]
    chunks_df = pack_documents(table(spark, rows), tokenizer_file()).cache()
    sequences = {
        row.sequence_id: row for row in build_padded_sequences(chunks_df).collect()
    }
    reconstructed = defaultdict(list)
    used_lengths = Counter()
    for chunk in chunks_df.orderBy("start").collect():
        ids = np.frombuffer(sequences[chunk.sequence_id].ids, "<u4")
        doc_token_ids = reconstructed[chunk.doc_id, chunk.doc_tokens, chunk.row_id]
        assert (len(ids), len(doc_token_ids)) == (1024, chunk.start)
        doc_token_ids += ids[chunk.offset : chunk.offset + chunk.length].tolist()
        used_lengths[chunk.sequence_id] = max(
            used_lengths[chunk.sequence_id], chunk.offset + chunk.length
        )
    tokenizer = Tokenizer.from_file(str(tokenizer_file()))
    expected = [
        (n, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0])
        for n, text in rows
    ]
    assert Counter((*key[:2], *ids) for key, ids in reconstructed.items()) == Counter(
        (doc_id, len(ids), *ids) for doc_id, ids in expected
    )
    assert used_lengths == {
        sequence_id: sum(row.lengths) for sequence_id, row in sequences.items()
    }
    assert used_lengths.total() > 0.98 * 1024 * len(sequences)


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(table(spark, []), tokenizer_file()).collect() == []
