"""Tests for tokenization and cost-balanced sequence packing, verified by exact round trips."""

import os
from collections import defaultdict
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from recfunnel.llm.kernels import tokens
from recfunnel.llm.packing import (
    AttentionCost,
    assemble_sequences,
    pack_documents,
    place_pieces,
)
from recfunnel.llm.queries import get_tokenizer_path
from tests.llm.rows import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

TEXT_FRAGMENTS = [
    "a",
    "The",
    "'s",
    "'",
    "7",
    " ",
    "  ",
    "\n",
    "\n\n",
    "\t",
    "\r",
    ".",
    ",",
    "...",
    "é",
    "\xa0",
    " ",
    "漢",
    "🙂",
]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("memory", [100, 1 << 20])
def test_token_ids_match_reference_tokenizer(monkeypatch, name, memory):
    monkeypatch.setattr(tokens, "MEMORY_BYTES", memory)
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text()
    rng = Random(0)
    encoder = tokens.TokenEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    texts = [
        "".join(rng.choices([*TEXT_FRAGMENTS, "<|endoftext|>"], k=rng.randrange(20)))
        for _ in range(3000)
    ]
    for batch in (texts, texts[:50], [""], ["a"]):
        ids, offsets = encoder.encode(pa.array(batch))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in batch
        ]
        assert [
            doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])
        ] == expected
    assert encoder.words.nbytes + encoder.ids.nbytes <= memory


def test_assigns_documents_to_lowest_cost_sequence_with_capacity():
    placements = list(place_pieces([6, 3, 3, 2, 1], 10, AttentionCost(0, 1)))
    assert placements == [
        (0, 0, 6, 0, 0),
        (1, 0, 3, 1, 0),
        (2, 0, 3, 1, 3),
        (3, 0, 2, 1, 6),
        (4, 0, 1, 1, 8),
    ]
    assert [
        piece[3] for piece in place_pieces([6, 3, 3, 2, 1], 10, AttentionCost(1, 0))
    ] == [0, 1, 1, 0, 1]
    assert list(place_pieces([7, 7, 6], 10, AttentionCost()))[2:] == [
        (2, 0, 3, 0, 7),
        (2, 3, 3, 1, 7),
    ]


def test_token_ids_round_trip_through_packed_sequences(spark):
    texts = [*EDGE_CASE_TEXTS, *[prose(i % 150, i % 150) for i in range(300)]]
    pieces_df, repartitioned_pieces_df = (
        pack_documents(
            with_conflicting_columns(make_documents_df(spark, texts, num_partitions)),
            get_tokenizer_path(),
            1,
            256,
            pool_bytes=50_000,
        )
        for num_partitions in (1, 7)
    )
    assert collect_sorted_rows(pieces_df) == collect_sorted_rows(
        repartitioned_pieces_df
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(pieces_df).collect()
    }
    tokens_by_doc = defaultdict(list)
    rows = sorted(pieces_df.collect())
    for piece in rows:
        assert piece.start == len(tokens_by_doc[piece.doc_id])
        tokens_by_doc[piece.doc_id] += sequences[piece.sequence_id][piece.offset :][
            : piece.length
        ].tolist()
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    assert tokens_by_doc == {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for doc_id, text in enumerate(texts)
    }
    assert all(piece.doc_tokens == len(tokens_by_doc[piece.doc_id]) for piece in rows)
    lengths = np.array([len(ids) for ids in sequences.values()])
    assert (
        lengths.sum() == sum(map(len, tokens_by_doc.values()))
        and lengths.max() == 256
        and lengths.mean() > 252
    )


def test_every_row_is_packed(spark):
    def pack_and_collect(rows):
        return collect_sorted_rows(
            pack_documents(
                make_documents_df(spark, rows), get_tokenizer_path(), 1
            ).select("doc_id", "length", "offset")
        )

    assert pack_and_collect([(4, "a"), (4, "a"), (None, None)]) == [
        (None, 1, 4),
        (4, 2, 0),
        (4, 2, 2),
    ]
    assert pack_and_collect([]) == []
