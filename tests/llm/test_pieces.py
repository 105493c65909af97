import hashlib
import os
import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

from tallyworks.llm import queries
from tallyworks.llm.piece_model import PieceType, PieceModel, load_piece_model
from tallyworks.llm.pieces import Decoder, Encoder, with_decoded_text, with_token_ids
from tests.llm.corpus import EDGE_CASE_ROWS, assert_columns_preserved, documents
from tests.support import assert_rows, source


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return queries.load_default_piece_model()


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )


def test_encoding_matches_sentencepiece_on_concatenated_and_repeated_pieces(
    model, library
):
    rng = random.Random(1)
    pieces = [piece.replace("▁", " ") for piece in model.pieces]
    texts = [
        "".join(rng.choices(pool, k=rng.randrange(20)))
        for pool in [pieces[:600], pieces] * 1500
    ]
    texts += [
        "".join(rng.choices(" ▁a.=-*\n\r\t\x00é🙂�", k=rng.randrange(40)))
        for _ in range(2000)
    ]
    texts += [
        f"a{unit * count}b"
        for unit in (" ", "=", ".", "ab", "-")
        for count in range(70)
    ]
    assert Encoder(model).encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_decoding_matches_sentencepiece_on_random_ids(model, library):
    rng = random.Random(2)
    special_ids = [0, 1, 2, 35, 258, 272, 28705, 28705]
    sequences = [
        rng.choices(pool, k=rng.randrange(8))
        for pool in [special_ids, [*special_ids * 3, *range(120, 270)]] * 2000
    ]
    decoded = Decoder(model).decode(pa.array(sequences, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids) for ids in sequences]


def test_encoder_backtracks_when_longest_match_conflicts_with_bpe_merges():
    pieces = ["<unk>", "a", "b", "c", "▁", "bc", "ab", "c▁"]
    model = PieceModel(
        pieces,
        [0, 0, 0, 0, 0, -1, -2, -3],
        [PieceType.UNKNOWN] + [PieceType.NORMAL] * 7,
        dummy_prefix=False,
    )
    encoded = Encoder(model).encode(pa.array(["abc", "abac a"])).to_pylist()
    assert [[pieces[token_id] for token_id in ids] for ids in encoded] == [
        ["a", "bc"],
        ["ab", "a", "c▁", "a"],
    ]


def test_rejects_non_bpe_models(tmp_path):
    (tmp_path / "unigram.model").write_bytes(b"\x12\x02\x18\x01")
    with pytest.raises(ValueError, match="not of the merge type"):
        load_piece_model(str(tmp_path / "unigram.model"))


def test_handles_edge_case_rows_and_empty_input(spark, model, library):
    docs = documents(spark, EDGE_CASE_ROWS).withColumn("token_ids", lit(0))
    encoded = with_decoded_text(with_token_ids(docs, model), model)
    assert_columns_preserved(encoded)
    expected = [(doc_id, library.encode(text or "")) for doc_id, text in EDGE_CASE_ROWS]
    assert_rows(
        encoded.select("doc_id", "token_ids", "decoded"),
        [(*row, library.decode(row[1])) for row in expected],
    )
    assert with_token_ids(documents(spark, []), model, decode=True).collect() == []
    malformed = spark.sql(
        "select explode(array(null, array(), array(272, null, 99999))) as token_ids"
    )
    assert_rows(
        with_decoded_text(malformed, model).select("decoded"),
        [("",), ("",), ("the ⁇  ⁇ ",)],
    )


def test_token_digests_job_matches_sentencepiece(spark, typical, library):
    def compute_sha256(value: str) -> str:
        return hashlib.sha256(value.encode()).hexdigest()

    docs = source(typical, "documents")
    expected = [
        (
            doc_id,
            len(ids),
            compute_sha256(",".join(map(str, ids))),
            compute_sha256(library.decode(ids)),
        )
        for doc_id, ids in zip(
            docs.doc_id, library.encode(list(docs.text)), strict=True
        )
    ]
    assert_rows(queries.token_digests(spark, typical), expected)
