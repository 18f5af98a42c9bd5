"""Test encoding against SentencePiece, Viterbi against brute force, and decoding round trips."""

import os
import pickle
import random
from itertools import product

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    corpus,
    make_document_rows,
    prose,
)
from tests.support import rows
from tillstream.llm import sentence_pieces
from tillstream.llm.queries import PIECE_MODEL_FILE
from tillstream.llm.sentence_pieces import PieceModel, decode, encode
from tillstream.llm.viterbi import Segmenter

SYMBOLS = ["<sep>", "<sep>>", "\n", "cab"]


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)


def all_segmentations(word: str, pieces) -> list[list[str]]:
    prefixes = [word[:end] for end in range(1, len(word) + 1) if word[:end] in pieces]
    splits = [
        [prefix, *rest]
        for prefix in prefixes
        for rest in all_segmentations(word[len(prefix) :], pieces)
    ]
    return splits if word else [[]]


def build_model_bytes(
    model_type: str, byte_fallback: bool = False, symbols=(), unused=()
) -> bytes:
    """Serialize an untrained SentencePiece model with synthetic pieces and scores."""
    model_pb2 = pytest.importorskip("sentencepiece.sentencepiece_model_pb2")
    rng = random.Random(3)
    candidates = [
        "".join(letters) for n in (2, 3) for letters in product("▁abcé", repeat=n)
    ]
    normal_pieces = [
        piece
        for piece in [*"▁abcé<", *rng.sample(candidates, 70)]
        if piece not in symbols
    ]
    special_pieces = {
        "UNKNOWN": ["<unk>"],
        "CONTROL": ["<s>", "</s>"],
        "USER_DEFINED": symbols,
        "UNUSED": unused,
        "BYTE": [f"<0x{byte:02X}>" for byte in range(256 * byte_fallback)],
    }
    pieces = [
        {"piece": text, "type": piece_type}
        for piece_type, texts in special_pieces.items()
        for text in texts
    ]
    # Integer scores sum exactly, so floating-point rounding cannot affect tie-breaking.
    pieces += [
        {"piece": piece, "score": -rng.randint(1, 30)} for piece in normal_pieces
    ]
    trainer_spec = {"model_type": model_type, "byte_fallback": byte_fallback}
    return model_pb2.ModelProto(
        pieces=pieces, trainer_spec=trainer_spec
    ).SerializeToString()


@pytest.mark.parametrize("byte_fallback", [False, True])
@pytest.mark.parametrize("symbols", [[], SYMBOLS], ids=["plain", "symbols"])
@pytest.mark.parametrize("kind", ["UNIGRAM", "BPE"])
def test_encode_and_decode_match_sentencepiece(kind, symbols, byte_fallback):
    serialized = build_model_bytes(kind, byte_fallback, symbols)
    rng = random.Random(4)
    fragments = [*"aabbccé  <>", *SYMBOLS, "漢", "😀?", "<s>"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(1500)]
    model = PieceModel(serialized)
    reference = SentencePieceProcessor(model_proto=serialized)
    actual = model.encode(pa.array(texts))
    expected = reference.encode(texts, num_threads=1)
    assert actual.to_pylist() == expected
    assert model.decode(actual).to_pylist() == [
        reference.decode(ids) for ids in expected
    ]


@pytest.mark.parametrize(
    "kind, unused", [("WORD", []), ("CHAR", []), ("BPE", ["abcabc"])]
)
def test_rejects_unsupported_models(kind, unused):
    with pytest.raises(ValueError, match="not supported"):
        PieceModel(build_model_bytes(kind, unused=unused))


def test_unigram_segmentation_maximizes_score():
    rng = random.Random(1)
    words = ["".join(letters) for n in range(7) for letters in product("abc", repeat=n)]
    scores = {
        piece: -5 * rng.random() for piece in [*"abc", *rng.sample(words[4:200], 40)]
    }
    rng.shuffle(words)
    actual = dict(Segmenter(scores, merges=False).segment([*words, "a?b"]))
    assert actual[len(words)] == ["a", "?", "b"]
    for position, word in enumerate(words):
        best_score = max(
            sum(map(scores.get, split)) for split in all_segmentations(word, scores)
        )
        assert "".join(actual[position]) == word
        assert sum(map(scores.get, actual[position])) == pytest.approx(best_score)


def test_each_trie_node_is_scored_once(monkeypatch):
    segmenter = Segmenter({"a": -1.5}, merges=False)
    visited = []
    original_best_step = segmenter._best_step

    def spy_best_step(word, end, lattice):
        visited.append(word[:end])
        return original_best_step(word, end, lattice)

    monkeypatch.setattr(segmenter, "_best_step", spy_best_step)
    list(segmenter.segment(["abd", "b", "abc", "ab"]))
    assert visited == ["a", "ab", "abc", "abd", "b"]


def test_token_ids_match_sentencepiece_on_adversarial_text(path):
    rng = random.Random(2)
    reference = SentencePieceProcessor(model_file=path)
    pieces = [reference.id_to_piece(n) for n in range(len(reference))]
    edge_cases = [
        " ",
        "  ",
        " " * 17,
        "\n",
        "\r",
        "aaaa",
        "====",
        "<s>",
        "123",
        "\U0001fae0",
        "\x00",
    ]
    texts = [
        "".join(
            rng.choice(rng.choice([pieces, edge_cases]))
            for _ in range(rng.randrange(30))
        )
        for _ in range(2000)
    ]
    actual = PieceModel.load(path).encode(pa.array(texts)).to_pylist()
    assert actual == reference.encode(texts, num_threads=1)


@pytest.mark.parametrize("limit", [0, 4000, 10**6])
def test_word_cache_is_bounded_and_does_not_change_token_ids(path, monkeypatch, limit):
    monkeypatch.setattr(sentence_pieces, "REMEMBERED_BYTES", limit)
    model = PieceModel.load(path)
    reference = SentencePieceProcessor(model_file=path)
    for text in [prose(1), prose(2), prose(1), "", prose(3), prose(2)]:
        assert model.encode(pa.array([text])).to_pylist() == [reference.encode(text)]
        assert len(model._remembered) == 0 or model._remembered.nbytes <= limit


def test_word_cache_is_reused_across_tasks_in_same_process(path, monkeypatch):
    pickled_model = pickle.dumps(PieceModel.load(path))
    pickle.loads(pickled_model).encode(pa.array(["old words"]))
    next_task_model = pickle.loads(pickled_model)
    cache_misses = []
    original_segment = next_task_model._segmenter.segment
    monkeypatch.setattr(
        next_task_model._segmenter,
        "segment",
        lambda words: cache_misses.extend(words) or original_segment(words),
    )
    next_task_model.encode(pa.array(["old and fresh words"]))
    assert cache_misses == [" and", " fresh"]


def test_edge_case_rows_round_trip_with_small_slice_size(spark, path, monkeypatch):
    monkeypatch.setattr(sentence_pieces, "SLICE_SIZE", 500)
    input_rows = (
        make_document_rows([" leading", "trailing  ", *map(prose, range(5))])
        + EDGE_CASE_ROWS
    )
    model = PieceModel.load(path)
    texts = [row[1] or "" for row in input_rows]
    encoded_df = encode(
        corpus(spark, input_rows).selectExpr("*", "0 AS token_ids"), model, verify=True
    )
    decoded_df = decode(encoded_df, model)
    assert_extra_columns_preserved(decoded_df)
    expected_ids = SentencePieceProcessor(model_file=path).encode(texts, num_threads=1)
    assert rows(decoded_df.select("token_ids", "text", "round_trip")) == [
        (ids, text.replace("▁", " "), "▁" not in text)
        for ids, text in zip(expected_ids, texts)
    ]


def test_invalid_token_ids_decode_to_placeholders(spark, path):
    utf8_lead_byte_id = 3 + 0xE2
    id_sequences = [None, [], [1, 2], [None], [10**6], [-1], [utf8_lead_byte_id]]
    tokens_df = spark.createDataFrame(
        [(ids,) for ids in id_sequences], "token_ids array<int>"
    ).coalesce(1)
    texts = [text.strip() for _, text in rows(decode(tokens_df, PieceModel.load(path)))]
    assert texts == ["", "", "", "⁇", "⁇", "⁇", "\N{REPLACEMENT CHARACTER}"]
