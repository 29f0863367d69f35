"""Test token counts against an exhaustive segmentation search and the Hugging Face unigram tokenizer."""

import os
from functools import cache
from random import Random

import pyarrow as pa
from tokenizers import Tokenizer, models

from gatehouse.llm.texts import encode_utf8
from gatehouse.llm.token_counts import UnigramModel, count_tokens, read_pieces
from tests.llm.support import collect_by_id, documents, random_prose
from tests.support import rows_of

PIECES = {
    "▁": -1,
    "a": -2,
    "b": -2,
    "ab": -4,
    "ba": -3,
    "aab": -7,
    "▁a": -2,
    "bbbb": -1,
    "é": -3,
}


@cache
def by_all_segmentations(text: str) -> tuple[float, int]:
    if not text:
        return 0.0, 0
    prefixes = [
        (len(piece), -score, 1)
        for piece, score in PIECES.items()
        if text.startswith(piece.replace("▁", " "))
    ]
    prefixes.append((1, 17.0 * len(text[0].encode()), len(text[0].encode())))
    suffixes = (by_all_segmentations(text[length:]) for length, _, _ in prefixes)
    return min(
        (cost + suffix_cost, count + suffix_count)
        for (_, cost, count), (suffix_cost, suffix_count) in zip(prefixes, suffixes)
    )


def test_trie_and_long_branches_minimize_cost_then_token_count():
    rng = Random(1)
    lengths = [*(rng.randint(0, 9) for _ in range(2000)), *range(180, 240)]
    texts = ["".join(rng.choices("aaabbbb éß", k=length)) for length in lengths]
    costs, counts = UnigramModel.of_pieces(PIECES).segment(encode_utf8(pa.array(texts)))
    assert list(zip((costs / 10**6).tolist(), counts.tolist())) == list(
        map(by_all_segmentations, texts)
    )


def test_token_counts_match_reference_unigram_tokenizer(spark):
    pieces = read_pieces(
        os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )
    fallback = [(f"<0x{byte:02X}>", -99.0) for byte in range(256)]
    tokenizer = Tokenizer(
        models.Unigram(
            [("<unk>", -99.0), *fallback, *pieces.items()], 0, byte_fallback=True
        )
    )
    rng = Random(2)
    texts = [random_prose(rng, 30) for _ in range(100)] + [
        "  two   gaps\n\tand ▁marks ",
        "漢字と𓀀",
        "x" * 1000,
        " ",
    ]
    counts_df = count_tokens(documents(spark, texts), UnigramModel.of_pieces(pieces))
    expected = [len(tokenizer.encode(f" {text}".replace(" ", "▁"))) for text in texts]
    assert rows_of(counts_df, "doc_id", "n_tokens") == list(enumerate(expected))


def test_count_tokens_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    model = UnigramModel.of_pieces(PIECES)
    counts_df = count_tokens(odd_docs, model)
    assert (
        sorted(counts_df.columns) == sorted(odd_docs.columns)
        and counts_df.count() == odd_docs.count()
    )
    counts = {
        doc_id: (row["n_pre_tokens"], row["n_tokens"])
        for doc_id, row in collect_by_id(counts_df).items()
    }
    assert [counts[3], counts[4], counts[5], counts[2**63 - 1]] == [
        (0, 0),
        (0, 0),
        (2, 6),
        (1, 100_001),
    ]
    assert count_tokens(no_docs, model).toArrow().num_rows == 0
