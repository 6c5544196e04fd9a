import json
import random
import unicodedata

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from loadlens.llm import queries
from loadlens.llm.token_counts import (
    PrefixCounter,
    count_tokens,
    max_prefix_length,
    tokens_in_prefix,
    truncate_to_tokens,
)
from loadlens.llm.tokenizer import BpeFile, tokenizer_path
from loadlens.llm.words import WordCache
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    make_edge_case_documents,
)
from tests.support import assert_rows_equal, make_df, collect_sorted_rows

# Fragments that change how the preceding text is tokenized, or that are altered by normalization.
EDGE_CASE_FRAGMENTS = (
    "a the Hello ing aaaa ' re ll 's 'VE 1 23 . ! = 明 😀 Привет é İ Σ ß".split()
)
EDGE_CASE_FRAGMENTS += [
    " ",
    "  ",
    "\r\n",
    "\t",
    "\xa0",
    "\N{IDEOGRAPHIC SPACE}",
    "\x1c",
    "\x00",
    "<|endoftext|>",
    "<|",
    "|>",
]
EDGE_CASE_FRAGMENTS += "\N{COMBINING ACUTE ACCENT}\N{COMBINING COMMA ABOVE RIGHT}\N{COMBINING LONG SOLIDUS OVERLAY}"
EDGE_CASE_FRAGMENTS += (
    "\N{HANGUL CHOSEONG KIYEOK}\N{HANGUL JUNGSEONG A}\N{HANGUL JONGSEONG KIYEOK}"
)


def make_token_counter(name):
    reference_tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return lambda text: len(
        reference_tokenizer.encode(text or "", add_special_tokens=False)
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_prefix_counts_match_reference_tokenizer(spark, name):
    rng = random.Random(1)
    token_count = make_token_counter(name)
    expected = []
    for text in (
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, 9)))
        for _ in range(1_000)
    ):
        prefix_counts = [token_count(text[:end]) for end in range(len(text) + 1)]
        max_chars = max(end for end, tokens in enumerate(prefix_counts) if tokens <= 4)
        expected.append(
            (
                text,
                prefix_counts[1:],
                prefix_counts[-1] > 4,
                max_chars,
                max_chars,
                text[:max_chars],
                token_count(text[:3]),
            )
        )
    counts_df = count_tokens(
        make_df(spark, "text string", expected), tokenizer_path(name), limit=4
    )
    prefix_columns = max_prefix_length(4), truncate_to_tokens(4), tokens_in_prefix(3)
    result = counts_df.select(
        "text", "prefix_tokens", "over_limit", "chars_within_limit", *prefix_columns
    )
    assert_rows_equal(result.toDF(*"abcdefg"), expected)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_text_without_spaces_is_counted_exactly_with_bounded_rescans(name, monkeypatch):
    text = (
        unicodedata.normalize(
            "NFD",
            "これがぼくのです。\N{IDEOGRAPHIC SPACE}\N{IDEOGRAPHIC SPACE}été,we'll",
        )
        * 40
    )
    bpe_file = BpeFile(tokenizer_path(name))
    token_count = make_token_counter(name)
    scanned_lengths = []
    monkeypatch.setattr(
        bpe_file,
        "pieces",
        lambda chunk: scanned_lengths.append(len(chunk))
        or BpeFile.pieces(bpe_file, chunk),
    )
    assert PrefixCounter(bpe_file).counts(text) == [
        token_count(text[:end]) for end in range(len(text) + 1)
    ]
    assert sum(scanned_lengths) < 5 * len(text)


def test_document_token_counts_match_reference_tokenizer(spark, sample_export):
    token_count = make_token_counter(queries.TOKENIZER_FILE)
    texts = collect_sorted_rows(
        queries.read_table(spark, sample_export, "documents"), "doc_id", "text"
    )
    expected = [
        (doc_id, len(text.encode()), tokens := token_count(text), tokens > 2048)
        for doc_id, text in texts
    ]
    assert_rows_equal(
        queries.document_token_counts(spark, sample_export).drop("chars_within_limit"),
        expected,
    )


def test_count_tokens_handles_edge_cases_and_empty_input(spark):
    token_count = make_token_counter(queries.TOKENIZER_FILE)
    path = tokenizer_path(queries.TOKENIZER_FILE)
    counts_df = count_tokens(make_edge_case_documents(spark), path, limit=5).select(
        "doc_id", "n_bytes", "n_tokens", "size"
    )
    assert_rows_equal(
        counts_df,
        [
            (i, len((text or "").encode()), token_count(text), "mine")
            for i, text, _ in EDGE_CASE_DOCUMENTS
        ],
    )
    assert_rows_equal(count_tokens(make_df(spark, DOCUMENT_SCHEMA), path, limit=5), [])


def test_encode_handles_batch_of_empty_texts():
    ids, offsets = BpeFile(tokenizer_path(queries.TOKENIZER_FILE)).encode(
        pa.array(["", ""])
    )
    assert (ids.tolist(), offsets.tolist()) == ([], [0, 0, 0])


def test_full_cache_retains_frequent_words_and_returns_correct_values():
    cache_misses = []
    cache = WordCache(
        lambda word: cache_misses.append(word) or word.upper().encode(), capacity=400
    )
    for words in ([f"rare{n}", "the", "", "x" * n] for n in range(1, 600, 7)):
        assert cache(pa.array(words)).to_pylist() == [
            word.upper().encode() for word in words
        ]
    assert cache_misses.count("the") == 1


def test_rejects_tokenizer_that_cannot_encode_words_independently(tmp_path):
    spec = json.loads(BpeFile(tokenizer_path("byte_bpe_50k.json")).content)
    spec["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "spaced.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="reach across words"):
        BpeFile(str(tmp_path / "spaced.json"))
