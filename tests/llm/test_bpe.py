import json
import os
import random
from hashlib import sha256

import pytest
from tokenizers import Tokenizer

from tests.llm.texts import (
    preserves_clashing_columns,
    make_documents_df,
    generate_text,
    with_clashing_columns,
)
from wayledger.llm import bpe
from wayledger.llm.corpus import read_table
from wayledger.llm.jobs import default_tokenizer_path, token_digests
from wayledger.llm.tokenizer_files import read_tokenizer

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "It's THEY'RE 'll don't''s 2024!!",
    "ΟΔΟΣ İstanbul ǅ ẞ e\u0301 \u0301 \u212b 한국어 \u1112\u1161\u11ab",
    "a\x1cb\x85c\xa0d\u2028e\u200bf\ufeff\x00",
    "<|endoftext|>x<|startoftext|> <|ENDOFTEXT|> <|endoftext|",
    "👩‍👩‍👧 ½ ٣ \u1c89 \U00010d50 a\u07fd\u0334",
    "a" * 30_001 + " " + "-" * 5000,
    generate_text(1, 60_000),
    "twice",
    "twice",
]


def test_merge_symbols_matches_naive_bpe():
    rng = random.Random(3)
    for _ in range(200):
        pairs = list(
            dict.fromkeys(
                (rng.randrange(2 + i // 2), rng.randrange(2 + i // 2))
                for i in range(12)
            )
        )
        ranks, merged_ids = {pair: rank for rank, pair in enumerate(pairs)}, list(
            range(2, 2 + len(pairs))
        )
        symbols = rng.choices([0, 1], k=rng.randint(0, 30))
        expected = list(symbols)
        while candidates := [
            (ranks[pair], pos)
            for pos, pair in enumerate(zip(expected, expected[1:]))
            if pair in ranks
        ]:
            rank, pos = min(candidates)
            expected[pos : pos + 2] = [merged_ids[rank]]
        assert bpe.merge_symbols(symbols, ranks, merged_ids) == expected


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_cases_match_tokenizers_library(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rng = random.Random(4)
    unicode_ranges = [
        range(0x250),
        range(0x300, 0x500),
        range(0x1E00, 0x2200),
        range(0x10000, 0x20000),
    ]
    texts = EDGE_CASE_TEXTS + [
        "".join(map(chr, rng.choices(codepoints, k=6)))
        for codepoints in unicode_ranges
        for _ in range(300)
    ]
    rows = bpe.encode(
        with_clashing_columns(make_documents_df(spark, [(None, t) for t in texts])),
        path,
        True,
    ).collect()
    reference = Tokenizer.from_file(path)
    for row, text in zip(rows, texts, strict=True):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        assert (row.token_ids, row.n_tokens, row.decoded) == (
            ids,
            len(ids),
            reference.decode(ids, False),
        )
    assert preserves_clashing_columns(rows)


def test_byte_level_encoding_round_trips(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    decoded = bpe.decode(
        bpe.encode(make_documents_df(spark, enumerate(EDGE_CASE_TEXTS)), path), path
    )
    assert [row.decoded for row in decoded.collect()] == [
        text or "" for text in EDGE_CASE_TEXTS
    ]
    edge_case_ids = spark.createDataFrame(
        [(None,), ([-1, None, 64, 10**6],), ([127],)], "token_ids array<int>"
    )
    assert [row.decoded for row in bpe.decode(edge_case_ids, path).collect()] == [
        "",
        "a",
        "\ufffd",
    ]
    assert bpe.encode(make_documents_df(spark, []), path).collect() == []


def test_token_digests_match_tokenizers_library(spark, sample_dir):
    reference = Tokenizer.from_file(default_tokenizer_path())
    expected = []
    for doc in read_table(spark, sample_dir, "documents").collect():
        ids = reference.encode(doc.text, add_special_tokens=False).ids
        digests = (
            sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), reference.decode(ids, False))
        )
        expected.append((doc.doc_id, len(ids), *digests))
    assert sorted(token_digests(spark, sample_dir).collect()) == sorted(expected)


def test_rejects_unsupported_normalizer(tmp_path):
    with open(default_tokenizer_path(), encoding="utf-8") as file:
        config = json.load(file) | {"normalizer": {"type": "StripAccents"}}
    (tmp_path / "tokenizer.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="Unsupported normalizer"):
        read_tokenizer(str(tmp_path / "tokenizer.json"))
