import pytest
from pyspark.sql.functions import length

from tests.llm.texts import (
    ascii_lower,
    preserves_clashing_columns,
    make_documents_df,
    to_sorted_tuples,
    with_clashing_columns,
)
from wayledger.llm.exact_dedup import drop_exact_duplicates, label_duplicates, sha256

LONG_TEXT = "Wörter " * 300_000
ROWS = [
    (1, None),
    (2, ""),
    (3, " "),
    (4, "Same"),
    (9, "sAME"),
    (9, "same"),
    (9, "same"),
    (None, "SAME"),
]
ROWS += [(5, "É"), (6, "é"), (7, "\u212a"), (8, "k"), (None, "no id"), (4, "same id")]
ROWS += [
    (10, LONG_TEXT),
    (11, LONG_TEXT.lower()),
    (12, LONG_TEXT + "!"),
    *((i, "flood") for i in range(100, 400)),
]


@pytest.mark.parametrize(
    "digest", [sha256, lambda content: length(content) % 2], ids=["sha256", "colliding"]
)
def test_groups_by_content_despite_hash_collisions(spark, digest):
    contents = [ascii_lower(text) for _, text in ROWS]
    expected = []
    for (doc_id, _), content in zip(ROWS, contents):
        group = [
            row[0]
            for row, other_content in zip(ROWS, contents)
            if other_content == content
        ]
        keep_id = max((member for member in group if member is not None), default=None)
        expected.append((doc_id, keep_id, len(group), doc_id == keep_id))
    labelled_docs = label_duplicates(
        with_clashing_columns(make_documents_df(spark, ROWS)), digest
    )
    assert to_sorted_tuples(labelled_docs.drop("digest").collect()) == to_sorted_tuples(
        expected
    )


def test_keeps_one_complete_row_per_text(spark):
    deduped_rows = drop_exact_duplicates(
        with_clashing_columns(make_documents_df(spark, ROWS))
    ).collect()
    assert sorted(row.doc_id or 0 for row in deduped_rows) == [
        0,
        2,
        3,
        4,
        5,
        6,
        7,
        8,
        9,
        11,
        12,
        399,
    ]
    assert all(
        (row.doc_id, row.text) in ROWS for row in deduped_rows
    ) and preserves_clashing_columns(deduped_rows)


def test_handles_empty_input(spark):
    assert (
        label_duplicates(make_documents_df(spark, [])).collect()
        == drop_exact_duplicates(make_documents_df(spark, [])).collect()
        == []
    )
