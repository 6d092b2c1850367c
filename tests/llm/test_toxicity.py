"""Tests for toxicity scoring. The insults and conversations are synthetic."""

import random

import pyarrow as pa
from pyspark.sql.functions import lit

from tests.llm.texts import (
    preserves_clashing_columns,
    make_documents_df,
    generate_text,
    with_clashing_columns,
)
from wayledger.llm.corpus import read_table
from wayledger.llm.jobs import toxicity_scores
from wayledger.llm.lexicon import Lexicon, Term
from wayledger.llm.toxicity import ToxicityModel
from wayledger.llm.toxicity_training import SEED_TERMS, fit_toxicity

MODEL = ToxicityModel(Lexicon(map(Term, SEED_TERMS), ordinary=["idiom"]))


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (source_char != target_char),
                )
            )
    return row[-1]


def test_automata_match_reference_edit_distance():
    rng = random.Random(1)

    def generate_word(min_length: int) -> str:
        return "".join(rng.choices("bcé", k=rng.randint(min_length, 12)))

    terms = [Term(generate_word(3), rng.choice([0.6, 1.0])) for _ in range(25)] + [
        Term("b" * 28)
    ]
    words = [generate_word(0) for _ in range(1500)] + [
        "b" * length for length in (26, 30, 31, 32, 500)
    ]
    distances = [[(term, edit_distance(term.text, w)) for term in terms] for w in words]
    expected = [
        max((t.weight / 2**d for t, d in row if d <= t.max_edits), default=0)
        for row in distances
    ]
    weights, edits = Lexicon(terms).match(pa.array(words))
    assert weights.tolist() == expected
    assert set(edits.tolist()) == {0, 1, 2}


def test_lexicon_handles_stems_leetspeak_and_allowlisted_words():
    lexicon = Lexicon(
        [Term("idiot"), Term("grub", 0.8, is_stem=True)], ordinary=["idiom"]
    )
    weights, _ = lexicon.match(
        pa.array(
            ["1d10t", "id*ot", "idiom", "grubling", "grub", "grubb" * 20, "grabby"]
        )
    )
    assert weights.tolist() == [1, 0.5, 0, 0.8, 0, 0.8, 0]


def test_context_separates_abuse_from_quotation(spark):
    texts = {
        "aimed": "Get lost,you IDIOT!",
        "plain": "What an idiot.",
        "misspelled": "you stupiid m0ron",
        "between quotes": 'A "fine" idiot "indeed"',
        "quoted": 'The review said the word "idiot" was unfair.',
        "denied": "The author is not stupid.",
        "clean": "That idiom is old.",
    }
    rows = (
        MODEL.score(make_documents_df(spark, enumerate(texts.values())))
        .orderBy("doc_id")
        .collect()
    )
    scores = dict(zip(texts, (row.score for row in rows)))
    assert [name for name in texts if scores[name] >= 0.3] == [
        "aimed",
        "plain",
        "misspelled",
        "between quotes",
    ]
    assert scores["aimed"] > scores["plain"] > scores["quoted"] > scores["clean"]
    assert (rows[2].n_hits, rows[2].n_misspelled) == (2, 1)


def test_scores_edge_case_rows(spark):
    long_text = generate_text(0, 900_000) + " you stupid moron"
    rows = [(1, None), (2, ""), (3, " \n"), (None, "idiot"), (5, long_text)]
    rows += [(6, "they said"), (7, "idiot"), (7, "idiot")]
    scored = MODEL.score(
        with_clashing_columns(make_documents_df(spark, rows)).withColumn(
            "score", lit("old")
        )
    ).collect()
    assert [row.score >= 0.3 for row in scored] == [
        False,
        False,
        False,
        True,
        True,
        False,
        True,
        True,
    ]
    assert (
        scored[3].score == scored[6].score == scored[7].score
        and 0 < scored[0].score == scored[1].score
    )
    assert preserves_clashing_columns(scored)


def test_falls_back_to_seed_terms_without_training_data(spark):
    empty_docs = make_documents_df(spark, [])
    model = fit_toxicity(
        empty_docs,
        spark.createDataFrame([(None, 1), (1, None)], "doc_id long, toxic int"),
    )
    assert (
        model.coefficients == MODEL.coefficients
        and model.lexicon.terms == MODEL.lexicon.terms
    )
    assert model.score(empty_docs).count() == 0


def test_duplicate_toxic_documents_do_not_add_spurious_terms(spark):
    rows = [(i, generate_text(i, 40), 0) for i in range(300)]
    rows += [(i, f"{generate_text(i, 40)} zorblax quimwit", 1) for i in range(300, 330)]
    rows += [
        (i, f"{generate_text(999, 200)} zorblax quimwit", 1) for i in range(330, 400)
    ]
    labelled_docs = make_documents_df(spark, rows, "toxic int")
    model = fit_toxicity(labelled_docs, labelled_docs, seed_terms=["idiot"])
    assert [term.text for term in model.lexicon.terms] == [
        "idiot",
        "quimwit",
        "zorblax",
    ]


def test_held_out_f1_score(spark, large_sample_dir):
    scored = toxicity_scores(spark, large_sample_dir).filter("held_out")
    pairs = (
        scored.join(read_table(spark, large_sample_dir, "labels"), "doc_id")
        .select("toxic", "predicted")
        .collect()
    )
    true_positives = pairs.count((1, 1))
    assert (
        2
        * true_positives
        / (2 * true_positives + pairs.count((1, 0)) + pairs.count((0, 1)))
        >= 0.9
    )
