"""Tests for the toxicity grammar and lexicon. All abusive sentences are synthetic test data."""

import random

import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    corpus,
    make_near_duplicate,
    make_document_rows,
    prose,
)
from tests.support import rows
from tillstream.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tillstream.llm.transducers import Transducer

LABELS_SCHEMA = "doc_id long, toxic int"


def evidence(text: str, model: ToxicityModel = ToxicityModel()) -> float:
    return sum(weight for _, _, weight in model.clauses(text.encode()))


@pytest.mark.parametrize(
    "text",
    [
        "You are an idiot.",
        "YOU'RE SUCH A LOSER!!",
        "What a moron you are",
        "I will hurt you.",
        "Hang yourself",
        "You should die.",
        "I hope you suffer",
        "Du bist ein Trottel",
        "No, you are an idiot.",
        "It is not late. You are an idiot.",
        'She said "hello." You are an idiot.',
        "You are never not stupid.",
        "Scum here, trash there, morons everywhere.",
        "Go hang yourself.",
        "Hey, just hang yourself.",
        "You bloody idiot!",
        "I told you that you are an idiot.",
        "I think you are an idiot.",
        'It is 6" wide and you are an idiot.',
        'A stray " here.\nYou are an idiot. Another " there.',
        '"Stop. Go home" is my answer, you idiot.',
        'It read "Hello. Goodbye."You are an idiot.',
    ],
)
def test_targeted_or_repeated_abuse_is_toxic(text):
    assert evidence(text) >= 1


@pytest.mark.parametrize(
    "text",
    [
        "You are not an idiot.",
        "You aren't stupid.",
        "I will never hurt you.",
        "He said you are an idiot.",
        'The note read "I will hurt you".',
        "Please take out the trash.",
        "I will kill the process. You should kill the server. We must kill the job.",
        "Die Katze und die Maus und die Kuh.",
        "You are foolproof.",
        "I don't think you are an idiot.",
        "I never said you are an idiot.",
        "Please don't hurt yourself.",
        'The note read "Listen. You are an idiot. I will hurt you." We kept it.',
        "Im Brief stand: „Hör zu. Du bist ein Trottel.“",
        '"You are an idiot," he wrote.',
    ],
)
def test_negated_reported_or_untargeted_terms_are_not_toxic(text):
    assert evidence(text) < 0.5


def test_composition_multiplies_weights_and_union_adds_them():
    def make_rewriter(source: str, target: str, weight: float) -> Transducer:
        return Transducer(
            0, lambda state, x: [(target, 0, weight) if x == source else (x, 0, 1.0)]
        )

    union = make_rewriter("a", "b", 2.0) | make_rewriter("a", "b", 5.0)
    assert (union @ make_rewriter("b", "c", 3.0)).compile("ax").marks("xax", "c") == {
        1: 21.0
    }


def test_scores_long_clause_in_linear_time():
    assert evidence("idiot " * 50_000) == pytest.approx(50_000 * evidence("idiot"))


def test_scores_edge_cases_and_returns_correct_clause_offsets(spark):
    text = f"İ 😀 {prose(1, 30_000)}. You are an idiot! Fine."
    documents = corpus(spark, [(1, text, None), *EDGE_CASE_ROWS]).selectExpr(
        "*", "'old' AS Score"
    )
    scored_df = score_toxicity(documents)
    assert_extra_columns_preserved(scored_df)
    toxic_row, *edge_cases = rows(scored_df.select("score", "predicted", "clauses"))
    assert toxic_row[1] == 1
    assert [text[clause["start"] : clause["end"]] for clause in toxic_row[2]] == [
        " You are an idiot!"
    ]
    assert len(edge_cases) == len(EDGE_CASE_ROWS)
    assert all(0 < score < 0.01 and rest == [0, []] for score, *rest in edge_cases)


def test_learns_unknown_insults_despite_many_near_duplicates(spark):
    rng = random.Random(1)
    slurs = ["grzak", "blorft", "snurglo", "snurgla", "snurgli"]

    def make_toxic_text(seed: int, num_words: int = 40) -> str:
        return f"{rng.choice(slurs)} {prose(seed, num_words)} {rng.choice(slurs)}"

    base_text = make_toxic_text(0, 1500)
    toxic = [
        *(make_toxic_text(n) for n in range(1, 41)),
        *(make_near_duplicate(base_text, n) for n in range(40)),
    ]
    doc_rows = make_document_rows([*toxic, *(prose(n, 200) for n in range(100, 600))])
    labels = [(n, int(n < len(toxic))) for n, _, _ in doc_rows] + [
        (None, 1),
        (5, None),
        (6, 1),
    ]
    documents = corpus(spark, doc_rows + EDGE_CASE_ROWS)
    model = fit_toxicity(
        documents, spark.createDataFrame(labels, LABELS_SCHEMA), max_terms=60
    )
    assert all(evidence(make_toxic_text(n), model) >= 1 for n in range(1000, 1030))
    assert all(evidence(prose(n), model) < 1 for n in range(1000, 1100))
    assert (
        evidence("you snurglums", model) >= 1 > evidence("you are not a grzak", model)
    )


def test_mislabelled_near_duplicates_do_not_pollute_lexicon(spark):
    harmless = f"the quince {prose(0, 60)}"
    abusive = [f"grzak {prose(n, 40)} grzak" for n in range(1, 31)]
    toxic = [*abusive, *(f"{harmless} {n}" for n in range(12))]
    doc_rows = make_document_rows([*toxic, *(prose(n, 200) for n in range(100, 400))])
    labels = spark.createDataFrame(
        [(n, int(n < len(toxic))) for n, _, _ in doc_rows], LABELS_SCHEMA
    )
    model = fit_toxicity(corpus(spark, doc_rows), labels)
    assert evidence(harmless, model) < 1 <= evidence("grzak and grzak", model)


@pytest.mark.parametrize("labels", [[], [(903, 1), (907, 1)], [(900, 1), (903, 0)]])
def test_uninformative_labels_yield_default_model(spark, labels):
    model = fit_toxicity(
        corpus(spark, EDGE_CASE_ROWS), spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    assert model == ToxicityModel()
