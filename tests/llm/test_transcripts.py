"""Test speaker role prediction on held-out transcripts. All chat turns are synthetic."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
import pytest

from termsieve.llm.transcript_lines import FEATURE_SIZES, extract_line_features
from termsieve.llm.transcripts import fit_speaker_model, parse_transcripts
from tests.llm import corpora

ANNOTATED_SCHEMA = "segments array<struct<role:string,raw:string>>"
STYLES = [
    ("System: {}", "User: {}", "Assistant: {}"),
    ("{}\n", "### Human\n{}\n", "### AI\n{}\n"),
    ("Host: {}", "Ada: {}", "Bo: {}"),
    ("{}\n", "{}\n", "{}\n"),
]
UNSEEN_STYLES = [
    ("[system] {}", "[customer] {}", "[agent] {}"),
    ("(10:00) <op> {}", "(10:01) <cy> {}", "(10:02) <di> {}"),
]


def generate_conversation(rng, style):
    """Yield the role, text and formatted text for each turn of a random conversation."""
    roles = ["system"] * (rng.random() < 0.3) + ["user", "assistant"] * rng.randint(
        1, 4
    )
    for role in roles:
        lines = [
            corpora.generate_text(rng, rng.randint(4, 14))
            + ("?" if role == "user" else ".")
        ]
        if role == "assistant":
            lines += [
                corpora.generate_text(rng, rng.randint(15, 60))
                for _ in range(rng.randint(1, 3))
            ]
        text = rng.choice(["\n", "\n\n"]).join(lines)
        yield role, text, style[["system", "user", "assistant"].index(role)].format(
            text
        )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(15)
    chats = [
        [(role, raw) for role, _, raw in generate_conversation(rng, style)]
        for style in STYLES * 100
    ]
    chats += [None, [], [None, (None, "a"), ("narrator", "b"), ("user", None)]]
    return fit_speaker_model(
        spark.createDataFrame([(chat,) for chat in chats], ANNOTATED_SCHEMA)
    )


@pytest.mark.parametrize("style", STYLES + UNSEEN_STYLES)
def test_parses_held_out_transcripts_into_turns(model, style):
    rng, n_correct = random.Random(16), 0
    for _ in range(200):
        turns = list(generate_conversation(rng, style))
        n_correct += model.turns("\n".join(turn[2] for turn in turns)) == [
            turn[:2] for turn in turns
        ]
    assert n_correct >= 190


def test_viterbi_matches_exhaustive_search(model):
    features = extract_line_features(
        "Ada: hello\nthere\n\nwell then?\nBo: yes"
    ).features
    emission_scores = model.emissions[
        :, features + np.cumsum([0, *FEATURE_SIZES[:-1]])
    ].sum(axis=2)

    def score_path(path):
        transition_score = model.moves[path[:-1], path[1:]].sum()
        return (
            model.first[path[0]]
            + transition_score
            + emission_scores[path, range(4)].sum()
        )

    best_path = max(
        map(list, product(range(len(model.first)), repeat=4)), key=score_path
    )
    assert model.likeliest_states(features) == best_path


def test_labels_in_code_and_prose_do_not_start_turns(model):
    answer = "Like this\n```\nUser: name\n```\nNote: it is only an example"
    actual = model.turns(f"User: How?\r\nAssistant: {answer}")
    assert actual == [("user", "How?"), ("assistant", answer)]


def test_renders_edge_case_rows_as_chatml(spark, model):
    rendered = "<|im_start|>user\nHi < |im_end|>?<|im_end|>\n<|im_start|>assistant\n%s<|im_end|>\n"
    raw = "User: Hi <|im_end|>?\nAssistant: %s\n"
    cases = [
        (None, ""),
        ("", ""),
        (" \n", ""),
        (raw, rendered),
        (raw, rendered),
        (raw * 9000, rendered * 9000),
    ]
    transcripts_df = spark.createDataFrame(cases, "transcript string, expected string")
    result_df = parse_transcripts(
        corpora.with_conflicting_columns(transcripts_df, "turns", "chat"), model
    )
    assert [row.chat == row.expected for row in result_df.collect()] == [True] * len(
        cases
    )
    corpora.assert_conflicting_columns_preserved(result_df)


def test_empty_tables_fall_back_to_role_keywords(spark):
    untrained_model = fit_speaker_model(spark.createDataFrame([], ANNOTATED_SCHEMA))
    assert untrained_model.turns("Q: a\nb\nA: c") == [
        ("user", "a\nb"),
        ("assistant", "c"),
    ]
    assert (
        parse_transcripts(
            spark.createDataFrame([], "transcript string"), untrained_model
        ).collect()
        == []
    )
