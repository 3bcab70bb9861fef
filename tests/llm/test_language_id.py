import random
from collections import Counter

import pytest
import regex

from desklake.llm import language_id
from tests.llm.samples import SYLLABLES, make_edge_case_rows, prose, table
from tests.support import assert_rows, rows


def hash_ngram(ngram: str) -> int:
    value = 0
    for character in ngram:
        value = ((value ^ value >> 15) + ord(character)) * 0x9E3779B1 % 2**32
    return value


def reference_profile(text: str, size: int) -> list[int]:
    padded = [
        f" {''.join(letter.lower()[0] for letter in word)} "
        for word in regex.findall(r"[\p{L}\p{M}]+", text)
    ]
    ngrams = Counter(
        word[pos : pos + n]
        for word in padded
        for n in range(1, 5)
        for pos in range(len(word) - n + 1)
    )
    return [
        value
        for _, value in sorted(
            (-count, hash_ngram(ngram))
            for ngram, count in ngrams.items()
            if ngram != " "
        )
    ][:size]


@pytest.fixture(scope="module")
def profiles(spark):
    return language_id.fit_profiles(table(spark, make_edge_case_rows()), size=100)


def test_profiles_and_distances_match_brute_force(spark, profiles):
    texts = {
        lang: " ".join(
            {text or "" for _, text, label, _ in make_edge_case_rows() if label == lang}
        )
        for lang in SYLLABLES
    }
    assert profiles.grams == {
        lang: reference_profile(text, 100) for lang, text in texts.items()
    }
    expected = []
    for doc_id, text, _, _ in make_edge_case_rows():
        doc_profile = reference_profile(text or "", 100)
        distance, lang = min(
            (
                sum(
                    abs(profile.index(ngram) - rank) if ngram in profile else 100
                    for rank, ngram in enumerate(doc_profile)
                ),
                lang,
            )
            for lang, profile in profiles.grams.items()
        )
        expected.append(
            (doc_id, lang, 1 - distance / (100 * len(doc_profile)))
            if doc_profile
            else (doc_id, "und", 0.0)
        )
    assert_rows(
        language_id.identify_languages(table(spark, make_edge_case_rows()), profiles),
        expected,
    )


def test_identifies_held_out_texts_with_small_training_sample(spark):
    rng = random.Random(10)
    input_rows = [
        (k, prose(rng, rng.randint(4, 60), lang), lang)
        for k, lang in enumerate([*SYLLABLES] * 200)
    ]
    fitted_profiles = language_id.fit_profiles(
        table(spark, input_rows[:300]), sample_per_language=20
    )
    predictions = language_id.identify_languages(
        table(spark, input_rows[300:]), fitted_profiles
    )
    assert_rows(
        predictions.select("doc_id", "lang_pred"),
        [(k, lang) for k, _, lang in input_rows[300:]],
    )


def test_filter_keeps_only_texts_in_known_languages(spark, profiles):
    docs = table(
        spark,
        [
            (1, "theron anhe of it", "bb"),
            (2, None, "aa"),
            (3, "1 2 ́", "aa"),
            (4, "日本語の文", "aa"),
        ],
    )
    filtered_df = language_id.filter_identified(docs, profiles)
    assert filtered_df.columns == docs.columns
    assert rows(filtered_df, "doc_id", "lang", "score") == [(1, "aa", "clash")]


def test_language_is_undetermined_without_training_labels(spark):
    empty_profiles = language_id.fit_profiles(table(spark, []))
    assert_rows(
        language_id.identify_languages(table(spark, [(1, "text")]), empty_profiles),
        [(1, "und", 0.0)],
    )
    assert_rows(language_id.identify_languages(table(spark, []), empty_profiles), [])
