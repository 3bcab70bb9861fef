import random
from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from desklake.llm import fingerprints
from tests.llm.samples import make_edge_case_rows, prose, table
from tests.support import assert_rows


def reference_fingerprint(text: str) -> str:
    fields = [len(text)]
    for base, modulus in zip(fingerprints.BASES, fingerprints.MODULI):
        value = 0
        for character in reversed(text):
            value = (value * base + ord(character) + 1) % modulus
        fields.append(value)
    return "".join(f"{field:08x}" for field in fields)


def reference_similarity(text: str, other: str) -> float:
    prefix_len = len(commonprefix([text, other]))
    suffix_len = len(commonprefix([text[prefix_len:][::-1], other[prefix_len:][::-1]]))
    counts = []
    for source, target in ((text, other), (other, text)):
        shingles = {target[pos : pos + 16] for pos in range(len(target) - 15)}
        covered = {
            pos + k
            for pos in range(len(source))
            if source[pos : pos + 16] in shingles
            for k in range(16)
        }
        counts.append(
            len(
                covered.union(
                    range(prefix_len), range(len(source) - suffix_len, len(source))
                )
            )
        )
    return min(counts) / max(len(text), len(other)) if text or other else 1.0


@settings(max_examples=40, deadline=None)
@given(st.text("ab\0😀", max_size=12))
def test_prefix_hashes_match_direct_string_comparison(text):
    hashes = fingerprints.PrefixHashes([text])
    left, right = (grid.ravel() for grid in np.indices((len(text) + 1,) * 2))
    max_lengths = len(text) - np.maximum(left, right)
    assert list(hashes.equal(left, right, max_lengths)) == [
        text[a : a + n] == text[b : b + n] for a, b, n in zip(left, right, max_lengths)
    ]
    assert list(hashes.common_extension(left, right, max_lengths)) == [
        len(commonprefix([text[a:], text[b:]])) for a, b in zip(left, right)
    ]
    suffix_lengths = hashes.common_extension(
        left, right, np.minimum(left, right), backward=True
    )
    assert list(suffix_lengths) == [
        len(commonprefix([text[:a][::-1], text[:b][::-1]])) for a, b in zip(left, right)
    ]


def test_edge_case_and_long_texts_match_reference(spark):
    texts = [row[:2] for row in make_edge_case_rows()]
    edited = [
        text and f"{text[: len(text) // 3]}…{text[len(text) // 2 :]}"
        for _, text in texts
    ]
    pairs = [
        (*row, other)
        for row, other in zip(
            texts * 2, edited + [text for _, text in texts[1:]] + [None]
        )
    ]
    expected = []
    for doc_id, text, other in (
        (doc_id, text or "", other or "") for doc_id, text, other in pairs
    ):
        prefix_len = len(commonprefix([text, other]))
        suffix_len = len(
            commonprefix([text[prefix_len:][::-1], other[prefix_len:][::-1]])
        )
        similarity = reference_similarity(text, other)
        expected.append(
            (
                doc_id,
                len(text),
                reference_fingerprint(text),
                reference_fingerprint(other),
                prefix_len,
                suffix_len,
                similarity,
            )
        )
    docs = table(spark, pairs, "doc_id long, text string, other string")
    assert_rows(fingerprints.fingerprint_texts(docs, others=["other"]), expected)


def test_similarity_includes_shared_text_between_edits(spark):
    # The edits are synthetic test data.
    text = prose(random.Random(1), 300)
    others = [
        f"#{text[1:-1]}#",
        text[700:] + text[:700],
        f"#{text[:400]} new {text[400:900]}{text[950:]}#",
        text * 2,
    ]
    docs = table(
        spark,
        [(k, text, other) for k, other in enumerate(others)],
        "doc_id long, text string, other string",
    )
    actual = [
        row.near_other
        for row in sorted(
            fingerprints.fingerprint_texts(docs, others=["other"]).collect()
        )
    ]
    assert actual == [reference_similarity(text, other) for other in others]
    assert min(actual[:3]) > 0.95 and actual[3] == 0.5


def test_common_extensions_at_given_offsets(spark):
    docs = table(spark, [(1, "abcabcx", "zabcabd"), (2, None, "a")])
    offsets = expr("array((0, 1), (3, 1), (7, 0), (9, 0), (int(null), 0))")
    actual = fingerprints.common_extensions(docs, "lang", offsets).filter("length > 0")
    assert_rows(actual, [(1, 0, 1, 5), (1, 3, 1, 3)])


def test_empty_input_returns_no_rows(spark):
    assert_rows(fingerprints.fingerprint_texts(table(spark, []), ["lang"]), [])
