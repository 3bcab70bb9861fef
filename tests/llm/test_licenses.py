import hashlib
import textwrap

import pytest

from desklake.llm import license_texts, licenses
from desklake.llm.license_texts import ALL_RIGHTS_RESERVED, TEXTS
from desklake.sources.lookup import BROADCAST_SETTING
from tests.llm.samples import make_edge_case_rows, table
from tests.support import assert_rows, settings

KNOWN_LICENSE_SCHEMA = "license_id string, text string"


def test_matching_ignores_formatting_but_rejects_changed_terms(spark):
    # The copyright holders are fictitious.
    commented = textwrap.indent(textwrap.fill(TEXTS["MIT"], 47), " * ").replace(
        "sublicense", "sub-licence"
    )
    bulleted = (
        TEXTS["BSD-3-Clause"]
        .replace("1. ", "* ")
        .replace("2. ", "(b) ")
        .replace("HOLDER", "OWNER")
    )
    cases = [
        (
            f"The MIT License (MIT)\r\n\r\nCopyright (c) 2021 Example Ltd\r\n\r\n{commented}",
            ["MIT"],
            True,
        ),
        (f"© Some One\nAll rights reserved.\n\n{bulleted}", ["BSD-3-Clause"], True),
        (
            TEXTS["Apache-2.0"].upper().replace("HTTP:", "HTTPS:").replace('"', "“"),
            ["Apache-2.0"],
            True,
        ),
        (TEXTS["MIT"].replace("free of charge", "for a fee"), [], False),
        (f"Some code\n\n{TEXTS['MPL-2.0']}\n\nmore code", ["MPL-2.0"], False),
        (
            "Text.\nLicensed under CC BY-NC 4.0.\nReleased under the MIT licence!",
            ["CC-BY-NC-4.0", "MIT"],
            False,
        ),
        (
            "Text.\nThis work is licensed under the GNU General Public License, version 3.",
            ["GPL-3.0-only"],
            False,
        ),
        (
            "Text.\nCopyright 2020 Example Ltd. All rights reserved.",
            [ALL_RIGHTS_RESERVED],
            False,
        ),
        ("This is not released under the MIT License.", [], False),
        *((text, [license_id], True) for license_id, text in TEXTS.items()),
    ]
    actual = licenses.scan_licenses(
        table(spark, [(k, case[0]) for k, case in enumerate(cases)]),
        licenses.known_licenses(spark),
    )
    assert_rows(
        actual.select("doc_id", "licenses", "is_license_text"),
        [(k, *case[1:]) for k, case in enumerate(cases)],
    )


@pytest.mark.parametrize("broadcast", ["2000000", "0"])
def test_detects_embedded_multi_paragraph_licenses(spark, broadcast):
    names = ("MIT", "ISC", "BSD-3-Clause", "Apache-2.0")
    texts = [(name, TEXTS[name].replace("License", "Licence")) for name in names]
    separators = ("\n", "\n\n")
    cases = [
        (name, sep.join(["A program", *text.splitlines(), "end"]))
        for name, text in texts
        for sep in separators
    ]
    docs = table(spark, [(k, text) for k, (_, text) in enumerate(cases)])
    with settings(spark, {BROADCAST_SETTING: broadcast}):
        actual = licenses.scan_licenses(docs, licenses.known_licenses(spark))
    expected = [(k, [name], False) for k, (name, _) in enumerate(cases)]
    assert_rows(actual.select("doc_id", "licenses", "is_license_text"), expected)


def test_detects_standalone_and_embedded_long_licenses(spark):
    names, texts = zip(*license_texts.get_long_license_texts().items())
    assert {"Apache-2.0", "GPL-3.0-only", "MPL-2.0", "CC-BY-SA-4.0"} <= set(names)
    docs = table(
        spark, list(enumerate([*texts, *(f"Before\n{text}\nAfter" for text in texts)]))
    )
    actual = sorted(
        licenses.scan_licenses(docs, licenses.known_licenses(spark)).collect()
    )
    for name, standalone, embedded in zip(names, actual, actual[len(names) :]):
        assert standalone.licenses == [name] and standalone.is_license_text
        assert name in embedded.licenses and not embedded.is_license_text


def test_handles_edge_case_rows_with_custom_catalog(spark):
    catalog = [
        ("B", "Use it."),
        ("A", "use IT"),
        ("A", "use IT"),
        ("blank", "…"),
        ("null", None),
        (None, "x"),
    ]
    input_rows = [*make_edge_case_rows(), (500, "x\n\nUse\nit!")]
    actual = licenses.scan_licenses(
        table(spark, input_rows), table(spark, catalog, KNOWN_LICENSE_SCHEMA)
    ).collect()
    assert len(actual) == len({row[:2] for row in input_rows})
    (match,) = [row for row in actual if row.has_license]
    assert match == (
        500,
        hashlib.sha256(b"xuseit").hexdigest(),
        True,
        ["A", "B"],
        False,
        [(3, 4, "A"), (3, 4, "B")],
    )


def test_handles_empty_inputs(spark):
    assert (
        licenses.scan_licenses(
            table(spark, []), table(spark, [("A", "a")], KNOWN_LICENSE_SCHEMA)
        ).collect()
        == []
    )
    assert (
        licenses.scan_licenses(
            table(spark, [(1, "a")]), table(spark, [], KNOWN_LICENSE_SCHEMA)
        )
        .first()
        .licenses
        == []
    )
