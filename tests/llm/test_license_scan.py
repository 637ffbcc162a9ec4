import textwrap

import pytest

from churnspan.llm import jobs
from churnspan.llm.license_scan import LicenseScanner, scan_licenses
from churnspan.llm.license_templates import TEMPLATES, Template
from tests.llm.corpus_data import (
    make_document,
    documents,
    make_edge_case_rows,
    make_text,
)
from tests.support import collect_records, read_stored_rows


@pytest.fixture(scope="module")
def scanner():
    return LicenseScanner(TEMPLATES, 0.75)


def found(scanner, text):
    return [(notice.license, notice.confirmed) for notice in scanner.notices(text)]


def test_matches_every_template_exactly_in_wrapped_comment(scanner):
    for seed, template in enumerate(TEMPLATES):
        comment = textwrap.indent(
            textwrap.fill(template.wording.upper(), 50, break_long_words=False), " * "
        )
        prefix = f"😀 {make_text(seed, 90)}.\n"
        [notice] = scanner.notices(f"{prefix}{comment}\n{make_text(-seed, 90)}")
        assert (notice.license, notice.confirmed, notice.missing, notice.added) == (
            template.license,
            True,
            [],
            [],
        )
        assert (notice.start, notice.end) == (
            len(prefix) + 3,
            len(prefix + comment.rstrip(".")),
        )


def test_matching_template_ranks_first_by_bytes_saved(scanner):
    words = f"{make_text(1)} licensed under the gnu lesser general public license version 2.1 {make_text(2)}".split()
    (best_index, best_savings), *other_matches = scanner.rank(words)
    assert TEMPLATES[best_index].license == "LGPL-2.1"
    assert other_matches and all(best_savings > savings for _, savings in other_matches)
    assert scanner.rank(make_text(1).split()) == []


def test_reports_differences_and_only_significant_ones_prevent_confirmation(scanner):
    [reworded] = scanner.notices("Released under the MIT Licence.")
    assert (reworded.missing, reworded.added, reworded.confirmed) == (
        ["licensed"],
        ["released"],
        True,
    )
    # The license text is deliberately corrupted for this test.
    [altered] = scanner.notices(
        TEMPLATES[0].wording.replace("hereby granted", "not granted")
    )
    assert (altered.license, altered.missing, altered.added, altered.confirmed) == (
        "MIT",
        ["hereby"],
        ["not"],
        False,
    )
    assert found(scanner, "This is not licensed under the MIT License.") == [
        ("MIT", False)
    ]
    assert found(scanner, "Licensed under the Apache License, Version 1.1.") == [
        ("Apache-2.0", False)
    ]
    assert found(scanner, "Why not? All rights reserved.") == [
        ("LicenseRef-Reserved", True)
    ]


def test_ignores_license_keywords_in_ordinary_text(scanner):
    assert (
        found(
            scanner,
            "She lost her driving license, so her rights under the warranty were limited.",
        )
        == []
    )


def test_detects_each_notice_once_in_long_legal_text(scanner):
    text = "Licensed under CC BY-NC-SA 4.0.\nAll rights reserved.\n" * 150
    assert (
        found(scanner, text)
        == [("CC-BY-NC-SA-4.0", True), ("LicenseRef-Reserved", True)] * 150
    )


def test_handles_edge_case_rows_and_custom_templates(spark):
    custom_templates = [Template("House", "Use with the permission of the house only")]
    rows = [
        *make_edge_case_rows(),
        *[
            make_document(
                20, f"{make_text(3, 100_000)} use with the permission of the house only"
            )
        ]
        * 2,
    ]
    scanned = collect_records(scan_licenses(documents(spark, rows), custom_templates))
    assert len(scanned) == len(rows)
    assert [(row["doc_id"], n["end"]) for row in scanned for n in row["notices"]] == [
        (20, rows[-1]["n_chars"])
    ] * 2
    assert scan_licenses(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="must contain"):
        scan_licenses(documents(spark, []), [Template("None", "no cue in here")])


def test_job_detects_every_declared_license(spark, small_dir):
    phrases = {
        "Apache-2.0": "Apache License",
        "CC-BY-NC-4.0": "CC BY-NC",
        "GPL-3.0": "GNU General",
    } | {
        "LicenseRef-Reserved": "All rights reserved",
        "MIT": "MIT License",
    }
    expected = {
        row["doc_id"]: ",".join(
            name for name, phrase in phrases.items() if phrase in row["text"]
        )
        for row in read_stored_rows(small_dir, "documents")
    }
    assert any(expected.values())
    assert {
        row["doc_id"]: row["licenses"]
        for row in collect_records(jobs.license_notices(spark, small_dir))
    } == expected
