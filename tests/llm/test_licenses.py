"""Tests for license scanning, using a naive reference search and notices with known edits."""

import re

import pytest

from gaugeworks.llm.license_templates import LICENSE_NOTICES, LicenseTemplate
from gaugeworks.llm.licenses import scan_licenses
from gaugeworks.llm.queries import license_findings
from gaugeworks.plans import skew
from tests.comparison import assert_rows_equal, physical_plan
from tests.llm.corpus import documents, edge_case_documents, generate_text
from tests.llm.plain import ascii_lower

LICENSE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def license_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def expected_license_matches(text):
    words = license_words(text)
    ngrams = {
        (i, " ".join(words[i : i + size])) for i in range(len(words)) for size in (2, 3)
    }
    positions = [i for i, ngram in ngrams if ngram in LICENSE_PHRASES]
    labels = {LICENSE_PHRASES[ngram] for _, ngram in ngrams if ngram in LICENSE_PHRASES}
    return (
        len(words),
        len(positions),
        min(positions, default=None),
        max(positions, default=None),
        ",".join(sorted(labels)),
    )


def test_base_phrases_match_naive_search(spark, stored, sample):
    phrase_cases = [
        "CC-BY",
        "cc cc_by by CC\nBY",
        "cc by " * 3000,
        "ALL rights, reserved; General Public License!",
    ]
    phrase_cases += [
        "all rights",
        "ccby écc by cc by4 cc by",
        "general public licence",
        "all the rights reserved",
        "cc",
    ]
    rows = (
        sample("documents") + edge_case_documents() + documents(phrase_cases * 2, 10**6)
    )
    findings = license_findings(spark, stored(rows)).collect()
    assert_rows_equal(
        [row[:6] for row in findings],
        [(row[0], *expected_license_matches(row[1])) for row in rows],
    )
    for row in findings:
        assert set(row.base_labels.split(",")) <= {
            "",
            *row.labels.split(","),
        } and row.score == bool(row.labels)
    assert {"mit", "apache-2.0", "cc-by,cc-by-nc", "gpl,gpl-3.0"} <= {
        row.labels for row in findings
    }
    assert license_findings(spark, stored([])).count() == 0


def test_edited_notices_match_across_diagonals_and_are_scored_by_edit_distance(
    cluttered,
):
    notice = next(template for template in LICENSE_NOTICES if template.label == "mit")
    words = license_words(notice.text)
    n_words = len(words)
    variants = {
        "whole": (words, [(n_words, 0)]),
        "inserted": (
            words[:15] + ["x", "y"] + words[15:33] + ["z"] + words[33:],
            [(n_words + 3, 3)],
        ),
        "dropped": (words[:14] + words[16:31] + words[32:], [(n_words - 3, 3)]),
        "reworded": (["x"] + words[1:20] + ["y"] + words[21:], [(n_words, 2)]),
        "half": (words[: n_words // 2 + 5], []),
        "backwards": (words[::-1], []),
    }
    texts = [
        " ".join([generate_text(1, 12), *variant, generate_text(2, 40)])
        for variant, _ in variants.values()
    ]
    scanned_df = scan_licenses(
        cluttered(documents([*texts, f"{notice.text} {notice.text}"])), [notice]
    )
    actual = [
        [(m.start, m.length, m.score) for m in row.matches]
        for row in scanned_df.sort("doc_id").collect()
    ]
    assert actual[:-1] == [
        [(12, length, 1 - n_edits / n_words) for length, n_edits in matches]
        for _, matches in variants.values()
    ]
    assert actual[-1] == [(0, n_words, 1.0), (n_words, n_words, 1.0)]
    assert not re.search("Python|Arrow|NestedLoop|Cartesian", physical_plan(scanned_df))


def test_matches_notice_truncated_at_either_end_of_text(cluttered):
    template = LicenseTemplate("made-up", " ".join(f"w{n}" for n in range(20)), 0.8)
    rows = documents(
        [" ".join(template.text.split()[2:]), " ".join(template.text.split()[:-3])]
    )
    matches_df = scan_licenses(cluttered(rows), [template]).select("doc_id", "matches")
    assert_rows_equal(
        matches_df,
        [(0, [(0, 18, 0, "made-up", 0.9)]), (1, [(0, 17, 0, "made-up", 0.85)])],
    )


def test_candidates_exclude_template_text_and_may_exceed_broadcast_threshold(
    cluttered, monkeypatch, like_a_cluster
):
    notice = max(LICENSE_NOTICES, key=lambda template: len(template.text))
    docs = cluttered(
        documents([f"{generate_text(n, 5)} {notice.text}" for n in range(100)])
    )
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 100 * 200)
    broadcast_result_df = scan_licenses(docs, [notice])
    assert not re.search("SortMergeJoin|from_json", physical_plan(broadcast_result_df))
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    assert_rows_equal(
        scan_licenses(docs, [notice]).filter("size(matches) = 1"), broadcast_result_df
    )


def test_rejects_template_threshold_too_low_for_ngram_filter(cluttered):
    with pytest.raises(ValueError, match="cannot find every match"):
        scan_licenses(
            cluttered([]), [LicenseTemplate("made-up", "one two three four", 0.5)]
        )
