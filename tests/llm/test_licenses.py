import random

import pytest

from spendlake.llm.licenses import LicenseScanner, min_bands_required
from spendlake.llm.notices import LICENSE_TEMPLATES, LicenseTemplate
from tests.llm import samples
from tests.llm.samples import EDGE_CASE_TEXTS, create_documents_df, make_random_words


def brute_force_max_containment(words: list[str], template: list[str]) -> float:
    """Return the maximum template containment over all scan windows, without candidate retrieval."""
    doc_shingles, template_shingles = (
        list(zip(tokens, tokens[1:], tokens[2:])) for tokens in (words, template)
    )
    stride = 1 << (len(template_shingles) - 1).bit_length()
    windows = (
        doc_shingles[start : start + 2 * stride]
        for start in range(0, len(doc_shingles), stride)
    )
    return max(len(set(window) & set(template_shingles)) for window in windows) / len(
        set(template_shingles)
    )


def test_detects_each_notice_at_correct_offset_without_matching_similar_licenses(spark):
    rng = random.Random(14)
    texts = [
        f"{' '.join(make_random_words(rng, i))}\n# {template.text.upper()}. And on"
        for i, template in enumerate(LICENSE_TEMPLATES)
    ]
    result_df = LicenseScanner().scan(create_documents_df(spark, enumerate(texts)))
    actual = [
        (row.doc_id, row.license, row.containment, row.start)
        for row in result_df.collect()
    ]
    assert sorted(actual) == [
        (i, template.license, 1.0, i) for i, template in enumerate(LICENSE_TEMPLATES)
    ]
    assert "Python" not in samples.get_executed_plan(result_df)


def test_scan_matches_brute_force_on_noisy_notices(spark):
    rng = random.Random(15)
    templates = {f"L{n}": make_random_words(rng, n) for n in (12, 19, 35, 66, 140)}
    texts = []
    for template in [*templates.values()] * 20:
        noisy_notice = [word if rng.random() > 0.06 else "x y" for word in template]
        distractors = [word for other in templates.values() for word in other[:5]]
        texts.append(
            " ".join(
                make_random_words(rng, rng.randrange(300)) + noisy_notice + distractors
            )
        )
    scanner = LicenseScanner(
        [LicenseTemplate(name, " ".join(words)) for name, words in templates.items()]
    )
    actual = {
        row[:3]
        for row in scanner.scan(create_documents_df(spark, enumerate(texts))).collect()
    }
    assert 20 < len(actual) < 90
    assert actual == {
        (doc_id, name, containment)
        for doc_id, text in enumerate(texts)
        for name, template in templates.items()
        if (containment := brute_force_max_containment(text.split(), template)) >= 0.8
    }


def test_scan_handles_edge_case_rows(spark):
    multi_license_text = (
        "word " * 200_000 + "Released under the MIT License. All rights reserved. " * 2
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, multi_license_text),
        (50, multi_license_text),
        (None, "All rights reserved"),
    ]
    actual = (
        LicenseScanner()
        .scan(samples.with_clashing_columns(create_documents_df(spark, rows)))
        .collect()
    )
    assert sorted(actual) == [
        (50, "LicenseRef-All-Rights-Reserved", 1.0, 200_005, 200_008),
        (50, "MIT", 1.0, 200_001, 200_005),
    ]
    assert LicenseScanner().scan(create_documents_df(spark, [])).collect() == []


def test_band_count_is_minimal_for_target_false_negative_rate():
    n_bands = min_bands_required(0.2, 2, 1e-4)
    assert (1 - 0.2**2) ** n_bands <= 1e-4 < (1 - 0.2**2) ** (n_bands - 1)


def test_rejects_template_shorter_than_one_shingle(spark):
    with pytest.raises(ValueError):
        LicenseScanner([LicenseTemplate("MIT", "MIT License")]).scan(
            create_documents_df(spark, [])
        )


def test_spdx_identifier_matches_only_declared_license(spark):
    spdx_ids = [
        "MIT",
        "GPL-2.0",
        "LGPL-3.0",
        "BSD-3-Clause",
        "CC-BY-NC-SA-4.0",
        "Made-Up-1.0",
    ]
    corpus_df = create_documents_df(
        spark,
        enumerate(
            f"// SPDX-License-Identifier: {spdx_id}\nint x;" for spdx_id in spdx_ids
        ),
    )
    actual = LicenseScanner().scan(corpus_df).select("doc_id", "license").collect()
    assert sorted(actual) == list(enumerate(spdx_ids[:-1]))
