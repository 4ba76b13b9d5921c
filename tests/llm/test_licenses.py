import random
import textwrap

import pytest

from tabsift.llm.jobs import license_notices
from tabsift.llm.license_templates import LICENSE_FROM_TAG, Template, standard_templates
from tabsift.llm.licenses import _LicenseScanner, find_notices, scan_licenses
from tests.support import assert_rows_equal, plan_of

TEMPLATES = [
    template
    for template in standard_templates()
    if template.license != LICENSE_FROM_TAG
]


def written_out(template):
    return f"{template.text} {template.rest}".replace("{", "").replace("}", "")


MIT = written_out(TEMPLATES[0])


@pytest.fixture
def notices(numbered):
    def collect_notices(texts, **options):
        notices_df = numbered(texts).select("doc_id", find_notices("text", **options))
        return [result for _, result in sorted(notices_df.collect())]

    return collect_notices


def test_detects_every_template_standalone_and_embedded_in_prose(notices, texts):
    templates, prose = TEMPLATES, [t for t in texts.values() if "icens" not in t]
    prose = [text for text in prose if "rights" not in text]
    standalone = list(map(written_out, templates))
    embedded = [
        f"{prose[i]}\n{textwrap.indent(text.upper(), ' * ')}\n{prose[-i]}"
        for i, text in enumerate(standalone)
    ]
    actual = [
        [(notice.license, notice.modified) for notice in result]
        for result in notices(standalone + embedded)
    ]
    assert actual == [[(template.license, False)] for template in templates] * 2


def test_detects_all_adjacent_notices_in_a_block(notices):
    rng = random.Random(6)
    license_by_text = {
        written_out(template): template.license for template in TEMPLATES
    }
    license_by_text |= {
        f"SPDX-License-Identifier: {name}": name for name in license_by_text.values()
    }
    samples = [
        rng.sample(sorted(license_by_text), rng.randint(2, 14)) for _ in range(150)
    ]
    results = notices([".\n".join(sample) for sample in samples])
    for sample, result in zip(samples, results):
        assert [notice.license for notice in result] == list(
            map(license_by_text.get, sample)
        )


class BruteForceMatcher(_LicenseScanner):
    """Aligns every template with the full text, without prefiltering, ranking or pruning."""

    def _blocks(self, text):
        yield 0, len(text)

    def _best_notice(self, words):
        confirmed = filter(
            None, (self._confirm(template, words, 0) for template in self._wordings)
        )
        return max(confirmed, key=lambda match: match.merit, default=None)


def test_ranked_search_matches_brute_force():
    # Synthetic notices with about 2% of their words replaced or deleted.
    rng = random.Random(7)

    def add_noise(template):
        words = written_out(template).split()
        return " ".join(
            word if rng.random() > 0.02 else rng.choice(["", "plum"]) for word in words
        )

    def find_matches(scanner, text):
        return [match._replace(bytes_saved=0) for match in scanner.scan(text)]

    ranked, brute_force = (
        cls(standard_templates(), 0.9) for cls in (_LicenseScanner, BruteForceMatcher)
    )
    modified_flags = set()
    for _ in range(40):
        separator = ".\n" + "Some words lie between. " * rng.choice([0, 2, 200])
        text = separator.join(map(add_noise, rng.sample(TEMPLATES, rng.randint(1, 4))))
        expected = find_matches(brute_force, text)
        assert find_matches(ranked, text) == expected
        modified_flags |= {match.modified for match in expected}
    assert modified_flags == {False, True}


def test_only_exact_template_matches_are_reported_as_unmodified(notices):
    # Synthetic cases: paraphrased notices, and licenses with substituted names or altered terms.
    text_by_license = {
        t.license: f"{t.text} {t.rest}".replace("{}", "7.") for t in reversed(TEMPLATES)
    }
    endorsement_clause = "3. The name of Ada Quill may not be used to endorse or promote products derived "
    endorsement_clause += (
        "from this software without specific prior written permission. THIS SOFTWARE IS"
    )
    expected = {
        MIT.replace("hereby granted", "hereby denied"): [("MIT", True)],
        MIT.replace("restriction,", "restriction for non-commercial use only,"): [
            ("MIT", True)
        ],
        MIT.replace("THE AUTHORS OR COPYRIGHT HOLDERS", "QUILL AND SONS LTD"): [
            ("MIT", False)
        ],
        TEMPLATES[0].text: [("MIT", True)],
        "Licensed under the MIT License for non-commercial use only.": [("MIT", True)],
        "This file isn't licensed under the MIT License": [],
        "It may not be distributed under the MIT License": [],
        "SPDX-License-Identifier: MIT-0": [("MIT-0", False)],
        "/* SPDX-License-Identifier: MIT AND GPL-3.0-only */": [
            ("MIT AND GPL-3.0-only", False)
        ],
        text_by_license["BSD-4-Clause"].replace("the copyright holder", "Quill Ltd"): [
            ("BSD-4-Clause", False)
        ],
        text_by_license["BSD-2-Clause"].replace(
            "THIS SOFTWARE IS", endorsement_clause
        ): [("BSD-3-Clause", False)],
        "Distributed under the MIT License": [("MIT", False)],
        "It is licensed under the terms of the MIT license.": [("MIT", False)],
        "Licensed under the GNU General Public License v3.0": [("GPL-3.0", False)],
    }
    actual = [
        [(notice.license, notice.modified) for notice in result]
        for result in notices(list(expected))
    ]
    assert actual == list(expected.values())


def test_reports_rewording_and_rejects_changed_meaning(notices):
    # Synthetic license texts with deliberate changes.
    (reworded,), *rejected = notices(
        [
            MIT.replace("any person", "every reader"),
            MIT.replace("is hereby granted", "is not granted"),
            "Licensed under the GNU General Public License, version 7.",
            "This is not licensed under the MIT License.",
            "A driving license gives you rights, with permission.",
        ]
    )
    assert reworded.differences == [("any person", "every reader")]
    assert (
        reworded.license == "MIT"
        and reworded.modified
        and 0.9 < reworded.similarity < 1
    )
    assert reworded.bytes_saved > 100
    assert rejected == [[]] * 4


def test_reports_offsets_of_all_notices_in_long_text(notices):
    lines = [
        "All rights reserved",
        "Released under the MIT Licence",
        "licensed under CC BY-NC-SA 4.0",
    ]
    text = "İ " + ". ".join(lines) + " filler" * 300_000 + f" {lines[0]}." * 200
    (matches,) = notices([text])
    assert [text[notice.start : notice.end] for notice in matches] == lines + lines[
        :1
    ] * 200


def test_custom_templates_need_no_standard_keyword_and_ties_use_template_order(notices):
    template_text = "You may frobnicate this work on weekdays only"
    custom_templates = [
        Template("First", template_text),
        Template("Second", template_text),
    ]
    assert [
        n.license
        for n in notices([f"Note: {template_text}."], templates=custom_templates)[0]
    ] == ["First"]


def test_handles_edge_case_rows(frame):
    rows = [(None, "All rights reserved.", 1)] * 2 + [(2, None, 1), (3, "", 1)]
    docs = frame("doc_id bigint, text string, license int", rows)
    reserved_row = (None, "LicenseRef-All-Rights-Reserved")
    assert_rows_equal(
        scan_licenses(docs)["doc_id", "license"],
        [reserved_row] * 2 + [(2, None), (3, None)],
    )
    assert scan_licenses(docs.limit(0)).isEmpty()


def test_sample_notices_match_substring_search(spark, corpus_dir, texts):
    phrases = {
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "GPL-3.0": "General Public License, version 3",
        "Apache-2.0": "Apache License",
        "MIT": "MIT License",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
    }
    expected = [
        (doc_id, license_id)
        for doc_id, text in texts.items()
        for license_id, phrase in phrases.items()
        for _ in range(text.count(phrase))
    ]
    actual = license_notices(spark, corpus_dir)
    assert expected and "Exchange" not in plan_of(actual)
    assert_rows_equal(actual.select("doc_id", "license").dropna(), expected)
