"""Tests for license detection against brute-force rule matching and pairwise overlap resolution."""

import re
from operator import itemgetter
from random import Random

from sparkroster.llm.license_rules import RULES, Rule
from sparkroster.llm.license_scan import WORD, find_licenses
from sparkroster.llm.queries import license_findings
from tests.llm.support import (
    create_corpus_df,
    make_documents,
    read_corpus,
    write_corpus,
)
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.plans import get_initial_plan

PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
BSD_CLAUSES = """Redistribution and use in source and binary forms, with or without modification,
    are permitted provided that the following conditions are met: 1. Redistributions of source code
    must retain the above copyright notice. 2. Redistributions in binary form must reproduce it in
    the documentation and/or other materials provided with the distribution."""
NOTICES = {
    "Released under the MIT License.": "mit",
    "Licensed under the Apache License,\n * Version 2.0 (the 'License')": "apache,apache-2.0",
    "SPDX-License-Identifier: GPL-2.0-or-later": "gpl-2.0-or-later",
    "the GNU Lesser General Public License, version 3": "gpl,lgpl-3.0",
    "GNU Affero General Public License as published by the Free Software Foundation, either "
    "version 3 of the License, or (at your option) any later version.": "agpl-3.0-or-later,gpl",
    "Licensed under CC BY-NC 4.0.": "cc-by-nc-4.0",
    "Creative Commons Attribution-NonCommercial-ShareAlike": "cc-by-nc-sa",
    "Dual: MPL 2.0 or GPLv3": "gpl-3.0,mpl-2.0",
    f"{BSD_CLAUSES} THIS SOFTWARE IS PROVIDED AS IS": "bsd-2-clause",
    f"{BSD_CLAUSES} 3. No name may be used to endorse or promote products": "bsd-3-clause",
    "Alle Rechte vorbehalten": "all-rights-reserved",
    "Er kam mit dem Apache, to submit license plates": "",
}


def tokenize_words(text):
    return re.findall(WORD, (text or "").encode().lower().decode())


def brute_force_detections(text, rules):
    normalized_text = " ".join(["", *tokenize_words(text), ""])
    detections = []
    for index, rule in enumerate(rules):
        for match in re.finditer(f"(?<= )(?:{rule.pattern}) ", normalized_text):
            start, end = (
                normalized_text.count(" ", 1, offset) for offset in match.span()
            )
            detections.append(
                {"start": start, "end": end, "rule": index, **rule._asdict()}
            )

    def suppresses(other, detection):
        if other["priority"] != detection["priority"]:
            overlaps = (
                other["start"] < detection["end"] and detection["start"] < other["end"]
            )
            return overlaps and other["priority"] > detection["priority"]
        if (other["start"], other["end"]) == (detection["start"], detection["end"]):
            return other["rule"] < detection["rule"]
        return other["start"] <= detection["start"] and detection["end"] <= other["end"]

    return sorted(
        (
            detection["start"],
            detection["end"],
            detection["rule"],
            any(suppresses(other, detection) for other in detections),
        )
        for detection in detections
    )


def assert_detections(spark, texts, rules):
    rows = collect_rows(
        find_licenses(
            create_corpus_df(spark, make_documents(texts), clashing=True), rules
        )
    )
    assert len(rows) == len(texts)
    for doc_id, _, detections in rows:
        actual = list(
            map(itemgetter("start", "end", "rule", "is_suppressed"), detections)
        )
        assert actual == brute_force_detections(texts[doc_id], rules)


def test_counts_base_phrases_in_sample_edge_case_and_fuzzed_texts(
    spark, mixed_dir, tmp_path
):
    rng = Random(0)
    fragments = [
        "MIT",
        "mİt",
        "Apache",
        "general",
        "public",
        "License",
        *" " * 6,
        *"\n_-é1\xa0",
    ]
    documents = read_corpus(mixed_dir)
    documents += make_documents(
        "".join(rng.choices(fragments, k=200)) for _ in range(200)
    )
    expected = []
    for document in documents:
        words = tokenize_words(document.text)
        label_by_offset = {
            offset: label
            for phrase, label in PHRASES.items()
            for offset in range(len(words))
            if words[offset : offset + phrase.count(" ") + 1] == phrase.split()
        }
        offset_bounds = min(label_by_offset, default=None), max(
            label_by_offset, default=None
        )
        labels = ",".join(sorted(set(label_by_offset.values())))
        expected.append(
            (document.doc_id, len(words), len(label_by_offset), *offset_bounds, labels)
        )
    report_df = license_findings(spark, write_corpus(tmp_path, documents))
    assert_rows_equal(report_df.drop("labels", "score"), expected)


def test_common_notices_get_most_specific_label(spark, tmp_path):
    report_df = license_findings(spark, write_corpus(tmp_path, make_documents(NOTICES)))
    rows = sorted(collect_rows(report_df.select("doc_id", "labels", "score")))
    assert [labels for _, labels, _ in rows] == list(NOTICES.values())
    assert [rows[i][2] for i in (0, 1, 8, -1)] == [0.6, 0.85, 0.98, 0]


def test_keyword_prefilter_has_no_false_negatives(spark):
    simplified_patterns = [
        re.sub(r"\[(.)[^]]*\]", r"\1", rule.pattern) for rule in RULES
    ]
    minimal_patterns = [
        re.sub(r"\(\?:[^()]*\)\?", "", pattern) for pattern in simplified_patterns
    ]
    texts = [
        alternative
        for pattern in minimal_patterns
        for alternative in pattern.split("|")
    ]
    assert_detections(spark, [*texts, *NOTICES], RULES)


def test_overlaps_are_resolved_by_priority_containment_and_order(shuffling_spark):
    rng = Random(0)
    patterns = [" ".join(rng.choices("abc", k=rng.randint(1, 4))) for _ in range(14)]
    rules = [
        Rule(pattern, rng.randint(1, 3), pattern[0], pattern) for pattern in patterns
    ]
    texts = [" ".join(rng.choices("abcd", k=30)) for _ in range(100)]
    assert_detections(shuffling_spark, texts, rules + rules[:3])


def test_scan_uses_no_python_udfs_and_shuffles_once(spark, sample_dir):
    plan = get_initial_plan(license_findings(spark, sample_dir))
    assert not re.search("Python|Pandas|Arrow", plan)
    assert (plan.count("Exchange "), plan.count("regexp_extract_all")) == (1, 1)
