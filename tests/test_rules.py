"""Tests for validating rules and loading them from a config file."""

from dataclasses import replace

import pytest

from sparkroster.rules import DEFAULT_RULES, Bands, PerformanceThresholds, load_rules


@pytest.mark.parametrize(
    ("limits", "labels"), [((), "a"), ((1,), "a"), ((2, 1), "abc")]
)
def test_invalid_bands_are_rejected(limits, labels):
    with pytest.raises(ValueError):
        Bands(limits, tuple(labels))


def test_load_rules_overrides_only_specified_keys(tmp_path):
    path = tmp_path / "rules.toml"
    path.write_text(
        "senior_count = 3\nhigh_performer.projects = 30\nage_groups.limits = [20, 30, 40]\n"
    )
    assert load_rules(path) == replace(
        DEFAULT_RULES,
        senior_count=3,
        high_performer=PerformanceThresholds(projects=30, satisfaction=8.0),
        age_groups=Bands((20, 30, 40), DEFAULT_RULES.age_groups.labels),
    )


def test_load_rules_rejects_unknown_key(tmp_path):
    path = tmp_path / "rules.toml"
    path.write_text("seniors = 3\n")
    with pytest.raises(TypeError, match="seniors"):
        load_rules(path)
