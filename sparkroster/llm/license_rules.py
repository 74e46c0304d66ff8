"""Signature rules for the license scanner, loaded from `license_rules.txt`."""

from pathlib import Path
from typing import NamedTuple

# Match priorities, from weakest to strongest evidence.
MENTION, VERSION, WORDING = 1, 2, 3
CONFIDENCE = {MENTION: 0.6, VERSION: 0.85, WORDING: 0.98}

_SECTIONS = {"[mention]": MENTION, "[version]": VERSION, "[wording]": WORDING}
_SHORTHANDS = {
    "LICENSE": "licen[cs]e",
    "VERSION": "(?:version |ver |v |v)?",
    "LATER": "or (?:at your option )?(?:any )?(?:later|newer|higher)",
    "PUBLISHED": "as published by the free software foundation (?:either )?",
    "NONCOMMERCIAL": "non(?: )?commercial",
    "SHAREALIKE": "share(?: )?alike",
    "NODERIVATIVES": "no(?: )?deriv(?:s|atives|ative works)",
}


class Rule(NamedTuple):
    """A regex rule that matches whole lowercase words separated by single spaces.

    The pattern is only evaluated on texts that contain the word `keyword`. Optional or repeated
    spaces must be wrapped in a group.
    """

    label: str
    priority: int
    keyword: str
    pattern: str


def read_rules(path: str | Path) -> tuple[Rule, ...]:
    """Parse rules from a file in the `license_rules.txt` format, preserving their order."""
    rules, priority = [], MENTION
    for line in map(str.strip, Path(path).read_text(encoding="utf-8").splitlines()):
        if line in _SECTIONS:
            priority = _SECTIONS[line]
        elif line and not line.startswith("#"):
            label, keyword, pattern = line.split(maxsplit=2)
            for shorthand, expansion in _SHORTHANDS.items():
                pattern = pattern.replace(shorthand, expansion)
            rules.append(Rule(label, priority, keyword, pattern))
    return tuple(rules)


# Plain names of the three most common license families. Reports count every occurrence.
BASE_RULES = (
    Rule("mit", MENTION, "mit", "mit license"),
    Rule("apache", MENTION, "apache", "apache license"),
    Rule("gpl", MENTION, "general", "general public license"),
)
RULES = BASE_RULES + read_rules(Path(__file__).with_suffix(".txt"))
